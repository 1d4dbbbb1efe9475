"""Tests for physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from reelkeep.operators.joins import BatchKeys
from reelkeep.plans.catalog import load_catalog
from reelkeep.plans.names.jobs import localization_gaps
from reelkeep.plans.quality.jobs import row_counts
from reelkeep.plans.ratings.jobs import rating_breakdown, weighted_top_by_genre
from reelkeep.schemas import LONG, schema
from reelkeep.sources.batches import KeyedTable
from reelkeep.workspace import session_settings
from tests.support import assert_same_rows, get_final_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def test_large_input_is_parsed_once_before_counting_ids(spark, tmp_path):
    for name, line in [("akas", "tt1\t1\tName"), ("basics", "tt1\tmovie")]:
        (tmp_path / name).write_text(f"header\n{line}\n")
    catalog = load_catalog(spark, str(tmp_path / "akas"), str(tmp_path / "basics"))
    assert "FileScan text" not in get_final_plan(catalog) and catalog.count() == 1


@pytest.mark.parametrize("job", [weighted_top_by_genre, localization_gaps])
def test_top_n_jobs_limit_groups_before_shuffle_and_avoid_cross_joins(
    spark, sample_dir, job
):
    plan = get_final_plan(job(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_counts_and_medians_use_only_aggregations(spark, sample_dir):
    for job in (row_counts, rating_breakdown):
        assert not re.search("Join|Window|Sort", get_final_plan(job(spark, sample_dir)))


def test_keyed_table_is_filtered_by_small_batch_keys_before_first_shuffle(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), schema(value=LONG, id=LONG), ["id"])
    table.upsert(spark.range(50_000).selectExpr("id", "id AS value"), 0)
    table.upsert(spark.range(0, 50_000, 2).selectExpr("id", "-id AS value"), 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        filtered_df = table.read(wanted=BatchKeys(spark.range(3, 5), "id"))
        assert_same_rows(filtered_df, [(3, 3), (-4, 4)])
        first_branch = get_final_plan(filtered_df).split("FileScan")[0]
        assert (
            "LeftSemi, BuildRight"
            in first_branch.split("Exchange hashpartitioning")[-1]
        )
        unfiltered_df = table.read(wanted=BatchKeys(spark.range(40_000), "id"))
        assert "LeftSemi" not in get_final_plan(unfiltered_df)
