"""Tests for the catalog join and the two recurring reports on small, hand-checkable inputs."""

import pytest

from reelkeep.plans.catalog import join_catalog
from reelkeep.plans.reports.runtime import average_runtime_by_year
from reelkeep.schemas import (
    AKAS_SCHEMA,
    BASICS_SCHEMA,
    CATALOG_SCHEMA,
    COUNTED_CATALOG_SCHEMA,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def name(title_id, title, ordering=2, **overrides):
    """Build a regional title row for a 90-minute movie whose original title is "Home"."""
    movie = {"titleType": "movie", "originalTitle": "Home", "runtimeMinutes": 90}
    aka = {
        "titleId": title_id,
        "title": title,
        "ordering": ordering,
        "isOriginalTitle": 0,
    }
    return movie | aka | overrides


def make_original_title_row(title_id, **overrides):
    return name(title_id, "Home", 1, isOriginalTitle=1, **overrides)


def test_catalog_join_drops_unmatched_ids_and_fans_out_duplicate_keys(spark):
    akas = make_df(
        spark,
        AKAS_SCHEMA,
        [{"titleId": key} for key in ("a", "a", "A", "a ", "stray", None)],
    )
    basics = make_df(
        spark,
        BASICS_SCHEMA,
        [{"tconst": key} for key in ("a", "a", "a", "unnamed", None)],
    )
    catalog = join_catalog(akas, basics)
    assert catalog.schema == CATALOG_SCHEMA
    assert collect_tuples(catalog.select("titleId")) == [("a",)] * 6


@pytest.mark.parametrize(("exact", "mean"), [(False, 1), (True, 1.5)])
def test_average_runtime_is_truncated_toward_zero_unless_exact(spark, exact, mean):
    rows = [
        make_original_title_row("a", runtimeMinutes=minutes, startYear=2000)
        for minutes in (1, 2, None)
    ]
    rows += [
        make_original_title_row("b", runtimeMinutes=minutes) for minutes in (-1, -2)
    ]
    rows += [
        name("not first", "x", startYear=2000),
        make_original_title_row("c", titleType="movie "),
    ]
    result = average_runtime_by_year(make_df(spark, CATALOG_SCHEMA, rows), exact)
    assert_same_rows(result, [(mean, 2000), (-mean, None)])


def test_average_runtime_is_weighted_by_duplicate_count_in_compacted_lake(spark):
    rows = [
        make_original_title_row("a", runtimeMinutes=10, copies=3),
        make_original_title_row("b", runtimeMinutes=50),
    ]
    assert collect_tuples(
        average_runtime_by_year(make_df(spark, COUNTED_CATALOG_SCHEMA, rows))
    ) == [(20, None)]
