"""Test that intermediate tables are written to shared storage and cleanup removes nothing else."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelkeep import workspace
from reelkeep.cli import main
from reelkeep.sources.database import new_temp_table
from tests.awkward import generate_edge_case_tables
from tests.support import get_final_plan, collect_tuples, write_data_folder


def get_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.temporary_tables(spark):
        inner_dir = get_input_dir(workspace.materialize(outer_df))
        assert inner_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_dir.exists() and get_input_dir(outer_df).exists()


def test_bucketed_table_is_not_shuffled_in_join_and_is_cleaned_up(spark, as_if_large):
    tables_before = spark.catalog.listTables()
    with workspace.temporary_tables(spark):
        bucketed_df = workspace.materialize_bucketed(
            spark.range(50).repartition(3, "id"), ["id"], 3
        )
        table_dir = get_input_dir(bucketed_df)
        joined_df = bucketed_df.join(spark.range(48, 60), "id")
        assert sorted(collect_tuples(joined_df)) == [(48,), (49,)]
        assert get_final_plan(joined_df).count("Exchange hashpartitioning") == 1
    assert spark.catalog.listTables() == tables_before and not table_dir.exists()


def test_temporary_tables_removes_tables_created_concurrently(spark):
    with workspace.temporary_tables(spark):
        (df,) = workspace.run_concurrently(
            spark, lambda: workspace.materialize(spark.range(3))
        )
        table_dir = get_input_dir(df)
    assert not table_dir.exists()


@pytest.mark.parametrize("job", ["tsv_scan_inferred", "ratings_stream_ingest"])
def test_job_cleans_up_staged_inputs(spark, tmp_path, job):
    data_dir = write_data_folder(tmp_path / "data", **generate_edge_case_tables())
    shared_dir = Path(workspace.get_shared_folder(spark), "reelkeep")
    paths_before = set(shared_dir.glob("*"))
    assert main(["run", job, data_dir, "--out", str(tmp_path / "out")]) == 0
    assert set(shared_dir.glob("*")) == paths_before


def test_loop_state_retains_only_latest_table(spark):
    state = workspace.LoopState("test")
    first_df = state.save(spark.range(3))
    assert collect_tuples(state.save(first_df.filter("id > 1"))) == [(2,)]
    assert not get_input_dir(first_df).exists()


def test_session_settings_are_restored_after_exception(spark):
    settings = {"spark.sql.shuffle.partitions": "3", "spark.reelkeep.unused": "x"}
    with pytest.raises(KeyError), workspace.session_settings(spark, settings):
        assert workspace.get_shuffle_partitions(spark) == 3
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_shuffle_partitions_scale_with_input_size_unless_configured(spark, tmp_path):
    for name in ("a.tsv", "b.tsv"):
        with open(tmp_path / name, "wb") as sparse_file:
            sparse_file.truncate(2**27)
    inputs = [f"{tmp_path}/*.tsv", f"{tmp_path}/missing", *[str(tmp_path)] * 249]
    with workspace.session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        workspace.tune_shuffle_partitions(spark, *inputs)
        assert workspace.get_shuffle_partitions(spark) == 3
        spark.conf.unset("spark.sql.shuffle.partitions")
        workspace.tune_shuffle_partitions(spark, *inputs)
        assert workspace.get_shuffle_partitions(spark) == 1000
        workspace.tune_shuffle_partitions(spark, spark.range(2**34))
        workspace.tune_shuffle_partitions(spark, spark.range(1))
        assert workspace.get_shuffle_partitions(spark) == 2048


def test_estimated_partition_count_scales_with_input_size_unless_configured(spark):
    small_df = spark.range(1000)
    large_df = spark.range(10**12)
    with workspace.session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert workspace.estimate_num_partitions(large_df) == 300
        spark.conf.unset("spark.sql.shuffle.partitions")
        assert workspace.estimate_num_partitions(large_df) == 200_000
        self_joined_df = (
            small_df.join(small_df, "id").join(small_df, "id").join(small_df, "id")
        )
        assert (
            workspace.estimate_num_partitions(self_joined_df)
            == spark.sparkContext.defaultParallelism
        )


def test_cluster_does_not_fall_back_to_local_storage():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.new_temp_folder(mock_spark, "table")
    with pytest.raises(ValueError, match="spark.reelkeep.database.url"):
        new_temp_table(mock_spark, "table")
