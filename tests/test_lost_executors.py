"""Test that results are unchanged when all executor state is lost mid-job."""

import pytest
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_salted
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.pagerank import page_rank
from reelkeep.sources.batches import BatchLog
from reelkeep.streaming import jobs as streams
from reelkeep.workspace import LoopState
from tests import brute_force
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, leaving only shared storage."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.fixture
def lose_after(spark, monkeypatch):
    """Return a function that patches a method to simulate executor loss after each call."""

    def patch_method(target, method_name):
        method = getattr(target, method_name)

        def wrapper(*args):
            result = method(*args)
            simulate_executor_loss(spark)
            return result

        monkeypatch.setattr(target, method_name, wrapper)

    return patch_method


def test_salted_join_and_running_sums_recompute_deterministically(spark):
    skewed_df = spark.range(6000, numPartitions=12).withColumn(
        "key", F.greatest(F.lit(3000), "id")
    )
    joined_df = join_salted(skewed_df, spark.range(6000).toDF("key"), "key")
    numbered_df = (
        OrderedGroups.of(joined_df, ["key"], ["id"])
        .with_running_sums(number=F.lit(1))
        .rows
    )
    expected = [(n, max(n, 3000), n + 1 if n <= 3000 else 1) for n in range(6000)]
    for _ in range(2):
        assert_same_rows(joined_df, [row[:2] for row in expected])
        assert_same_rows(numbered_df.select("id", "key", "number"), expected)
        simulate_executor_loss(spark)


def test_iterative_job_resumes_from_saved_state(spark, lose_after):
    lose_after(LoopState, "save")
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "b"), ("d", "a")]
    edges_df = make_df(
        spark,
        "source string, target string, weight long",
        [(*edge, 1) for edge in edges],
    )
    assert_same_rows(
        page_rank(edges_df), brute_force.page_rank(edges, 0.85), within=1e-7
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streams.votes_hourly, "hourly_votes"),
        (streams.parked_votes_replay, "parked_votes"),
    ],
)
def test_batch_deduplication_survives_executor_loss_between_writes(
    spark, tmp_path, lose_after, job, statement
):
    lose_after(BatchLog, "write")
    data_dir = write_data_folder(tmp_path, **generate_edge_case_tables(seed=3))
    assert_matches_sql(job(spark, data_dir), data_dir, statement)
