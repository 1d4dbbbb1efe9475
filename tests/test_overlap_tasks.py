"""Tests that overlap join parallelism scales with the candidate count, not the input size."""

from reelkeep.operators.overlap import find_overlapping_sets
from reelkeep.workspace import session_settings


def test_small_input_with_millions_of_candidates_uses_multiple_partitions(spark):
    # All 26 elements appear in the same 500 sets, producing 3.2 million candidate pairs.
    df = spark.range(13_000).selectExpr("id % 500 AS id", "id DIV 500 AS element")
    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, single_partition_conf):
        pairs = find_overlapping_sets(df, "id", "element", 1)
        assert pairs.rdd.getNumPartitions() >= 3
        assert pairs.filter("shared = 26").count() == pairs.count() == 500 * 499 // 2
