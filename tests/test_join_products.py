"""Test join output skew: a key that is rare in both inputs can produce most catalog rows."""

import pytest
from pyspark.sql import functions as F

from reelkeep.plans.catalog import join_catalog
from tests.support import assert_same_rows, collect_tuples


@pytest.mark.parametrize(("names", "titles"), [(300, 150), (150, 300)])
def test_skewed_join_key_is_spread_across_partitions(spark, as_if_large, names, titles):
    def make_skewed_df(num_hot_rows, key_col, value_col):
        title_id = F.when(F.col("id") < num_hot_rows, "\\N").otherwise(
            F.col("id").cast("string")
        )
        return spark.range(8000).select(
            title_id.alias(key_col), F.col("id").alias(value_col)
        )

    akas_df = make_skewed_df(names, "titleId", "ordering")
    basics_df = make_skewed_df(titles, "tconst", "startYear")
    catalog_df = join_catalog(akas_df, basics_df)

    partition_sizes = [
        row["count"]
        for row in catalog_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
    expected_df = akas_df.join(basics_df, F.col("titleId") == F.col("tconst")).drop(
        "tconst"
    )
    assert_same_rows(catalog_df, collect_tuples(expected_df))
