"""Exact order statistics for low-cardinality columns, such as minutes or star ratings.

Rows are first aggregated into counts per value, so a group's size depends on its number of
distinct values rather than its row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_histogram(
    df: DataFrame, groups: Sequence[str], column: str
) -> DataFrame:
    """Return one row per group and non-null `value`, as input for this module's aggregates.

    `count` is the value's frequency, `up_to` its inclusive cumulative count, `total` the group's.
    """
    running_window = Window.partitionBy(*groups).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*groups, F.col(column).alias("value"))
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(running_window),
                "total": F.sum("count").over(group_window),
            }
        )
    )


def quantile(numerator: int, denominator: int) -> Column:
    """Return an aggregate for the value at 1-based rank ceil(total * numerator / denominator)."""
    reaches_quantile = F.col("up_to") * denominator >= F.col("total") * numerator
    return F.min(F.when(reaches_quantile, F.col("value")))


def median() -> Column:
    """Return an aggregate for the median, averaging the two middle values for even counts."""
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("total"), F.col("value")))
    return (quantile(1, 2).cast("double") + upper_median) / 2
