"""Audits of the data assumptions that the catalog join and the reports rely on."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.titles import is_original_name
from reelkeep.operators.compare import count_on_both_sides
from reelkeep.schemas import TEXT


def count_join_rows(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Return one row with the input, output and unmatched row counts of the catalog join.

    The totals are derived from per-id row counts, without running the join itself.
    """
    akas_rows = F.col("left_rows")
    basics_rows = F.col("right_rows")
    joined_rows = F.when(
        F.col("titleId").isNotNull(), akas_rows * basics_rows
    ).otherwise(0)
    per_id = count_on_both_sides(
        akas, basics.withColumnRenamed("tconst", "titleId"), ["titleId"]
    )
    return per_id.agg(
        _sum_or_zero(akas_rows).alias("akas_rows"),
        _sum_or_zero(basics_rows).alias("basics_rows"),
        _sum_or_zero(joined_rows).alias("catalog_rows"),
        _sum_or_zero(F.when(joined_rows == 0, akas_rows)).alias("unmatched_akas_rows"),
        _sum_or_zero(F.when(joined_rows == 0, basics_rows)).alias(
            "unmatched_basics_rows"
        ),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts and the range of each string or integer column.

    For string columns, the range is the minimum and maximum length. The table is scanned once.
    """
    column_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast(TEXT).alias("value"),
            (F.length(name) if dtype == "string" else F.col(name)).alias("size"),
        )
        for name, dtype in table.dtypes
    ]
    frequencies = table.select(F.inline(F.array(*column_structs))).groupBy(
        "column_name", "value", "size"
    )
    all_columns = table.sparkSession.range(1).select(
        F.explode(F.lit(table.columns)).alias("column_name")
    )
    return (
        frequencies.count()
        .unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            _sum_or_zero(F.col("count")).alias("row_count"),
            _sum_or_zero(F.when(F.col("value").isNull(), F.col("count"))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
            F.min("size").alias("lowest"),
            F.max("size").alias("highest"),
        )
    )


def audit_keys(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Return one row per title id and integrity `issue`, with the id's row count in each table."""
    ordering = F.col("ordering")
    akas_stats = (
        akas.filter(F.col("titleId").isNotNull())
        .groupBy("titleId", "ordering")
        .agg(
            F.count("*").alias("rows"), F.count_if(is_original_name()).alias("flagged")
        )
        .groupBy("titleId")
        .agg(
            F.sum("rows").alias("akas_rows"),
            F.sum("flagged").alias("originals"),
            F.bool_or(ordering.isNotNull() & (F.col("rows") > 1)).alias("has_repeat"),
            F.bool_or(ordering.isNull()).alias("has_null"),
            F.bool_or(ordering.eqNullSafe(1)).alias("has_first"),
        )
    )
    basics_stats = basics.groupBy(F.col("tconst").alias("titleId")).agg(
        F.count("*").alias("basics_rows")
    )
    checks = {
        "no_names": F.col("akas_rows").isNull(),
        "unknown_title": F.col("basics_rows").isNull(),
        "repeated_title": F.col("basics_rows") > 1,
        "repeated_ordering": F.col("has_repeat"),
        "null_ordering": F.col("has_null"),
        "no_first_listing": ~F.col("has_first"),
        "no_original": F.col("originals") == 0,
        "several_originals": F.col("originals") > 1,
    }
    violations = F.array(
        *(F.when(condition, issue) for issue, condition in checks.items())
    )
    return (
        akas_stats.join(basics_stats, "titleId", "full")
        .select(
            "titleId", F.explode(violations).alias("issue"), "basics_rows", "akas_rows"
        )
        .filter(F.col("issue").isNotNull())
        .fillna(0, ["basics_rows", "akas_rows"])
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
