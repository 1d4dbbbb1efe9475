"""Querying, reconciliation and compaction of the published catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.compare import differing_keys
from reelkeep.schemas import LONG, schema
from reelkeep.sources.lake import Lake
from reelkeep.workspace import session_settings

_ANSI_QUOTING_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


def query_catalog(
    catalog: DataFrame, sql: str, table_name: str = "catalog"
) -> DataFrame:
    """Register a catalog from either store as the temp view `table_name` and run Spark SQL on it.

    Double quotes delimit identifiers, so SQL written for the database needs no requoting.
    """
    spark = catalog.sparkSession
    catalog.createOrReplaceTempView(table_name)
    with session_settings(spark, _ANSI_QUOTING_CONF):
        return spark.sql(sql)


def compute_control_totals(catalog: DataFrame) -> DataFrame:
    """Return one row of control totals for comparing two copies of a catalog."""
    return catalog.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("titleId").alias("title_count"),
        F.coalesce(F.sum("runtimeMinutes"), F.lit(0)).alias("runtime_sum"),
    )


def reconcile(lake_df: DataFrame, database_df: DataFrame) -> DataFrame:
    """Return titles whose rows differ between the stores, with total and unmatched row counts."""
    return differing_keys(lake_df, database_df, "titleId").toDF(
        "titleId", "lake_rows", "database_rows", "only_in_lake", "only_in_database"
    )


def read_with_counts(lake: Lake) -> DataFrame:
    """Read the lake with a `copies` count per row, defaulting to 1 for uncompacted rows."""
    return lake.read(schema(*lake.columns, copies=LONG)).fillna(1, "copies")


def compact(lake: Lake) -> None:
    """Deduplicate the lake, storing each row's count in `copies`. This is idempotent."""
    lake.recover()
    grouped = read_with_counts(lake).groupBy(*lake.columns.names)
    lake.rewrite(grouped.agg(F.sum("copies").alias("copies")))
