"""Build the catalog: one row per alternate name, enriched with its title's attributes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.joins import is_broadcastable, join_salted
from reelkeep.operators.ranking import latest_per_key
from reelkeep.schemas import AKAS_SCHEMA, BASICS_SCHEMA, LEGACY_AKAS_SCHEMA
from reelkeep.sources.lines import parse_lines
from reelkeep.sources.tsv import DELIVERY_DIALECT, LEGACY_DIALECT, read_tsv
from reelkeep.workspace import materialize, run_concurrently


def join_catalog(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Inner join alternate names to titles on an exact title ID match.

    Names with a null or unmatched ID and titles without names are dropped. Duplicate keys fan out.
    """
    return join_salted(akas, _rename_join_key(basics), "titleId", both_sides=True)


def join_titles(akas: DataFrame, titles: DataFrame) -> DataFrame:
    """Join names to titles. Cheaper than `join_catalog`, but requires one row per title."""
    return join_salted(akas, _rename_join_key(titles), "titleId")


def count_rows_per_title(
    akas: DataFrame, basics: DataFrame, *attributes: str
) -> DataFrame:
    """Return each title in `join_catalog` with the given attributes and its row count as `copies`.

    Rows sharing an ID in `basics` must be exact duplicates. Both tables are pre-aggregated by ID,
    so the join has no skewed keys and needs no additional shuffle.
    """
    name_counts = akas.groupBy(F.col("titleId").alias("tconst")).agg(
        F.count("*").alias("_names")
    )
    title_counts = basics.groupBy("tconst").agg(
        F.count("*").alias("_titles"),
        *(F.any_value(attr).alias(attr) for attr in attributes)
    )
    row_count = (F.col("_names") * F.col("_titles")).alias("copies")
    return name_counts.join(title_counts, "tconst").select(
        "tconst", *attributes, row_count
    )


def load_catalog(
    spark: SparkSession, akas_path: str, basics_path: str, legacy_format: bool = False
) -> DataFrame:
    """Load the catalog from a delivery's TSV files, optionally in the legacy format.

    The files are scanned once. If the titles are too large to broadcast, both inputs are first
    materialized as Parquet so that skew detection reads a single column.
    """
    akas_schema, dialect = (
        (LEGACY_AKAS_SCHEMA, LEGACY_DIALECT)
        if legacy_format
        else (AKAS_SCHEMA, DELIVERY_DIALECT)
    )
    akas = read_tsv(spark, akas_path, akas_schema, dialect)
    basics = read_tsv(spark, basics_path, BASICS_SCHEMA, dialect)
    if not is_broadcastable(basics):
        parse_tasks = (partial(materialize, df, "parsed") for df in (akas, basics))
        akas, basics = run_concurrently(spark, *parse_tasks)
    return join_catalog(akas, basics)


def distinct_titles(basics: DataFrame, *attributes: str) -> DataFrame:
    """Return `tconst` and the given attributes once per title, assuming duplicates are exact."""
    return basics.select("tconst", *attributes).distinct()


def parse_delivered_titles(basics_lines: DataFrame) -> DataFrame:
    """Parse a raw delivery into one row per title, keeping the last line for each ID."""
    parsed = parse_lines(basics_lines, BASICS_SCHEMA, keep=["line_id"])
    latest = latest_per_key(parsed, ["tconst"], ["line_id"])
    return latest.filter(F.col("tconst").isNotNull()).drop("line_id")


def get_catalog_titles(catalog: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per catalog title, with `tconst` and the given attributes.

    If an ID has conflicting attribute values, the row that sorts last is kept.
    """
    titles = catalog.select(F.col("titleId").alias("tconst"), *attributes)
    return latest_per_key(titles, ["tconst"], attributes)


def _rename_join_key(basics: DataFrame) -> DataFrame:
    return basics.withColumnRenamed("tconst", "titleId")
