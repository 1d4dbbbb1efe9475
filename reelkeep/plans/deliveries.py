"""Ingest the older and newer deliveries into a data directory and build their catalogs."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.catalog import parse_delivered_titles, join_catalog, load_catalog
from reelkeep.schemas import AKAS_SCHEMA
from reelkeep.sources.lake import Lake
from reelkeep.sources.lines import read_lines, restore_files
from reelkeep.sources.tables import Tables
from reelkeep.sources.tsv import read_tsv
from reelkeep.workspace import new_temp_folder, run_concurrently, temporary_tables


def store_older_delivery(
    spark: SparkSession, akas: str, basics: str, data_dir: str
) -> None:
    """Ingest files into typed tables in `data_dir`, keeping the last basics line per title."""
    with temporary_tables(spark):
        titles = parse_delivered_titles(read_lines(spark, basics))
        Tables(spark, data_dir).create(
            title_akas=read_tsv(spark, akas, AKAS_SCHEMA), title_basics=titles
        )


def store_newer_delivery(
    spark: SparkSession, akas: str, basics: str, data_dir: str
) -> None:
    """Ingest files into raw line tables in `data_dir`."""
    with temporary_tables(spark):
        Tables(spark, data_dir).create(
            akas_lines=read_lines(spark, akas), basics_lines=read_lines(spark, basics)
        )


def older_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog from the older delivery's typed tables."""
    tables = Tables(spark, data_dir)
    return join_catalog(tables.akas, tables.basics)


def published_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the older catalog to a new lake and read it back."""
    lake = Lake(spark, new_temp_folder(spark, "lake"))
    lake.write(older_catalog(spark, data_dir))
    return lake.read()


def newer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog from the restored files of the newer, raw delivery."""
    return load_catalog(spark, *restore_delivery(spark, data_dir))


def restore_delivery(spark: SparkSession, data_dir: str) -> list[str]:
    """Write the raw delivery back to files and return the akas and basics directories."""
    tables = Tables(spark, data_dir)
    return run_concurrently(
        spark,
        lambda: restore_files(tables.akas_lines),
        lambda: restore_files(tables.basics_lines),
    )
