"""Change data capture jobs over the two deliveries in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.catalog import parse_delivered_titles
from reelkeep.plans.changes.feeds import build_name_change_feed, build_title_change_feed
from reelkeep.plans.changes.stored import MergedCatalog, TitleHistory
from reelkeep.plans.deliveries import newer_catalog, older_catalog
from reelkeep.schemas import AKAS_SCHEMA
from reelkeep.sources.lines import parse_lines
from reelkeep.sources.tables import Tables
from reelkeep.workspace import new_temp_folder


def title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and changed titles."""
    tables = Tables(spark, data_dir)
    return build_title_change_feed(
        tables.basics.distinct(), parse_delivered_titles(tables.basics_lines)
    )


def name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added and removed regional names, ignoring renumbering."""
    tables = Tables(spark, data_dir)
    return build_name_change_feed(
        tables.akas, parse_lines(tables.akas_lines, AKAS_SCHEMA)
    )


def catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the older catalog as load 1, merge the newer one as load 2, and return the result."""
    target = MergedCatalog(spark, new_temp_folder(spark, "catalog"))
    target.merge(older_catalog(spark, data_dir), load_no=1)
    target.merge(newer_catalog(spark, data_dir), load_no=2)
    return target.read()


def title_history(
    spark: SparkSession,
    data_dir: str,
    older_date: date = date(2024, 3, 31),
    newer_date: date = date(2024, 4, 1),
) -> DataFrame:
    """Return the SCD Type 2 title history after applying both deliveries on the given dates."""
    tables = Tables(spark, data_dir)
    history = TitleHistory(spark, new_temp_folder(spark, "history"))
    history.apply(tables.basics.distinct(), older_date)
    history.apply(parse_delivered_titles(tables.basics_lines), newer_date)
    return history.read()
