"""Data quality jobs for the typed tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.operators.compare import stack
from reelkeep.plans.quality.audits import audit_keys, count_join_rows, profile_columns
from reelkeep.plans.quality.duplicates import (
    find_duplicate_clusters,
    find_near_duplicates,
)
from reelkeep.plans.quality.feeds import compute_daily_feed_health, find_orphan_ids
from reelkeep.sources.tables import Tables


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in both inputs and the catalog, and the rows dropped by the join."""
    tables = Tables(spark, data_dir)
    return count_join_rows(tables.akas, tables.basics)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality and range of every column in both tables."""
    tables = Tables(spark, data_dir)
    akas_profile = profile_columns(tables.akas)
    basics_profile = profile_columns(tables.basics)
    return stack("table_name", title_akas=akas_profile, title_basics=basics_profile)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title ids that violate an assumption of the catalog join or the reports."""
    tables = Tables(spark, data_dir)
    return audit_keys(tables.akas, tables.basics)


def stray_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan title ids in names, votes and updates, and suggest likely corrections."""
    tables = Tables(spark, data_dir)
    return find_orphan_ids(
        tables.basics,
        names=tables.akas.select("titleId"),
        votes=tables.votes.select("tconst"),
        updates=tables.updates.select("tconst"),
    )


def vote_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, future-dated and late-arriving votes per day."""
    return compute_daily_feed_health(Tables(spark, data_dir).votes)


def near_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merge candidates: pairs of same-year movies with near-identical primary titles."""
    return find_near_duplicates(Tables(spark, data_dir).basics)


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that likely refer to the same movie."""
    tables = Tables(spark, data_dir)
    return find_duplicate_clusters(tables.akas, tables.basics)
