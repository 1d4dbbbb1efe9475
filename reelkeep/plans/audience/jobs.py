"""Audience analytics jobs over the vote archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.audience import affinity, reach
from reelkeep.sources.lake import Lake
from reelkeep.sources.tables import Tables
from reelkeep.workspace import new_temp_folder


def approx_title_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct voters per title."""
    return reach.estimate_title_audiences(Tables(spark, data_dir).votes)


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week distinct voters per genre from persisted sketches."""
    tables = Tables(spark, data_dir)
    sketch_lake = Lake(
        spark, new_temp_folder(spark, "sketches"), columns=reach.DAILY_SKETCHES_SCHEMA
    )
    sketch_lake.write(reach.build_daily_genre_sketches(tables.votes, tables.basics))
    return reach.estimate_trailing_reach(sketch_lake.read())


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each title, based on voters who liked both."""
    return affinity.find_similar_titles(Tables(spark, data_dir).votes)


def title_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's centrality in the graph of voters' title-to-title transitions."""
    return affinity.compute_centrality(Tables(spark, data_dir).votes)
