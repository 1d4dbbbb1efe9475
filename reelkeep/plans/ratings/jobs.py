"""Rating jobs for the vote archive in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.ratings import breakdown, charts, fairness, timeline
from reelkeep.sources.tables import Tables


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by average rating among those with at least 10 votes."""
    tables = Tables(spark, data_dir)
    return charts.rank_top_rated_movies(tables.votes, tables.basics)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily `top_rated` snapshots with each movie's previous rank and days on the chart."""
    tables = Tables(spark, data_dir)
    return charts.build_daily_charts(tables.votes, tables.basics)


def weighted_top_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 movies per genre, shrinking low-vote ratings toward the global mean."""
    tables = Tables(spark, data_dir)
    return charts.rank_top_movies_per_genre(tables.votes, tables.basics)


def rating_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating histogram, mean, median and standard deviation."""
    return breakdown.compute_rating_histograms(Tables(spark, data_dir).votes)


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's cumulative and 100-vote moving average rating after every vote."""
    return timeline.compute_running_ratings(Tables(spark, data_dir).votes)


def vote_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a title received a burst of unusually high or low ratings."""
    return timeline.find_campaigns(Tables(spark, data_dir).votes)


def published_rating_at_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vote to the published rating as of the time it was cast."""
    tables = Tables(spark, data_dir)
    return timeline.with_published_rating(tables.votes, tables.updates)


def debiased_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's rating adjusted for voter bias."""
    return fairness.adjust_for_voter_bias(Tables(spark, data_dir).votes)


def regular_voter_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings on the k-core of the voter-title graph to exclude throwaway accounts."""
    return fairness.compute_k_core_ratings(Tables(spark, data_dir).votes)
