"""Machine learning jobs over a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.models import languages, segments, tastes, title_facts
from reelkeep.sources.tables import Tables


def runtime_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing runtimes; both reports would otherwise silently drop these titles."""
    return title_facts.impute_runtimes(Tables(spark, data_dir).basics)


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each title that has none."""
    return title_facts.suggest_genres(Tables(spark, data_dir).basics)


def unrated_title_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the published rating of each unrated title."""
    tables = Tables(spark, data_dir)
    return title_facts.forecast_ratings(tables.basics, tables.updates)


def name_language_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a language for each alternate name that has none."""
    return languages.fill_languages(Tables(spark, data_dir).akas)


def vote_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for a 20% holdout of the votes from each voter's preferences."""
    return tastes.predict_held_out_votes(Tables(spark, data_dir).votes)


def movie_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 15)
) -> DataFrame:
    """Recommend ten movies each active voter has not rated, from votes received before `cutoff`."""
    tables = Tables(spark, data_dir)
    return tastes.recommend_movies(tables.votes, tables.basics, cutoff)


def voter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active voters into six audience segments by the genres they rate."""
    tables = Tables(spark, data_dir)
    return segments.assign_audience_segments(tables.votes, tables.basics)
