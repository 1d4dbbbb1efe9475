"""Approximate distinct voter counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelkeep.functions.titles import genre_list
from reelkeep.operators.joins import join_salted
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import filter_valid_votes
from reelkeep.schemas import DATE, TEXT, schema

DAILY_SKETCHES_SCHEMA = schema(genre=TEXT, vote_date=DATE, sketch=BinaryType())

# At most 2^13 registers per sketch, for a standard error of about 1.1%. Small sketches are sparse.
_HLL_LG_CONFIG_K = 13


def estimate_title_audiences(votes: DataFrame) -> DataFrame:
    """Return each title's exact row count and estimated distinct `voters`, for known voters only."""
    votes_by_title = filter_valid_votes(votes, "voter_id").groupBy("tconst")
    approx_voters = F.hll_sketch_estimate(_voter_sketch())
    return votes_by_title.agg(
        F.count("*").alias("row_count"), approx_voters.alias("voters")
    )


def build_daily_genre_sketches(votes: DataFrame, basics: DataFrame) -> DataFrame:
    """Build one voter `sketch` per genre and day, compact enough to retain indefinitely."""
    title_genres = distinct_titles(basics, "genres").withColumn("genres", genre_list())
    return (
        join_salted(filter_valid_votes(votes, "voter_id", "ts"), title_genres, "tconst")
        .withColumn("genre", F.explode("genres"))
        .groupBy("genre", F.col("ts").cast(DATE).alias("vote_date"))
        .agg(_voter_sketch().alias("sketch"))
    )


def estimate_trailing_reach(sketches: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate daily and trailing `window_days` distinct voters for each genre and day with votes.

    Reads only the daily sketches. A day may have several, e.g. after late-arriving votes are added.
    """
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy("genre", F.date_add("vote_date", "age").alias("vote_date"))
        .agg(
            _hll_union_estimate(F.when(is_same_day, F.col("sketch"))).alias(
                "day_voters"
            ),
            _hll_union_estimate(F.col("sketch")).alias("week_voters"),
        )
        .filter(F.col("day_voters") > 0)
    )


def _voter_sketch() -> Column:
    return F.hll_sketch_agg("voter_id", _HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
