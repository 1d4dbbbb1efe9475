"""Data quality monitoring for unusable records in the name and rating feeds."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.text import normalize_name
from reelkeep.operators.compare import stack
from reelkeep.operators.joins import join_skewed
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import is_valid_rating
from reelkeep.schemas import DATE, LONG


def find_orphan_ids(basics: DataFrame, **sources: DataFrame) -> DataFrame:
    """Return each non-null `title_id` missing from `basics`, with its `row_count` per `source`.

    Each source is a single-column DataFrame of ids. The joins silently drop these orphan rows.
    `suggested_id` is set when exactly one known id matches, ignoring case and surrounding spaces.
    """
    known_ids = distinct_titles(basics).toDF("title_id")
    source_ids = stack("source", **sources).toDF("source", "title_id").dropna()
    id_counts = source_ids.groupBy("source", "title_id").agg(
        F.count("*").alias("row_count")
    )
    normalized_id = normalize_name(F.col("title_id")).alias("tidy_id")
    orphans = id_counts.join(known_ids, "title_id", "left_anti").select(
        "*", normalized_id
    )
    unique_match = F.when(F.count("*") == 1, F.min("title_id")).alias("suggested_id")
    suggested = join_skewed(
        orphans, known_ids.groupBy(normalized_id).agg(unique_match), "tidy_id", "left"
    )
    return suggested.select("source", "title_id", "row_count", "suggested_id")


def compute_daily_feed_health(
    votes: DataFrame, max_delay: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count distinct `votes`, `redeliveries` and data quality issues per received date.

    Votes are `unusable` if they lack a title id or valid rating, `ahead` if their event time is
    after their arrival time, and `overdue` if they arrive more than `max_delay` late. A vote can
    fall into several categories.
    """
    delay = F.col("received_at") - F.col("ts")
    is_usable = F.col("tconst").isNotNull() & is_valid_rating(F.col("rating"))
    return (
        votes.groupBy("event_id", "tconst", "rating", "ts", "received_at")
        .count()
        .groupBy(F.col("received_at").cast(DATE).alias("received_on"))
        .agg(
            F.count("*").alias("votes"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_if(~is_usable.eqNullSafe(True)).alias("unusable"),
            F.count_if(F.col("ts").isNull()).alias("untimed"),
            F.count_if(delay < timedelta(0)).alias("ahead"),
            F.count_if(delay > max_delay).alias("overdue"),
            F.max(delay).cast(LONG).alias("longest_delay_seconds"),
        )
    )
