"""Time series analysis of ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.operators.asof import join_as_of
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.plans.votes import (
    distinct_votes,
    filter_valid_votes,
    filter_valid_updates,
)
from reelkeep.schemas import DATE


def compute_running_ratings(votes: DataFrame, window_size: int = 100) -> DataFrame:
    """Return each timestamped vote with its per-title sequence number and the rating after it.

    `running_avg` is the cumulative average; `recent_avg` covers the last `window_size` votes.
    """
    timestamped_votes = distinct_votes(filter_valid_votes(votes, "ts"), "ts")
    running_totals = (
        OrderedGroups.of(timestamped_votes, ["tconst"], ["ts", "event_id"])
        .with_running_sums(vote_no=F.lit(1), total=F.col("rating"))
        .with_lag("total_before", "total", window_size, number="vote_no")
    )
    window_total = F.col("total") - F.coalesce("total_before", F.lit(0))
    return running_totals.rows.select(
        "event_id",
        "tconst",
        "ts",
        "vote_no",
        (F.col("total") / F.col("vote_no")).alias("running_avg"),
        (window_total / F.least("vote_no", F.lit(window_size))).alias("recent_avg"),
    )


def find_campaigns(
    votes: DataFrame,
    min_votes: int = 20,
    min_baseline_votes: int = 5,
    min_shift: int = 2,
    lookback_days: int = 28,
) -> DataFrame:
    """Find high-volume days when a title's mean rating moved at least `min_shift` `up` or `down`.

    Each daily mean is compared with a baseline over the preceding `lookback_days`. Votes are
    pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    daily_totals = (
        distinct_votes(filter_valid_votes(votes, "ts"), "ts")
        .groupBy("tconst", F.col("ts").cast(DATE).alias("vote_date"))
        .agg(F.count("*").alias("votes"), F.sum("rating").alias("total"))
    )
    window = Window.partitionBy("tconst").orderBy(F.unix_date("vote_date"))
    window = window.rangeBetween(-lookback_days, -1)
    with_baseline = daily_totals.withColumns(
        {
            "earlier_votes": F.sum("votes").over(window),
            "earlier_total": F.sum("total").over(window),
        }
    )
    # Cross-multiply to compare the means exactly.
    n, baseline_n = (
        F.col(name).cast("decimal(18,0)") for name in ("votes", "earlier_votes")
    )
    shift = F.col("total") * baseline_n - F.col("earlier_total") * n
    has_min_votes = (F.col("votes") >= min_votes) & (
        F.col("earlier_votes") >= min_baseline_votes
    )
    return with_baseline.filter(
        has_min_votes & (F.abs(shift) >= n * baseline_n * min_shift)
    ).select(
        "tconst",
        "vote_date",
        "votes",
        (F.col("total") / F.col("votes")).alias("avg_rating"),
        "earlier_votes",
        (F.col("earlier_total") / F.col("earlier_votes")).alias("earlier_avg"),
        F.when(shift > 0, "up").otherwise("down").alias("direction"),
    )


def with_published_rating(votes: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each vote to the published rating and vote count as of its event time, if any."""
    return join_as_of(
        distinct_votes(filter_valid_votes(votes), "ts"),
        filter_valid_updates(updates).distinct(),
        "tconst",
        event_order=("ts", "event_id"),
        state_order=("published_at", "update_id"),
        columns=["update_id", "averageRating", "numVotes"],
    ).drop("ts")
