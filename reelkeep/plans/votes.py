"""Validation and deduplication of votes and publisher rating updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.ranking import latest_per_key
from reelkeep.operators.repeats import drop_duplicates

MIN_RATING = 1
MAX_RATING = 10


def is_valid_rating(rating: Column) -> Column:
    """Check whether the rating is between `MIN_RATING` and `MAX_RATING`, inclusive."""
    return rating.between(MIN_RATING, MAX_RATING)


def clamp_rating(rating: Column) -> Column:
    """Clamp the rating to the valid range, replacing null with the midpoint."""
    imputed = F.coalesce(rating, F.lit((MIN_RATING + MAX_RATING) / 2))
    return F.least(F.greatest(imputed, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def filter_valid_votes(votes: DataFrame, *required_columns: str) -> DataFrame:
    """Return votes with a title ID, a valid rating and no nulls in `required_columns`."""
    for column in ("tconst", *required_columns):
        votes = votes.filter(F.col(column).isNotNull())
    return votes.filter(is_valid_rating(F.col("rating")))


def distinct_votes(votes: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered votes, returning `event_id`, `tconst`, `rating` and `columns`."""
    return drop_duplicates(
        votes.select("event_id", "tconst", "rating", *columns), ["event_id"]
    )


def title_totals(votes: DataFrame) -> DataFrame:
    """Aggregate valid, deduplicated votes into a `votes` count and `rating_sum` per title."""
    by_title = distinct_votes(filter_valid_votes(votes)).groupBy("tconst")
    return by_title.agg(
        F.count("*").alias("votes"), F.sum("rating").alias("rating_sum")
    )


def final_votes(votes: DataFrame) -> DataFrame:
    """Return the latest valid `rating` by `event_id` per voter and title, excluding null voters."""
    by_voter_and_title = filter_valid_votes(votes, "voter_id").groupBy(
        "voter_id", "tconst"
    )
    return by_voter_and_title.agg(
        F.max_by("rating", "event_id").alias("rating"),
        F.max("event_id").alias("event_id"),
    )


def filter_valid_updates(updates: DataFrame) -> DataFrame:
    """Return publisher updates with a title ID, a valid average rating and at least one vote."""
    return updates.filter(
        F.col("tconst").isNotNull()
        & is_valid_rating(F.col("averageRating"))
        & (F.col("numVotes") > 0)
    )


def current_updates(updates: DataFrame) -> DataFrame:
    """Return the latest published valid update per title, breaking ties by highest `update_id`."""
    return latest_per_key(
        filter_valid_updates(updates), ["tconst"], ["published_at", "update_id"]
    )
