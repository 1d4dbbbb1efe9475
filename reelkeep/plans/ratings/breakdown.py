"""The distribution of each title's ratings."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.plans.votes import (
    MAX_RATING,
    MIN_RATING,
    distinct_votes,
    filter_valid_votes,
)

_RATING_SCALE = range(MIN_RATING, MAX_RATING + 1)


def compute_rating_histograms(votes: DataFrame) -> DataFrame:
    """Compute each title's rating histogram (`r1` to `r10`), mean, median and standard deviation.

    All statistics are exact and follow from the ten counts, so votes never need sorting.
    """
    histograms = (
        distinct_votes(filter_valid_votes(votes))
        .groupBy("tconst")
        .agg(
            F.count("*").alias("votes"),
            *(
                F.count_if(F.col("rating") == rating).alias(f"r{rating}")
                for rating in _RATING_SCALE
            ),
            F.avg("rating").alias("avg_rating"),
        )
    )
    midpoint = F.col("votes") / 2
    sum_squares = sum(
        F.col(f"r{rating}") * (rating - F.col("avg_rating")) ** 2
        for rating in _RATING_SCALE
    )
    return histograms.withColumns(
        {
            "median_rating": (
                _rating_at(F.ceil(midpoint)) + _rating_at(F.floor(midpoint) + 1)
            )
            / 2,
            "stddev_rating": F.sqrt(sum_squares / F.col("votes")),
        }
    )


def _rating_at(position: Column) -> Column:
    """Return the rating at a 1-based position in the title's ratings, in ascending order."""
    cum_counts = accumulate(F.col(f"r{rating}") for rating in _RATING_SCALE)
    return F.coalesce(
        *(F.when(n >= position, rating) for rating, n in zip(_RATING_SCALE, cum_counts))
    )
