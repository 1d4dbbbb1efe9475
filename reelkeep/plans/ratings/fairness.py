"""Ratings that reduce the effect of voter bias."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.cores import k_core_edges
from reelkeep.operators.fixed_point import fixed_point
from reelkeep.operators.tiles import KeyBlocks, TiledEdges, estimate_num_blocks
from reelkeep.plans.votes import final_votes
from reelkeep.workspace import materialize


def adjust_for_voter_bias(
    votes: DataFrame, penalty: float = 5.0, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each title's `adjusted_rating` with voter bias removed.

    Models a rating as global mean + title bias + voter bias, with L2 regularization of strength
    `penalty` on the biases. The fit uses alternating least squares: each iteration solves exactly
    for the voter biases given the title biases, then the reverse.
    """
    deduped = materialize(final_votes(votes).drop("event_id"), "final-votes")
    mean = deduped.agg(F.avg("rating")).first()[0] or 0.0
    num_blocks = estimate_num_blocks(deduped)
    title_aggs = F.count("*").alias("votes"), F.avg("rating").alias("avg_rating")
    titles = KeyBlocks(deduped.groupBy("tconst").agg(*title_aggs), num_blocks)
    voters = KeyBlocks(deduped.select("voter_id").distinct(), num_blocks)
    by_voter = TiledEdges(
        deduped.select("tconst", "voter_id", "rating"), titles, voters
    )
    by_title = TiledEdges(
        deduped.select("voter_id", "tconst", "rating"), voters, titles
    )

    def compute_residuals(ratings: np.ndarray, biases: np.ndarray) -> list[np.ndarray]:
        return [ratings - mean - biases[0], np.ones_like(ratings)]

    def solve_biases(sums: np.ndarray) -> np.ndarray:
        return sums[0] / (sums[1] + penalty)

    def update_biases(title_biases: DataFrame) -> DataFrame:
        voter_biases = by_voter.sum_up(title_biases, compute_residuals, solve_biases)
        return by_title.sum_up(voter_biases, compute_residuals, solve_biases)

    initial_biases = titles.pack(
        (F.col("avg_rating") - mean) * F.col("votes") / (F.col("votes") + penalty)
    )
    fitted = titles.unpack(
        fixed_point(initial_biases, update_biases, tolerance, buckets=num_blocks)
    )
    adjusted = (mean + F.col("value")[0]).alias("adjusted_rating")
    return fitted.select("tconst", "votes", "avg_rating", adjusted)


def compute_k_core_ratings(votes: DataFrame, min_votes: int = 5) -> DataFrame:
    """Compare each k-core title's rating from core voters with its rating from all voters.

    The k-core is the largest set of votes in which every voter and title has `min_votes` or more.
    """
    deduped = materialize(final_votes(votes).drop("event_id"), "final-votes")

    def aggregate_ratings(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("tconst").agg(
            F.count("*").alias(f"{prefix}_votes"),
            F.avg("rating").alias(f"{prefix}_avg"),
        )

    core_votes = k_core_edges(deduped, "voter_id", "tconst", min_votes)
    return aggregate_ratings(core_votes, "core").join(
        aggregate_ratings(deduped, "all"), "tconst"
    )
