"""Title similarity and centrality derived from voting activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.overlap import find_top_matches
from reelkeep.operators.pagerank import page_rank
from reelkeep.operators.ranking import RANK
from reelkeep.plans.votes import distinct_votes, filter_valid_votes


def find_similar_titles(
    votes: DataFrame, n: int = 10, min_rating: int = 7, min_shared: int = 3
) -> DataFrame:
    """Return the `n` most similar titles for each title, by the exact Jaccard index of their fans.

    A fan is a known voter who gave `min_rating` or more. Two titles must share `min_shared` fans.
    """
    positive_votes = filter_valid_votes(votes, "voter_id").filter(
        F.col("rating") >= min_rating
    )
    top_matches = find_top_matches(positive_votes, "tconst", "voter_id", min_shared, n)
    return top_matches.toDF(
        "tconst", RANK, "similar_tconst", "shared_fans", "similarity"
    )


def count_transitions(votes: DataFrame) -> DataFrame:
    """Count, as `weight`, voters' consecutive votes on title `source` then a different `target`."""
    timestamped_votes = distinct_votes(
        filter_valid_votes(votes, "voter_id", "ts"), "voter_id", "ts"
    )
    voter_histories = OrderedGroups.of(
        timestamped_votes, ["voter_id"], ["ts", "event_id"]
    )
    return (
        voter_histories.with_previous("source", F.col("tconst"))
        .rows.filter(F.col("source") != F.col("tconst"))
        .groupBy("source", F.col("tconst").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def compute_centrality(votes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each title's PageRank `score` and weighted in/out degree in the transition graph."""
    return page_rank(count_transitions(votes), damping).toDF(
        "tconst", "moves_in", "moves_out", "score"
    )
