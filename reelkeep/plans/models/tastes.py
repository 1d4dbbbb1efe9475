"""Rating prediction and movie recommendations for voters."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.picks import descending_key
from reelkeep.functions.titles import genre_list, is_movie
from reelkeep.operators.factorization import factorize
from reelkeep.operators.gaps import first_unused_ranks
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.ranking import RANK
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.models.examples import round_prediction
from reelkeep.plans.models.segments import cluster_by_genres
from reelkeep.plans.votes import final_votes, clamp_rating, filter_valid_votes
from reelkeep.schemas import TIMESTAMP_NTZ
from reelkeep.workspace import materialize


def predict_held_out_votes(votes: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict final votes whose ID is a multiple of `holdout_modulus`, training on the rest."""
    latest_votes = materialize(final_votes(votes), "final-votes")
    is_holdout = F.col("event_id") % holdout_modulus == 0
    model = factorize(latest_votes.filter(~is_holdout), "voter_id", "tconst")
    holdout = latest_votes.filter(is_holdout).select(
        "event_id", "voter_id", "tconst", "rating"
    )
    prediction = round_prediction(clamp_rating(F.col("predicted")))
    return model.predict(holdout).withColumn("predicted", prediction)


def recommend_movies(
    votes: DataFrame,
    basics: DataFrame,
    cutoff: datetime,
    n: int = 10,
    min_movies: int = 5,
    num_segments: int = 8,
) -> DataFrame:
    """For each voter with at least `min_movies` rated movies, rank the top `n` they have not rated.

    Only votes received before `cutoff` are used. Voters are clustered by the genres they rate, and
    all rated movies are ranked per segment by voter count in that segment, then overall. Each
    voter gets the highest-ranked movies they have not rated, at any depth in the ranking, without
    a cross join of voters and movies.
    """
    movies = distinct_titles(basics.filter(is_movie()), "genres").withColumn(
        "genres", genre_list()
    )
    prior_votes = votes.filter(
        F.col("received_at") < F.lit(cutoff.isoformat()).cast(TIMESTAMP_NTZ)
    )
    interactions = (
        filter_valid_votes(prior_votes, "voter_id")
        .select("voter_id", "tconst")
        .distinct()
    )
    interactions = materialize(
        join_skewed(interactions, movies, "tconst"), "rated-movies"
    )

    voter_segments = cluster_by_genres(interactions, num_segments, min_movies)
    interactions = join_skewed(
        interactions.drop("genres"), voter_segments.drop("titles"), "voter_id", "left"
    )
    rankings = materialize(_rank_per_segment(interactions, num_segments), "rankings")
    rated_ranks = join_skewed(interactions, rankings, ["segment", "tconst"])
    unrated_ranks = first_unused_ranks(rated_ranks, ["voter_id", "segment"], n)
    return join_skewed(unrated_ranks, rankings, ["segment", "rank"]).select(
        "voter_id", RANK, "tconst"
    )


def _rank_per_segment(interactions: DataFrame, num_segments: int) -> DataFrame:
    segment_counts = F.array(
        *(F.count_if(F.col("segment") == segment) for segment in range(num_segments))
    )
    voter_counts = (
        interactions.groupBy("tconst")
        .agg(F.count("*").alias("all_voters"), segment_counts.alias("by_segment"))
        .select(
            "tconst",
            "all_voters",
            F.posexplode("by_segment").alias("segment", "voters"),
        )
    )
    sort_keys = [descending_key("voters"), descending_key("all_voters"), "tconst"]
    ranked = OrderedGroups.of(voter_counts, ["segment"], sort_keys).with_running_sums(
        rank=F.lit(1)
    )
    return ranked.rows.select("segment", "rank", "tconst")
