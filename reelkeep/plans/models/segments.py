"""Cluster voters into segments by the genres they rate."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.titles import genre_list
from reelkeep.functions.vectors import sparse_vector
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import filter_valid_votes
from reelkeep.schemas import TEXT
from reelkeep.workspace import (
    cached,
    materialize,
    estimate_num_partitions,
    run_concurrently,
    small_tasks,
)

# A single k-means run often converges to a poor local optimum, so keep the best of several.
_NUM_KMEANS_RUNS = 3


def assign_audience_segments(
    votes: DataFrame, basics: DataFrame, num_segments: int = 6, min_titles: int = 10
) -> DataFrame:
    """Assign a `segment` to each voter who has rated at least `min_titles` titles with genres."""
    titles = distinct_titles(basics, "genres").withColumn("genres", genre_list())
    interactions = (
        filter_valid_votes(votes, "voter_id").select("voter_id", "tconst").distinct()
    )
    interactions = join_skewed(
        interactions, titles.filter(F.size("genres") > 0), "tconst"
    )
    return cluster_by_genres(interactions, num_segments, min_titles)


def cluster_by_genres(
    interactions: DataFrame, num_segments: int, min_titles: int
) -> DataFrame:
    """Assign zero-based segments using k-means on each genre's share of a voter's titles.

    `interactions` has one row per `voter_id` and title, with the title's `genres` array. Each
    genre gets its own feature dimension, regardless of cardinality.
    """
    spark = interactions.sparkSession
    with small_tasks(interactions):
        profiles = _build_voter_profiles(
            materialize(_count_titles_by_genre(interactions), "genre-counts"),
            min_titles,
        )
    if profiles.isEmpty():
        return profiles.select("voter_id", "titles", F.lit(0).alias("segment"))
    # Initial centroids are sampled by position, so fix partitioning and order for reproducibility.
    partitioned = profiles.repartition(estimate_num_partitions(profiles), "voter_id")
    with cached(partitioned.sortWithinPartitions("voter_id")) as training:
        estimators = [
            KMeans(k=num_segments, seed=seed, predictionCol="segment")
            for seed in range(_NUM_KMEANS_RUNS)
        ]
        models = run_concurrently(
            spark, *(partial(estimator.fit, training) for estimator in estimators)
        )
    # Runs can label the same clusters differently, so floating-point error must not break the tie.
    min_cost = min(model.summary.trainingCost for model in models)
    best_model = next(
        m for m in models if math.isclose(m.summary.trainingCost, min_cost)
    )
    return best_model.transform(profiles).drop("features")


def _count_titles_by_genre(interactions: DataFrame) -> DataFrame:
    """Count titles per voter and `genre`. The null-genre row holds the voter's total."""
    genres = F.array_append(F.nvl("genres", F.array()), F.lit(None).cast(TEXT))
    return (
        interactions.withColumn("genre", F.explode(genres))
        .groupBy("voter_id", "genre")
        .count()
    )


def _build_voter_profiles(genre_counts: DataFrame, min_titles: int) -> DataFrame:
    """Return each voter's `titles` count and a sparse feature vector of genre shares."""
    genre_index = OrderedGroups.of(
        genre_counts.select("genre").dropna().distinct(), [], ["genre"]
    )
    genre_index = materialize(
        genre_index.with_running_sums(number=F.lit(1)).rows, "genres"
    )
    entry = F.when(F.isnotnull("genre"), F.struct("number", "count"))
    voters = (
        join_skewed(genre_counts, genre_index, "genre", "left")
        .groupBy("voter_id")
        .agg(
            F.max("count").alias("titles"),
            F.sort_array(F.collect_list(entry)).alias("entries"),
        )
        .filter(F.col("titles") >= min_titles)
    )
    indices = F.transform("entries.number", lambda number: number - 1)
    shares = F.transform("entries.count", lambda count: count / F.col("titles"))
    features = sparse_vector(max(genre_index.count(), 1), indices, shares).alias(
        "features"
    )
    return materialize(voters.select("voter_id", "titles", features), "profiles")
