"""Detection of likely duplicate movies stored under different ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.text import (
    character_ngrams,
    normalize_name,
    has_text,
    normalize_alphanumeric,
)
from reelkeep.functions.titles import is_movie
from reelkeep.operators.components import connected_components
from reelkeep.operators.joins import join_salted, join_skewed
from reelkeep.operators.minhash import find_similar_pairs
from reelkeep.plans.catalog import distinct_titles
from reelkeep.workspace import materialize


def find_near_duplicates(basics: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find pairs of same-year movies whose primary title similarity is at least `threshold`.

    `similarity` is the exact Jaccard index of the titles' character trigrams, ignoring case,
    spaces and punctuation. Identical titles are always found; MinHash misses about 1 in 500
    pairs right at the threshold.
    """
    movies_with_year = basics.filter(is_movie() & F.col("startYear").isNotNull())
    movies = distinct_titles(movies_with_year, "startYear", "primaryTitle")
    trigrams = character_ngrams(normalize_alphanumeric(F.col("primaryTitle")), 3)
    trigram_sets = movies.select(
        F.col("tconst").alias("id"), "startYear", trigrams.alias("items")
    )
    return find_similar_pairs(trigram_sets, threshold, within=["startYear"]).select(
        F.col("left").alias("tconst_a"),
        F.col("right").alias("tconst_b"),
        "startYear",
        "similarity",
    )


def find_duplicate_clusters(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Return each movie with its cluster id (the cluster's lowest movie id) and cluster size.

    Clusters are the connected components of same-year movies that share any name, ignoring case
    and surrounding spaces. Each movie is linked only to the lowest id with the same name, which
    gives the same components with one edge per movie name instead of one per pair of movies.
    """
    movies = distinct_titles(
        basics.filter(is_movie()), "startYear", "primaryTitle", "originalTitle"
    )
    names = materialize(_get_names_by_year(akas, movies), "movie-names")
    shared_names = (
        names.groupBy("startYear", "name")
        .agg(F.min("tconst").alias("first_bearer"), F.count("*").alias("bearers"))
        .filter(F.col("bearers") > 1)
    )
    edges = join_skewed(names, shared_names, ["startYear", "name"]).select(
        "tconst", "first_bearer"
    )
    clusters = connected_components(edges).withColumnRenamed("node", "tconst")
    return movies.join(clusters, "tconst", "left").select(
        "tconst",
        F.coalesce("component", "tconst").alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
    )


def _get_names_by_year(akas: DataFrame, movies: DataFrame) -> DataFrame:
    with_year = movies.filter(F.col("startYear").isNotNull())
    main_names = with_year.withColumn(
        "title", F.explode(F.array("primaryTitle", "originalTitle"))
    )
    alt_names = join_salted(
        akas.select(F.col("titleId").alias("tconst"), "title"), with_year, "tconst"
    )
    return (
        main_names.unionByName(alt_names)
        .filter(has_text(F.col("title")))
        .select("startYear", normalize_name(F.col("title")).alias("name"), "tconst")
        .distinct()
    )
