"""Catalog localization metrics by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.fingerprints import fingerprint
from reelkeep.functions.picks import descending_key
from reelkeep.functions.titles import is_movie
from reelkeep.operators.candidates import candidate_pairs
from reelkeep.operators.gaps import first_unused_ranks
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.operators.ranking import RANK
from reelkeep.plans.catalog import distinct_titles, join_titles
from reelkeep.plans.votes import title_totals
from reelkeep.workspace import materialize


def compute_region_coverage(akas: DataFrame, basics: DataFrame) -> DataFrame:
    """Count the titles named in each region, and those with a name other than the original.

    `coverage` is the fraction of all titles with a name in the region. `main_language` is the
    language with the most titles in the region, with ties broken by the lowest language code.
    """
    titles = distinct_titles(basics, "originalTitle")
    names = join_titles(akas.dropna(subset=["region", "title"]), titles)
    # Count each name under its language and under null, which represents the region total.
    scopes = F.explode(F.array("language", F.lit(None)))
    per_scope = (
        names.withColumn("scope", scopes)
        .groupBy("region", "scope", "titleId")
        .agg(F.bool_or(F.col("title") != F.col("originalTitle")).alias("is_renamed"))
        .groupBy("region", "scope")
        .agg(F.count("*").alias("named"), F.count_if("is_renamed").alias("renamed"))
    )
    sort_key = F.when(
        F.col("scope").isNotNull(), F.struct(descending_key("named"), "scope")
    )
    per_region = per_scope.groupBy("region").agg(
        F.max("named").alias("titles"),
        F.max("renamed").alias("renamed_titles"),
        F.min_by("scope", sort_key).alias("main_language"),
    )
    coverage = F.col("titles") / titles.agg(F.count("*")).scalar()
    return per_region.select(
        "region",
        "titles",
        "renamed_titles",
        coverage.alias("coverage"),
        "main_language",
    )


def compute_region_overlap(akas: DataFrame) -> DataFrame:
    """Compute title counts and the Jaccard `overlap` for each pair of regions sharing a title.

    Titles are first counted per distinct region set, identified by a fingerprint. Region pairs
    are generated for only one representative title per set, and in tiles for very large sets.
    """
    listings = materialize(
        akas.select("titleId", "region").dropna().distinct(), "listings"
    )
    region_counts = listings.groupBy("region").count().toDF("region_a", "titles_a")
    region_pairs = explode_region_pairs(listings).groupBy("region_a", "region_b")
    region_pairs = region_pairs.agg(F.sum("titles").alias("shared_titles"))
    union_size = F.col("titles_a") + F.col("titles_b") - F.col("shared_titles")
    return (
        region_pairs.join(region_counts, "region_a")
        .join(region_counts.toDF("region_b", "titles_b"), "region_b")
        .select("region_a", "region_b", "titles_a", "titles_b", "shared_titles")
        .withColumn("overlap", F.col("shared_titles") / union_size)
    )


def find_top_localization_gaps(
    akas: DataFrame, basics: DataFrame, votes: DataFrame, n: int = 100
) -> DataFrame:
    """Return each region's `n` most-voted movies that have no localized name.

    Ranks movies globally by vote count, then finds the first ranks missing from each region.
    This avoids a cross join of regions and movies.
    """
    movies = distinct_titles(basics.filter(is_movie()), "primaryTitle")
    totals = (
        title_totals(votes)
        .join(movies, "tconst")
        .select("tconst", "primaryTitle", "votes")
    )
    ordered = OrderedGroups.of(totals, [], [descending_key("votes"), "tconst"])
    ranked = ordered.with_running_sums(rank=F.lit(1)).rows
    names = akas.dropna(subset="region").select(
        "region", F.col("titleId").alias("tconst")
    )
    used_ranks = join_skewed(names.distinct(), ranked, "tconst", "left").select(
        "region", "rank"
    )
    gaps = join_skewed(first_unused_ranks(used_ranks, ["region"], n), ranked, "rank")
    return gaps.select("region", RANK, "tconst", "primaryTitle", "votes")


def explode_region_pairs(listings: DataFrame) -> DataFrame:
    """Return the pairs in each distinct region set, with the count of `titles` with that set."""
    hashes = fingerprint("region")
    region_sets = (
        listings.groupBy("titleId")
        .agg(*(F.sum(value).alias(name) for name, value in hashes.items()))
        .groupBy(*hashes)
        .agg(F.min("titleId").alias("titleId"), F.count("*").alias("titles"))
    )
    members = materialize(
        join_skewed(listings, region_sets.drop(*hashes), "titleId"), "markets"
    )
    members = members.withColumn("market", F.struct("region", "titles"))
    pairs = candidate_pairs(members, ["titleId"], "market")
    return pairs.selectExpr(
        "left.region AS region_a", "right.region AS region_b", "left.titles"
    )
