"""Rankings of the top-rated movies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelkeep.functions.titles import genre_list, is_movie
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ranking import RANK, top_n, top_n_per_group, top_n_per_step
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import distinct_votes, title_totals, filter_valid_votes
from reelkeep.workspace import materialize


def rank_by_mean(totals: DataFrame, n: int) -> DataFrame:
    """Return the top `n` titles by `avg_rating`, computed from `rating_sum` and `votes`."""
    averages = totals.withColumn("avg_rating", F.col("rating_sum") / F.col("votes"))
    return top_n(averages, [F.desc("avg_rating"), "tconst"], n)


def rank_top_rated_movies(
    votes: DataFrame, basics: DataFrame, n: int = 100, min_votes: int = 10
) -> DataFrame:
    """Return the top `n` movies by mean rating among those with at least `min_votes` votes."""
    movies = distinct_titles(basics.filter(is_movie()), "primaryTitle", "startYear")
    totals = (
        title_totals(votes).filter(F.col("votes") >= min_votes).join(movies, "tconst")
    )
    return rank_by_mean(totals, n).select(
        RANK, "tconst", "primaryTitle", "startYear", "votes", "avg_rating"
    )


def build_daily_charts(
    votes: DataFrame, basics: DataFrame, n: int = 100, min_votes: int = 10
) -> DataFrame:
    """Build an end-of-day `rank_top_rated_movies` snapshot for each `chart_date` with movie votes.

    `previous_rank` is the movie's rank on the previous chart, if any, and `days_listed` is its
    running count of chart appearances. A movie's running totals are computed only for the days
    they change, and each window partition holds at most one row per calendar day.
    """
    deduped = distinct_votes(filter_valid_votes(votes), "received_at")
    daily = deduped.groupBy(
        "tconst", F.col("received_at").cast("date").alias("chart_date")
    ).agg(F.count("*").alias("votes"), F.sum("rating").alias("rating_sum"))
    movies = distinct_titles(basics.filter(is_movie()))
    daily = materialize(daily.join(movies, "tconst", "left_semi"), "daily-votes")
    date_window = Window.orderBy("chart_date")
    dates = (
        daily.select("chart_date")
        .distinct()
        .withColumn("step", F.row_number().over(date_window))
    )
    dates = materialize(dates, "chart-dates")

    title_window = Window.partitionBy("tconst").orderBy("step")
    running_stats = join_skewed(daily, dates, "chart_date").select(
        "tconst",
        F.sum("votes").over(title_window).alias("votes"),
        (
            F.sum("rating_sum").over(title_window) / F.sum("votes").over(title_window)
        ).alias("avg_rating"),
        F.col("step").alias("since"),
        F.lead("step", default=dates.count() + 1).over(title_window).alias("until"),
    )
    eligible = running_stats.filter(F.col("votes") >= min_votes)
    ranked = top_n_per_step(eligible, [F.desc("avg_rating"), "tconst"], n).join(
        dates, "step"
    )
    on_previous_chart = F.lag("step").over(title_window) == F.col("step") - 1
    return ranked.select(
        "chart_date",
        RANK,
        "tconst",
        "votes",
        "avg_rating",
        F.when(on_previous_chart, F.lag(RANK).over(title_window)).alias(
            "previous_rank"
        ),
        F.count("*").over(title_window).alias("days_listed"),
    )


def rank_top_movies_per_genre(
    votes: DataFrame, basics: DataFrame, n: int = 25, prior_votes: int = 25
) -> DataFrame:
    """Return the top `n` movies in each genre by Bayesian average rating.

    Each movie gets `prior_votes` pseudo-votes at the global mean of all movie votes, so a few
    perfect ratings are not enough to rank first.
    """
    movies = distinct_titles(basics.filter(is_movie()), "primaryTitle", "genres")
    totals = title_totals(votes).join(movies, "tconst")
    global_mean = totals.agg(F.sum("rating_sum") / F.sum("votes")).scalar()
    weighted = (F.col("rating_sum") + prior_votes * global_mean) / (
        F.col("votes") + prior_votes
    )
    movie_genres = totals.select(
        "*", weighted.alias("weighted_rating"), F.explode(genre_list()).alias("genre")
    )
    ranked = top_n_per_group(
        movie_genres, ["genre"], [F.desc("weighted_rating"), "tconst"], n
    )
    return ranked.select(
        "genre", RANK, "tconst", "primaryTitle", "votes", "weighted_rating"
    )
