"""Title counts by genre and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.titles import decade, genre_list, is_movie
from reelkeep.plans.catalog import distinct_titles
from reelkeep.schemas import INT

SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def aggregate_by_genre_and_decade(basics: DataFrame) -> DataFrame:
    """Compute movie counts and mean runtime per `grain`: `genre_decade`, `genre`, `decade`, `all`.

    A movie is counted under each of its genres, but only once in totals across genres. A null
    genre or decade forms its own group; `grain` distinguishes those rows from subtotal rows.
    """
    movies = distinct_titles(
        basics.filter(is_movie()), "genres", "startYear", "runtimeMinutes"
    )
    partial_aggregates = (
        movies.select(
            F.posexplode_outer(genre_list()).alias("place", "genre"),
            decade().alias("decade"),
            "runtimeMinutes",
        )
        .groupBy(
            "genre",
            "decade",
            (F.coalesce("place", F.lit(0)) == 0).alias("is_first_genre"),
        )
        .agg(
            F.count("*").alias("n"),
            F.count("runtimeMinutes").alias("timed"),
            F.sum("runtimeMinutes").alias("minutes"),
        )
    )

    def sum_at_grain(column: str) -> Column:
        first_genre_sum = F.sum(F.when(F.col("is_first_genre"), F.col(column)))
        return F.when(F.grouping("genre") == 1, first_genre_sum).otherwise(
            F.sum(column)
        )

    grain = F.lit(["genre_decade", "genre", "decade", "all"])[F.grouping_id()]
    return (
        partial_aggregates.cube("genre", "decade")
        .agg(
            grain.alias("grain"),
            sum_at_grain("n").alias("movies"),
            F.try_divide(sum_at_grain("minutes"), sum_at_grain("timed")).alias(
                "avg_runtime"
            ),
        )
        .select("grain", "genre", "decade", "movies", "avg_runtime")
    )


def count_series_per_year(
    basics: DataFrame, first_year: int = 1900, last_year: int = 2024
) -> DataFrame:
    """Count the series that `started`, were `running` and `ended` in each calendar year.

    A series with no end year is treated as ongoing, and one that ends before it starts is
    excluded. Counts are pre-aggregated by year range before the ranges are exploded into years.
    """
    start = F.col("startYear")
    end = F.col("endYear")
    year = F.col("calendar_year")
    clamped_start = F.greatest(start, F.lit(first_year))
    clamped_end = F.least(end, F.lit(last_year))
    is_series_in_range = (
        F.col("titleType").isin(*SERIES_TYPES)
        & start.isNotNull()
        & (clamped_start <= clamped_end)
    )
    titles = distinct_titles(basics.filter(is_series_in_range), "startYear", "endYear")
    range_counts = titles.groupBy(start, end).count()
    calendar = basics.sparkSession.range(first_year, last_year + 1, numPartitions=1)

    def count_series_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return (
        range_counts.withColumn(
            "calendar_year", F.explode(F.sequence(clamped_start, clamped_end))
        )
        .unionByName(
            calendar.select(F.col("id").cast(INT).alias("calendar_year")),
            allowMissingColumns=True,
        )
        .groupBy(year)
        .agg(
            count_series_if(start == year).alias("started"),
            count_series_if(start <= year).alias("running"),
            count_series_if(end == year).alias("ended"),
        )
    )
