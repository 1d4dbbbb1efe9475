"""Average movie runtime per year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.titles import is_movie_with_runtime
from reelkeep.plans.catalog import count_rows_per_title


def filter_first_listings(names: DataFrame) -> DataFrame:
    """Filter to names with `ordering` 1, which normally leaves one row per title."""
    return names.filter(F.col("ordering") == 1)


def average_runtime_by_year(catalog: DataFrame, exact: bool = False) -> DataFrame:
    """Compute `avgRunTime` per `startYear` from the first listings of movies with a runtime.

    Null years form their own group. The average is truncated to whole minutes unless `exact` is
    set. If the catalog has a `copies` column, as a compacted lake does, rows are weighted by it.
    """
    weight = F.coalesce("copies", F.lit(1)) if "copies" in catalog.columns else F.lit(1)
    return _average_per_year(
        filter_first_listings(catalog).filter(is_movie_with_runtime()), weight, exact
    )


def average_runtime_from_tables(
    akas: DataFrame, basics: DataFrame, exact: bool = False
) -> DataFrame:
    """Compute `average_runtime_by_year` from the typed tables without building the catalog."""
    movies = basics.filter(is_movie_with_runtime())
    listing_counts = count_rows_per_title(
        filter_first_listings(akas), movies, "startYear", "runtimeMinutes"
    )
    return _average_per_year(listing_counts, F.col("copies"), exact)


def _average_per_year(movies: DataFrame, weight: Column, exact: bool) -> DataFrame:
    runtime_sum = F.sum(F.col("runtimeMinutes") * weight)
    row_count = F.sum(weight)
    average = (
        runtime_sum / row_count
        if exact
        else F.call_function("div", runtime_sum, row_count)
    )
    yearly_averages = movies.groupBy("startYear").agg(average.alias("avgRunTime"))
    return yearly_averages.select("avgRunTime", "startYear")
