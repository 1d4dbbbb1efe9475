"""Title runtime statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.titles import decade, is_movie_with_runtime
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.quantiles import cumulative_histogram, median, quantile
from reelkeep.plans.catalog import distinct_titles
from reelkeep.schemas import INT, LONG

_PERCENTILES = (10, 50, 90, 99)


def compute_yearly_trend(basics: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute the movie count, mean and median runtime, and trailing averages for each year.

    `previous_avg` is the mean for the previous calendar year. `moving_avg` is the mean over all
    movies in the trailing `window_years` calendar years, including the row's own year.
    """
    dated_movies = basics.filter(
        is_movie_with_runtime() & F.col("startYear").isNotNull()
    )
    movies = distinct_titles(dated_movies, "startYear", "runtimeMinutes")
    yearly_stats = (
        cumulative_histogram(movies, ["startYear"], "runtimeMinutes")
        .groupBy("startYear")
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.col("value") * F.col("count")).alias("minutes"),
            median().alias("median"),
        )
    )
    # Explode each year into every year whose lookback includes it; `age` is the lag in years.
    age = F.col("age")
    mean = F.col("minutes") / F.col("n")
    in_window = (age < window_years).cast(INT)
    moving_avg = F.try_divide(
        F.sum(F.col("minutes") * in_window), F.sum(F.col("n") * in_window)
    )
    return (
        yearly_stats.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_years - 1, 1))))
        )
        .groupBy((F.col("startYear").cast(LONG) + age).try_cast(INT).alias("startYear"))
        .agg(
            F.max(F.when(age == 0, F.col("n"))).alias("movies"),
            F.max(F.when(age == 0, mean)).alias("avg_runtime"),
            F.max(F.when(age == 0, F.col("median"))).alias("median_runtime"),
            F.max(F.when(age == 1, mean)).alias("previous_avg"),
            moving_avg.alias("moving_avg"),
        )
        .filter(F.col("movies").isNotNull())
    )


def find_outliers(basics: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return titles whose runtime is an outlier for their title type.

    An outlier is more than `iqr_multiplier` times the interquartile range (IQR) below `q1` or
    above `q3`. The quartiles are exact.
    """
    titles = distinct_titles(basics, "titleType", "runtimeMinutes").dropna()
    quartiles = (
        cumulative_histogram(titles, ["titleType"], "runtimeMinutes")
        .groupBy("titleType")
        .agg(quantile(1, 4).alias("q1"), quantile(3, 4).alias("q3"))
    )
    runtime = F.col("runtimeMinutes")
    margin = (F.col("q3").cast(LONG) - F.col("q1")) * iqr_multiplier
    side = F.when(runtime < F.col("q1") - margin, "low").when(
        runtime > F.col("q3") + margin, "high"
    )
    flagged = join_skewed(titles, quartiles, "titleType").withColumn("side", side)
    return flagged.filter(F.col("side").isNotNull())


def approximate_percentiles(
    basics: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute the title count and approximate runtime percentiles per title type and decade.

    Titles with a null runtime are excluded. Each percentile is an actual runtime from the group,
    with a rank error of at most `relative_error` times the group size.
    """
    titles_with_runtime = basics.filter(F.col("runtimeMinutes").isNotNull())
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    estimates = F.percentile_approx(
        "runtimeMinutes", probabilities, int(1 / relative_error)
    )
    return (
        distinct_titles(titles_with_runtime, "titleType", "startYear", "runtimeMinutes")
        .groupBy("titleType", decade().alias("decade"))
        .agg(
            F.count("*").alias("titles"),
            *(
                estimates[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )
