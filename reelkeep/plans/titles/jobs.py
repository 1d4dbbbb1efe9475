"""Jobs that compute statistics from the title basics table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.plans.titles import counts, runtimes
from reelkeep.sources.tables import Tables


def runtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly movie runtimes: mean, median, prior-year mean and five-year moving average."""
    return runtimes.compute_yearly_trend(Tables(spark, data_dir).basics)


def runtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runtime outliers within each title type, which distort averages and rankings."""
    return runtimes.find_outliers(Tables(spark, data_dir).basics)


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate runtime percentiles for each title type and decade."""
    return runtimes.approximate_percentiles(Tables(spark, data_dir).basics)


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute movie counts and mean runtime by genre and decade, with subtotals."""
    return counts.aggregate_by_genre_and_decade(Tables(spark, data_dir).basics)


def series_on_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the TV series that started, were running and ended in each year from 1900 to 2024."""
    return counts.count_series_per_year(Tables(spark, data_dir).basics)
