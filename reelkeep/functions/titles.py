"""Business rules for the catalog, defined as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_movie() -> Column:
    """Return whether the title's type is exactly `movie`."""
    return F.col("titleType") == "movie"


def is_movie_with_runtime() -> Column:
    """Return whether the title is a movie with a non-null runtime."""
    return is_movie() & F.col("runtimeMinutes").isNotNull()


def is_original_name() -> Column:
    """Return whether the name is flagged as original."""
    return F.col("isOriginalTitle") == 1


def is_regional_name() -> Column:
    """Return whether the name is flagged as non-original, or null if the flag is null."""
    return F.col("isOriginalTitle") != 1


def is_renaming() -> Column:
    """Return whether the name is regional and is not an exact match for the original title."""
    return is_regional_name() & (F.col("title") != F.col("originalTitle"))


def is_renaming_with_ordering() -> Column:
    """Return whether the name is a renaming with an `ordering`, which reports use to select one."""
    return is_renaming() & F.col("ordering").isNotNull()


def genre_list() -> Column:
    """Return the title's distinct, trimmed, non-empty genres in ascending order; never null."""
    genres = F.regexp_extract_all(
        F.coalesce("genres", F.lit("")), F.lit("[^, ](?:[^,]*[^, ])?"), 0
    )
    return F.sort_array(F.array_distinct(genres))


def decade() -> Column:
    """Round `startYear` down to a multiple of ten."""
    return F.try_subtract("startYear", F.pmod("startYear", F.lit(10)))
