"""Train/test split assignment and token features for title models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelkeep.functions.text import normalize_name, words
from reelkeep.functions.titles import decade, genre_list

TRAIN = "train"
TEST = "test"
FILL = "fill"

_HOLDOUT_ID_SUFFIXES = ["0", "5"]


def row_kind(id_column: str, label: Column) -> Column:
    """Assign `fill` if unlabeled, else `test` for a deterministic 20% of titles, else `train`."""
    is_holdout = F.right(F.col(id_column), F.lit(1)).isin(_HOLDOUT_ID_SUFFIXES)
    return (
        F.when(label.isNull(), FILL)
        .when(is_holdout, TEST)
        .otherwise(TRAIN)
        .alias("row_kind")
    )


def is_training() -> Column:
    """Return whether the row is in the training set. All other rows receive a prediction."""
    return F.col("row_kind") == TRAIN


def round_prediction(prediction: Column) -> Column:
    """Round to four decimal places, since further digits vary with task completion order."""
    return F.round(prediction, 4)


def release_tokens() -> Column:
    """Return tokens for the title's type, adult flag, decade, and whether it has ended."""
    return F.array(
        _token("type", _normalized_title_type()),
        _token("adult", F.col("isAdult") == 1),
        _token("decade", decade()),
        _token("ended", F.col("endYear").isNotNull()),
    )


def genre_tokens() -> Column:
    """Return tokens for each genre, both alone and crossed with the title's genre count.

    One genre out of three is a weaker signal than a title's only genre.
    """
    genres = genre_list()
    return F.concat(
        F.transform(genres, lambda genre: _token("genre", genre)),
        F.transform(genres, lambda genre: _token("genre of", F.size(genres), genre)),
    )


def runtime_tokens() -> Column:
    """Return a token crossing title type with runtime, in log-scale buckets about 20% wide."""
    return F.array(
        _token(
            "runtime", _normalized_title_type(), F.floor(F.log("runtimeMinutes") * 5)
        )
    )


def name_tokens() -> Column:
    """Return the distinct words in the primary and original titles."""
    return F.array_distinct(words(F.concat_ws(" ", "primaryTitle", "originalTitle")))


def _normalized_title_type() -> Column:
    return normalize_name(F.col("titleType"))


def _token(prefix: str, *values: Column) -> Column:
    """Build a prefixed feature token. The colon prevents collisions with name tokens."""
    return F.concat_ws(":", F.lit(f"{prefix}:"), *values)
