"""Change feeds from two snapshots. Comparison is exact and null-safe; null differs from ""."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.operators.compare import count_on_both_sides
from reelkeep.schemas import TITLE_ATTRIBUTES_SCHEMA

_NAME_KEY_COLUMNS = ("titleId", "title", "region", "language")


def diff_titles(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return added, removed and changed titles, with non-key columns in `old` and `new` structs.

    Each input must have one row per `tconst`. A struct is null if that snapshot lacks the title.
    """

    def nest_attributes(titles: DataFrame, alias: str) -> DataFrame:
        return titles.select(
            "tconst", F.struct(*titles.drop("tconst").columns).alias(alias)
        )

    has_changes = F.col("old").isNull() | F.col("new").isNull()
    for attr in TITLE_ATTRIBUTES_SCHEMA.names:
        has_changes |= _is_changed(attr)
    return (
        nest_attributes(old, "old")
        .join(nest_attributes(new, "new"), "tconst", "full")
        .filter(has_changes)
    )


def build_title_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per `added`, `removed` or `changed` title; `changed` rows list the columns."""
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = F.concat_ws(
        ",",
        *(F.when(_is_changed(attr), attr) for attr in TITLE_ATTRIBUTES_SCHEMA.names)
    )
    return diff_titles(old, new).select(
        "tconst",
        change_type.alias("change_type"),
        F.when(change_type == "changed", changed_columns).alias("changed_columns"),
    )


def build_name_change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per `added` or `removed` name, ignoring duplicates and renumbering."""
    in_old = F.col("left_rows") > 0
    in_new = F.col("right_rows") > 0
    return (
        count_on_both_sides(old, new, _NAME_KEY_COLUMNS)
        .filter(F.col("titleId").isNotNull() & (in_old != in_new))
        .select(
            *_NAME_KEY_COLUMNS,
            F.when(in_new, "added").otherwise("removed").alias("change_type")
        )
    )


def _is_changed(attr: str) -> Column:
    return ~F.col("old")[attr].eqNullSafe(F.col("new")[attr])
