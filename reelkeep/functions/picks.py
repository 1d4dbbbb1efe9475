"""Aggregates that select one row per group.

Unlike window functions, they partially aggregate before the shuffle, so skewed groups are safe.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def descending_key(column: str) -> Column:
    """Return a sort key that orders an integer column from highest to lowest."""
    return F.bitwise_not(column)


def nulls_last_key(column: str) -> Column:
    """Return a sort key that orders nulls after all other values."""
    return F.struct(F.col(column).isNull(), F.col(column))


def min_row_by(
    columns: Sequence[str],
    order_by: Sequence[Column | str],
    condition: Column | None = None,
) -> Column:
    """Return a struct of `columns` from the first row by `order_by` that meets `condition`.

    The result is null if no row matches.
    """
    sort_key = F.struct(*order_by)
    return F.min_by(
        F.struct(*columns),
        sort_key if condition is None else F.when(condition, sort_key),
    )


def max_row_by(columns: Sequence[str], order_by: Sequence[Column | str]) -> Column:
    """Return a struct of `columns` from the last row by `order_by`."""
    return F.max_by(F.struct(*columns), F.struct(*order_by))
