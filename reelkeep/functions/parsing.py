"""Strict parsing of raw text. Invalid values become null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from reelkeep.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ

NULL_MARKER = "\\N"

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33

# Required format for each type. Spark's casts alone would also accept padding and other
# date formats.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?",
    TIMESTAMP_NTZ: "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def with_optimizer_barrier(*columns: Column) -> Column:
    """Wrap named columns in a single-row generator, for use in a `select`.

    This stops Spark from inlining their expressions into every downstream filter that uses them.
    """
    return F.inline(F.array(F.struct(*columns)))


def row_index_in_partition() -> Column:
    """Return the row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def split_fields(line: Column, num_fields: int | None = None) -> Column:
    """Split a line on tabs, preserving empty fields, including trailing ones.

    If `num_fields` is set, split off only that many and leave the remainder in one extra field.
    """
    return F.split(line, "\t", -1 if num_fields is None else num_fields + 1)


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"\A[ \t]*\z")


def null_if_missing(field: Column, null_marker: str | None = NULL_MARKER) -> Column:
    """Replace empty strings and `null_marker` with null."""
    null_values = [""] if null_marker is None else ["", null_marker]
    return F.when(~field.isin(null_values), field)


def parse_as_type(text: Column, data_type: DataType) -> Column:
    """Parse text as `data_type`, returning null if it is malformed or out of range."""
    if data_type == TEXT:
        return text
    if data_type not in _TYPE_PATTERNS:
        return text.try_cast(data_type)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
