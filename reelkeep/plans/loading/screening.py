"""Detect malformed input that a permissive, positional load would silently corrupt."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.functions.parsing import (
    parse_as_type,
    is_blank,
    null_if_missing,
    split_fields,
)
from reelkeep.schemas import INT, LINES_SCHEMA, LONG, TEXT, schema
from reelkeep.sources.lines import data_lines, is_header, cast_fields

QUARANTINE_SCHEMA = schema(*LINES_SCHEMA, reason=TEXT)


def validate_lines(
    lines: DataFrame, columns: StructType
) -> tuple[DataFrame, DataFrame]:
    """Split data lines into valid typed rows and rejected lines with their location and `reason`.

    The reason is the first of `too_few_fields`, `too_many_fields`, `missing_id` and `bad_integer`
    that applies. Every data line appears in exactly one of the two results.
    """
    validated = data_lines(lines).withColumn("reason", _rejection_reason(columns))
    valid_rows = validated.filter(F.col("reason").isNull()).select(
        *cast_fields(columns)
    )
    rejected_lines = validated.filter(F.col("reason").isNotNull()).select(
        *QUARANTINE_SCHEMA.names
    )
    return valid_rows, rejected_lines


def load_with_quarantine(
    lines: DataFrame, columns: StructType, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid rows and rejected lines to two new directories and return the rejected lines."""
    valid_rows, rejected_lines = validate_lines(lines, columns)
    valid_rows.write.parquet(output_path)
    rejected_lines.write.parquet(quarantine_path)
    return lines.sparkSession.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def validate_files(
    lines: DataFrame, columns: StructType, tolerated_percent: int = 1
) -> DataFrame:
    """Return each file's header check, line counts by category, and validation result.

    A file is `accepted` if its header exactly matches the column names, it contains data, and at
    most `tolerated_percent` of its data lines have the wrong number of fields.
    """
    line = F.col("line")
    is_data = ~is_header() & ~is_blank(line)
    file_stats = lines.groupBy("file_name").agg(
        F.bool_or(is_header() & (line == "\t".join(columns.names))).alias("header_ok"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(~is_header() & is_blank(line)).alias("blank_lines"),
        F.count_if(is_data & (F.size(split_fields(line)) != len(columns))).alias(
            "misshapen_lines"
        ),
    )
    within_tolerance = (
        F.col("misshapen_lines") * 100 <= F.col("data_lines") * tolerated_percent
    )
    return file_stats.withColumn(
        "accepted", F.col("header_ok") & (F.col("data_lines") > 0) & within_tolerance
    )


def _rejection_reason(columns: StructType) -> Column:
    reason = (
        F.when(F.size("fields") < len(columns), "too_few_fields")
        .when(F.size("fields") > len(columns), "too_many_fields")
        .when(null_if_missing(F.get("fields", 0)).isNull(), "missing_id")
    )
    for index, column in enumerate(columns):
        if column.dataType in (INT, LONG):
            field = null_if_missing(F.get("fields", index))
            is_unparsable = (
                field.isNotNull() & parse_as_type(field, column.dataType).isNull()
            )
            reason = reason.when(is_unparsable, "bad_integer")
    return reason
