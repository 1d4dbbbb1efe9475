"""Parse tables of numbered raw lines, and convert between those tables and delivery files."""

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.functions.parsing import (
    with_optimizer_barrier,
    parse_as_type,
    is_blank,
    null_if_missing,
    row_index_in_partition,
    split_fields,
)
from reelkeep.operators.joins import join_skewed
from reelkeep.workspace import estimate_size_bytes, materialize, new_temp_folder

# These two constants only affect how many files a small delivery is split into.
_STORED_BYTES_PER_LINE = 20
_MIN_LINES_PER_FILE = 5000


def is_header() -> Column:
    """Return a predicate that matches the first line of each file."""
    return F.col("line_no") == 1


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Drop header and blank lines, and split the remaining lines into a `fields` array."""
    data_df = lines_df.filter(~is_header() & ~is_blank(F.col("line")))
    return data_df.select(
        "*", with_optimizer_barrier(split_fields(F.col("line")).alias("fields"))
    )


def cast_fields(columns: StructType) -> list[Column]:
    """Return expressions that cast the `fields` array to the schema's columns by position."""
    return [
        parse_as_type(null_if_missing(F.get("fields", index)), column.dataType).alias(
            column.name
        )
        for index, column in enumerate(columns)
    ]


def parse_lines(
    lines_df: DataFrame, columns: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw lines as `read_tsv` would, with the `keep` columns ahead of the parsed ones."""
    return data_lines(lines_df).select(*keep, *cast_fields(columns))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path`, numbering each line both within its file and globally.

    Large files are read in parallel blocks. Only the per-block line counts are sorted.
    """
    block_keys = ["file_path", "block_start"]
    raw_df = spark.read.text(path).select(
        "_metadata.file_path",
        "_metadata.file_name",
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_id"),
        F.col("value").alias("line"),
    )
    raw_df = materialize(raw_df, "lines")
    blocks_df = raw_df.groupBy(*block_keys).agg(
        F.min("scan_id").alias("first"), F.count("*").alias("n")
    )
    file_window = Window.partitionBy("file_path").orderBy("block_start")
    offsets_df = blocks_df.select(
        *block_keys,
        "first",
        (F.sum("n").over(file_window) - F.col("n")).alias("before_in_file"),
        (F.sum("n").over(Window.orderBy(*block_keys)) - F.col("n")).alias("before"),
    )
    block_line_no = F.col("scan_id") - F.col("first") + 1
    return join_skewed(raw_df, offsets_df, block_keys).select(
        (F.col("before") + block_line_no).alias("line_id"),
        "file_name",
        (F.col("before_in_file") + block_line_no).alias("line_no"),
        "line",
    )


def get_first_header(lines_df: DataFrame) -> str | None:
    """Return the first non-blank header in file name order, or None if there is none."""
    header_row = (
        lines_df.filter(is_header() & ~is_blank(F.col("line")))
        .orderBy("file_name")
        .first()
    )
    return header_row.line if header_row else None


def restore_files(lines_df: DataFrame) -> str:
    """Write raw lines as loadable text files to a new temporary directory and return its path.

    Loading does not depend on which file contains a line, so nothing is shuffled and large files
    are not reassembled. Each task writes its own lines, in files capped at roughly one core's
    share of the data. Every file starts with the delivery's first header.
    """
    spark = lines_df.sparkSession
    # With a blank header line, Spark's CSV reader would drop the first data row instead.
    header = get_first_header(lines_df) or "unnamed"
    estimated_lines = min(
        estimate_size_bytes(lines_df) // _STORED_BYTES_PER_LINE, sys.maxsize
    )
    lines_per_file = max(
        estimated_lines // spark.sparkContext.defaultParallelism, _MIN_LINES_PER_FILE
    )
    is_file_start = row_index_in_partition() % lines_per_file == 0
    data_line = F.when(~is_header(), F.col("line"))
    text = F.concat_ws("\n", F.when(is_file_start, header), data_line)
    output_dir = new_temp_folder(spark, "delivery")
    lines_df.select(text).write.option("maxRecordsPerFile", lines_per_file).text(
        output_dir
    )
    return output_dir
