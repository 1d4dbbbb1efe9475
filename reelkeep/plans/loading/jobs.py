"""Ingestion and validation jobs for the raw delivery in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelkeep.operators.compare import stack
from reelkeep.plans.loading.screening import load_with_quarantine, validate_files
from reelkeep.schemas import AKAS_SCHEMA, BASICS_SCHEMA, LEGACY_AKAS_SCHEMA
from reelkeep.sources.lake import Lake
from reelkeep.sources.lines import get_first_header, restore_files
from reelkeep.sources.tables import Tables
from reelkeep.sources.tsv import LEGACY_DIALECT, Dialect, describe_tsv, read_tsv
from reelkeep.workspace import new_temp_folder, run_concurrently


def load_akas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the akas files as typed rows; a malformed field does not affect the rest of its row."""
    return read_tsv(
        spark, restore_files(Tables(spark, data_dir).akas_lines), AKAS_SCHEMA
    )


def load_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the basics files as typed rows; a malformed field does not affect the rest of its row."""
    return read_tsv(
        spark, restore_files(Tables(spark, data_dir).basics_lines), BASICS_SCHEMA
    )


def load_akas_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the akas files for legacy consumers: integer `types`, null markers kept in strings."""
    akas_dir = restore_files(Tables(spark, data_dir).akas_lines)
    return read_tsv(spark, akas_dir, LEGACY_AKAS_SCHEMA, Dialect(missing=None))


def tsv_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy load with CSV quoting enabled, to reproduce the old table during a migration.

    Enclosing quotes are stripped, and an unclosed quote consumes the rest of its line.
    """
    akas_dir = restore_files(Tables(spark, data_dir).akas_lines)
    return read_tsv(spark, akas_dir, LEGACY_AKAS_SCHEMA, LEGACY_DIALECT)


def load_repartitioned(
    spark: SparkSession, data_dir: str, num_partitions: int = 200
) -> DataFrame:
    """Write the basics data as `num_partitions` evenly sized Parquet files and read it back."""
    lake = Lake(spark, new_temp_folder(spark, "basics"), columns=BASICS_SCHEMA)
    lake.write(load_basics(spark, data_dir).repartition(num_partitions))
    return lake.read()


def tsv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types from the delivered files without a declared schema."""

    def infer_schema(lines: DataFrame, _: StructType) -> DataFrame:
        inferred = describe_tsv(spark, restore_files(lines))
        return inferred if get_first_header(lines) else inferred.limit(0)

    return _union_sources(spark, data_dir, infer_schema)


def tsv_scan_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from both sources and return quarantined lines with rejection reasons."""

    def load_source(lines: DataFrame, source_schema: StructType) -> DataFrame:
        output_dir = new_temp_folder(spark, "screened")
        return load_with_quarantine(
            lines, source_schema, f"{output_dir}/rows", f"{output_dir}/quarantine"
        )

    return _union_sources(spark, data_dir, load_source)


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivered file has the header and field count a positional load requires."""
    return _union_sources(spark, data_dir, validate_files)


def _union_sources(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, StructType], DataFrame],
) -> DataFrame:
    tables = Tables(spark, data_dir)
    akas, basics = run_concurrently(
        spark,
        lambda: transform(tables.akas_lines, AKAS_SCHEMA),
        lambda: transform(tables.basics_lines, BASICS_SCHEMA),
    )
    return stack("source", akas=akas, basics=basics)
