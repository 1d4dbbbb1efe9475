"""Migration of legacy lake files to the corrected schema."""

import re
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.parsing import NULL_MARKER
from reelkeep.operators.joins import join_salted
from reelkeep.schemas import CATALOG_SCHEMA, LEGACY_CATALOG_SCHEMA, TEXT
from reelkeep.sources.lake import Lake

_NAME_KEY_COLUMNS = ["titleId", "ordering", "title", "region"]

# Spark puts the same UUID in every file name of a write, and those files share a schema.
_WRITE_ID_PATTERN = re.compile(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}")


def migrate_legacy_files(lake: Lake) -> None:
    """Rewrite files with an integer `types` column in the corrected schema, skipping the rest.

    The old files are backed up next to the lake. The migration is idempotent: rerunning it, even
    after an interruption at any point, never loses or duplicates rows.
    """
    lake.recover()
    legacy_files, corrected_files = _split_files_by_format(lake)
    if legacy_files:
        migrated = correct_legacy_rows(
            lake.read_files(legacy_files),
            lake.read_files(corrected_files, CATALOG_SCHEMA),
        )
        lake.replace_files(migrated, legacy_files)


def correct_legacy_rows(legacy: DataFrame, corrected: DataFrame) -> DataFrame:
    """Convert null markers in legacy catalog rows to nulls and backfill `types` where possible.

    `types` is backfilled when the corrected rows with the same id, ordering, title and region
    have exactly one distinct non-null value. The join is null-safe.
    """
    string_cols = [
        column.name for column in LEGACY_CATALOG_SCHEMA if column.dataType == TEXT
    ]
    cleaned = legacy.withColumns(
        {name: F.nullif(name, F.lit(NULL_MARKER)) for name in string_cols}
    )
    types_lookup = (
        corrected.select(*_NAME_KEY_COLUMNS, "types")
        .dropna(subset="types")
        .groupBy(*_NAME_KEY_COLUMNS)
        .agg(F.when(F.min("types") == F.max("types"), F.min("types")).alias("types"))
    )
    backfilled = join_salted(
        cleaned.drop("types"), types_lookup, _NAME_KEY_COLUMNS, "left", match_nulls=True
    )
    return backfilled.select(*legacy.columns)


def _split_files_by_format(lake: Lake) -> tuple[list[str], list[str]]:
    """Return the legacy and corrected files, checking the schema of one file per write."""
    files_by_write = defaultdict(list)
    for name in lake.data_files():
        files_by_write[
            match[0] if (match := _WRITE_ID_PATTERN.search(name)) else name
        ].append(name)
    legacy_files, corrected_files = [], []
    for names in files_by_write.values():
        file_schema = lake.spark.read.parquet(f"{lake.path}/{names[0]}").schema
        (
            corrected_files if file_schema["types"].dataType == TEXT else legacy_files
        ).extend(names)
    return legacy_files, corrected_files
