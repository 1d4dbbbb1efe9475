"""Helpers for building small test tables and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelkeep import schemas
from reelkeep.statements import statement

TABLE_SCHEMAS = {
    "title_basics": schemas.BASICS_SCHEMA,
    "title_akas": schemas.AKAS_SCHEMA,
    "basics_lines": schemas.LINES_SCHEMA,
    "akas_lines": schemas.LINES_SCHEMA,
    "rating_votes": schemas.VOTES_SCHEMA,
    "rating_messages": schemas.MESSAGES_SCHEMA,
    "rating_updates": schemas.UPDATES_SCHEMA,
}

Row = tuple | Mapping[str, Any]


def make_arrow_table(columns: StructType, rows: Iterable[Row]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(columns))


def make_df(
    spark: SparkSession, columns: StructType | str, rows: Iterable[Row]
) -> DataFrame:
    if isinstance(columns, str):
        columns = StructType.fromDDL(columns)
    return spark.createDataFrame(make_arrow_table(columns, rows), columns)


def make_random_votes(
    spark: SparkSession, num_votes: int, num_voters: int, num_titles: int
) -> DataFrame:
    """Generate synthetic votes distributed uniformly across voters and titles."""
    return spark.range(num_votes).selectExpr(
        "id AS event_id",
        f"pmod(xxhash64(id, 1), {num_voters}) AS voter_id",
        f"string(pmod(xxhash64(id, 2), {num_titles})) AS tconst",
        "pmod(hash(id), 10) + 1 AS rating",
    )


def write_data_folder(
    folder: Path, base: str | None = None, **rows: Iterable[Row]
) -> str:
    """Write one Parquet file per table, appending `rows` to any rows from the `base` folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(schema, rows.get(name, []))
        if base:
            base_table = pq.read_table(f"{base}/{name}.parquet").cast(table.schema)
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: Iterable[tuple],
    within: float = 1e-10,
) -> None:
    """Assert that rows match as multisets, comparing floats with relative tolerance `within`."""
    if isinstance(actual, DataFrame | pa.Table):
        actual = collect_tuples(actual)
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, within) for a, b in pairs
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(expected)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def query_records(data_dir: str, statement_name: str) -> list[dict[str, Any]]:
    """Run one of the library's SQL statements in DuckDB and return its rows as dictionaries."""
    return query_duckdb(data_dir, statement(statement_name)).to_pylist()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, statement_name: str
) -> None:
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, statement(statement_name))
    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    assert_same_rows(actual, collect_tuples(expected))


def data_files(folder: Path | str) -> dict[Path, int]:
    """Map each part file under `folder` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(folder).rglob("part-*")}


def get_final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a: Any, b: Any, within: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=within, abs_tol=1e-12)
    return a == b
