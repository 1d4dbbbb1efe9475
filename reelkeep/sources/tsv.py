"""Read TSV files with a header line, using an explicit or inferred schema."""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reelkeep.functions.parsing import (
    NULL_MARKER,
    with_optimizer_barrier,
    parse_as_type,
    is_blank,
    null_if_missing,
    row_index_in_partition,
    split_fields,
)
from reelkeep.schemas import DOUBLE, INT, LONG, TEXT, schema
from reelkeep.sources.tables import empty_table
from reelkeep.workspace import estimate_size_bytes

# Candidate types for schema inference. Each can represent all values of the types before it.
_WIDENING_TYPES = (INT, LONG, DOUBLE, TEXT)

# Spark's CSV parser fails on too many fields and treats U+FFFF as end of line. Excess tabs and
# U+FFFF are therefore escaped during parsing with a carriage return, which no line can contain.
_MAX_PARSED_TABS = 20_000
_TAB_ESCAPE = ("\t", "\rt")
_END_MARKER_ESCAPE = ("\uffff", "\re")


@dataclass(frozen=True)
class Dialect:
    """The null marker and quote character of a TSV format. Set either to None to disable it."""

    missing: str | None = NULL_MARKER
    quote: str | None = None


DELIVERY_DIALECT = Dialect()

# Matches the legacy table load: null markers are kept in strings, and CSV quoting applies.
LEGACY_DIALECT = Dialect(missing=None, quote='"')


def read_tsv(
    spark: SparkSession,
    path: str,
    columns: StructType,
    dialect: Dialect = DELIVERY_DIALECT,
) -> DataFrame:
    """Read one typed row per line, skipping each file's header and blank lines.

    Fields map to columns by position, regardless of the header. Extra fields are dropped. Absent,
    empty, null-marked and unparsable fields become null without affecting the rest of the row.
    """
    fields_df = _split_fields(_read_data_lines(spark, path), columns.names, dialect)
    return fields_df.select(*_cast_columns(columns))


def stream_tsv(
    spark: SparkSession,
    path: str,
    columns: StructType,
    dialect: Dialect = DELIVERY_DIALECT,
) -> DataFrame:
    """Stream TSV files like `read_tsv`, adding each file's modification time as `written`.

    Here Spark's CSV reader drops the headers, and it treats lines of control characters as blank.
    """
    lines_df = spark.readStream.csv(
        path, "line string", header=True, sep="\r\r", quote="\r"
    )
    lines_df = lines_df.withColumn("written", F.col("_metadata.file_modification_time"))
    return _split_fields(lines_df, columns.names, dialect, "written").select(
        *_cast_columns(columns), "written"
    )


def describe_tsv(
    spark: SparkSession, path: str, dialect: Dialect = DELIVERY_DIALECT
) -> DataFrame:
    """Infer the schema of TSV files in a single pass over all lines.

    Returns one row per field in the first file's header: `column_no`, `column_name`, the narrowest
    `data_type` that fits all of its values, and the `non_null` count.
    """
    names = _read_first_header(spark, path)
    fields_df = _split_fields(
        _read_data_lines(spark, path), _positional_column_names(names), dialect
    )
    column_stats = [
        F.struct(
            F.lit(column_no).alias("column_no"),
            F.lit(name).alias("column_name"),
            _infer_narrowest_type(fields_df[column_no - 1]).alias("data_type"),
            F.count(fields_df[column_no - 1]).alias("non_null"),
        )
        for column_no, name in enumerate(names, start=1)
    ]
    if not column_stats:
        output_schema = schema(
            column_no=INT, column_name=TEXT, data_type=TEXT, non_null=LONG
        )
        return empty_table(spark, output_schema)
    return fields_df.agg(F.array(*column_stats).alias("columns")).select(
        F.inline("columns")
    )


def read_tsv_inferred(
    spark: SparkSession, path: str, dialect: Dialect = DELIVERY_DIALECT
) -> DataFrame:
    """Read TSV files like `read_tsv`, using the schema inferred by `describe_tsv`."""
    types_by_name = {dtype.simpleString(): dtype for dtype in _WIDENING_TYPES}
    column_stats = describe_tsv(spark, path, dialect).collect()
    names = [column.column_name for column in column_stats]
    fields = (
        StructField(n, types_by_name[c.data_type])
        for n, c in zip(_positional_column_names(names), column_stats)
    )
    return read_tsv(spark, path, schema(*fields), dialect).toDF(*names)


def _read_data_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every `line` except each file's header in a single splittable scan.

    Each task reads a single block, so a header is the first row of a task whose block is at offset
    zero. The scan is planned with the config of the session that created it, even after the union
    moves it into the caller's session.
    """
    raw_df = _scan_one_block_per_task(spark, path)
    position = F.col("_metadata.file_block_start") + row_index_in_partition()
    lines_df = (
        raw_df.select("value", position.alias("place"))
        .filter("place > 0")
        .select("value")
    )
    return empty_table(spark, schema(line=TEXT)).union(lines_df)


def _scan_one_block_per_task(spark: SparkSession, path: str) -> DataFrame:
    """Scan normal-sized blocks in a new session whose file open cost forces one block per task."""
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    raw_df = scan_session.read.text(path)
    sql_conf = spark._jsparkSession.sessionState().conf()
    bytes_per_core = (
        estimate_size_bytes(raw_df) // spark.sparkContext.defaultParallelism + 1
    )
    block_bytes = min(
        max(bytes_per_core, sql_conf.filesOpenCostInBytes()),
        sql_conf.filesMaxPartitionBytes(),
    )
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    scan_session.conf.set("spark.sql.files.openCostInBytes", block_bytes)
    scan_session.conf.unset("spark.sql.files.maxPartitionNum")
    return raw_df


def _split_fields(
    lines_df: DataFrame, names: list[str], dialect: Dialect, *extra_cols: str
) -> DataFrame:
    """Split each non-blank `line` and map its leading fields to `names`. Absent fields are null."""
    line = F.col("line")
    if dialect.quote:
        fields = _split_quoted(line, len(names), dialect.quote)
    else:
        fields = split_fields(line, len(names))
    split_df = lines_df.filter(~is_blank(line)).select(
        with_optimizer_barrier(fields.alias("fields")), *extra_cols
    )
    values = (
        null_if_missing(F.get("fields", index), dialect.missing)
        for index in range(len(names))
    )
    return split_df.select(
        *(value.alias(name) for value, name in zip(values, names)), *extra_cols
    )


def _split_quoted(line: Column, num_fields: int, quote: str) -> Column:
    def replace_literal(text: Column, old: str, new: str) -> Column:
        return F.replace(text, F.lit(old), F.lit(new))

    def unescape(field: Column) -> Column:
        return replace_literal(
            replace_literal(field, *reversed(_TAB_ESCAPE)),
            *reversed(_END_MARKER_ESCAPE),
        )

    head = F.substring_index(line, "\t", _MAX_PARSED_TABS)
    escaped_tail = replace_literal(F.substr(line, F.length(head) + 1), *_TAB_ESCAPE)
    names = _positional_column_names([""] * max(num_fields, 1))
    schema_ddl = ", ".join(f"{name} string" for name in names)
    options = {"sep": "\t", "quote": quote}
    row = F.from_csv(
        replace_literal(F.concat(head, escaped_tail), *_END_MARKER_ESCAPE),
        schema_ddl,
        options,
    )
    # Bind the row to a lambda variable so the line is parsed once rather than once per field.
    return F.transform(
        F.array(row), lambda parsed: F.array(*(unescape(parsed[n]) for n in names))
    )[0]


def _cast_columns(columns: StructType) -> list[Column]:
    return [
        parse_as_type(F.col(column.name), column.dataType).alias(column.name)
        for column in columns
    ]


def _positional_column_names(names: list[str]) -> list[str]:
    """Return positional placeholders for header names, which may be empty or duplicated."""
    return [f"field_{index}" for index in range(len(names))]


def _read_first_header(spark: SparkSession, path: str) -> list[str]:
    lines_df = spark.read.text(path)
    for file in sorted(lines_df.inputFiles()):
        header_row = spark.read.text(unquote(file)).first()
        if header_row:
            return header_row.value.split("\t")
    return []


def _infer_narrowest_type(field: Column) -> Column:
    """Aggregate to the name of the narrowest type that fits every value, defaulting to string."""
    type_ranks = (
        F.when(parse_as_type(field, dtype).isNotNull(), i)
        for i, dtype in enumerate(_WIDENING_TYPES)
    )
    type_names = F.lit([dtype.simpleString() for dtype in _WIDENING_TYPES])
    return F.coalesce(
        F.get(type_names, F.max(F.coalesce(*type_ranks))), F.lit(TEXT.simpleString())
    )
