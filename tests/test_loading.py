"""Test input file loading. The malformed lines here are synthetic test data."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from reelkeep.plans.loading.jobs import load_akas, load_repartitioned, tsv_scan_quoted
from reelkeep.plans.loading.screening import validate_lines, validate_files
from reelkeep.schemas import INT, LINES_SCHEMA, TEXT, schema
from reelkeep.sources.lines import parse_lines, read_lines, restore_files
from reelkeep.sources.tsv import (
    LEGACY_DIALECT,
    Dialect,
    describe_tsv,
    read_tsv,
    read_tsv_inferred,
)
from reelkeep.workspace import session_settings
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    collect_tuples,
    write_data_folder,
)

SCHEMA = schema(id=TEXT, number=INT, name=TEXT)
HEADER = "id\tnumber\tname"


def write_lines(path, *lines):
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")
    return str(path)


def make_line_rows(*lines, file_name="a.tsv"):
    return [
        (line_no, file_name, line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_files_and_line_tables_parse_identically_and_null_only_malformed_fields(
    spark, tmp_path
):
    cases = {
        "a\t+7\tplain": ("a", 7, "plain"),
        "\\N\t\\N\t": (None, None, None),
        "short": ("short", None, None),
        "long\t1\tx\textra": ("long", 1, "x"),
        "padded\t 1\t x ": ("padded", None, " x "),
        "decimal\t1.0\tnull": ("decimal", None, "null"),
        "overflow\t2147483648\tNA": ("overflow", None, "NA"),
        "other digits\t٣\t\\\\N": ("other digits", None, "\\\\N"),
        '"open\t2\t"closed"': ('"open', 2, '"closed"'),
        "\x00\t3\t#": ("\x00", 3, "#"),
        "\x1a": ("\x1a", None, None),
        "\x00\x00": ("\x00\x00", None, None),
        "\x0b\t\t\x0c": ("\x0b", None, "\x0c"),
        "wide\t4\tx" + "\t" * 200_000: ("wide", 4, "x"),
        HEADER: ("id", None, "name"),
    }
    lines = [HEADER, "", " \t", *cases]
    path = write_lines(tmp_path / "a.tsv", *lines)
    assert_same_rows(read_tsv(spark, path, SCHEMA), cases.values())
    assert_same_rows(
        parse_lines(make_df(spark, LINES_SCHEMA, make_line_rows(*lines)), SCHEMA),
        cases.values(),
    )


def test_skips_each_header_regardless_of_content_or_compression(spark, tmp_path):
    write_lines(tmp_path / "a.tsv", "WRONG", "a\t1\tx")
    (tmp_path / "b.tsv.gz").write_bytes(
        gzip.compress(f"{HEADER}\r\nb\t2\ty\r\n".encode())
    )
    assert_same_rows(
        read_tsv(spark, str(tmp_path), SCHEMA), [("a", 1, "x"), ("b", 2, "y")]
    )


def test_single_scan_splits_large_file_and_skips_only_first_line_per_file(
    spark, tmp_path
):
    write_lines(tmp_path / "large.tsv", HEADER, *(f"large\t{n}\tx" for n in range(300)))
    for index in range(20):
        write_lines(tmp_path / f"{index}.tsv", "", f"small\t{index}\tx")
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.openCostInBytes": "1",
    }
    with session_settings(
        spark, partition_conf | {"spark.sql.files.maxPartitionNum": "2"}
    ):
        df = read_tsv(spark, str(tmp_path), SCHEMA)
        row_counts = {"large": 300, "small": 20}
        assert_same_rows(
            df, [(kind, n, "x") for kind in row_counts for n in range(row_counts[kind])]
        )
    assert (
        df.filter("id = 'large'").select(F.spark_partition_id()).distinct().count() > 4
    )
    plan = get_final_plan(df)
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)


def test_quoted_dialect_handles_wide_lines_and_special_characters(spark, tmp_path):
    extra_fields = "\tx" * 200_000
    lines = [
        f'"a\tb"\t1\tc{extra_fields}',
        f'a\t2\t"open{extra_fields}',
        "\x1a",
        "\uffffb\t3\tc",
    ]
    expected = [
        ("a\tb", 1, "c"),
        ("a", 2, f"open{extra_fields}"),
        ("\x1a", None, None),
        ("\uffffb", 3, "c"),
    ]
    path = write_lines(tmp_path / "a.tsv", HEADER, *lines)
    assert_same_rows(read_tsv(spark, path, SCHEMA, LEGACY_DIALECT), expected)


def test_disabled_null_marker_is_preserved_in_string_columns(spark, tmp_path):
    path = write_lines(tmp_path / "a.tsv", HEADER, "\\N\t\\N\t")
    assert_same_rows(
        read_tsv(spark, path, SCHEMA, Dialect(missing=None)), [("\\N", None, None)]
    )


def test_quoted_scan_differs_from_unquoted_load_only_on_leading_quotes(spark, tmp_path):
    lines = make_line_rows(
        "header", 'a\t1\tSay "Hi"\tUS', 'b\t1\t"Closed"\tUS', 'c\t1\t"Open\tUS'
    )
    data_dir = write_data_folder(tmp_path, akas_lines=lines)
    quoted_df = tsv_scan_quoted(spark, data_dir).select("title", "region")
    unquoted_df = load_akas(spark, data_dir).select("title", "region")
    assert_same_rows(
        quoted_df, [('Say "Hi"', "US"), ("Closed", "US"), ("Open\tUS", None)]
    )
    assert_same_rows(
        unquoted_df, [('Say "Hi"', "US"), ('"Closed"', "US"), ('"Open', "US")]
    )


def test_schema_inference_takes_names_from_first_file_and_types_from_all(
    spark, tmp_path
):
    write_lines(tmp_path / "b.tsv", "other", "2\t3000000000\t-1.5e3\t 4\t\tignored")
    write_lines(
        tmp_path / "a b.tsv", "small\tbig\treal\ttext\tnone", "1\t1\t1\t1\t\\N", "\\N"
    )
    expected_columns = [
        (1, "small", "int", 2),
        (2, "big", "bigint", 2),
        (3, "real", "double", 2),
        (4, "text", "string", 2),
        (5, "none", "string", 0),
    ]
    assert_same_rows(describe_tsv(spark, str(tmp_path)), expected_columns)
    df = read_tsv_inferred(spark, str(tmp_path))
    assert df.dtypes == [(name, dtype) for _, name, dtype, _ in expected_columns]
    expected_rows = [
        (1, 1, 1.0, "1", None),
        (2, 3 * 10**9, -1500.0, " 4", None),
        (None,) * 5,
    ]
    assert_same_rows(df, expected_rows)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {
        "a.tsv": ["", *(f"line {n}" for n in range(300)), ""],
        "b.tsv": ["only", "two"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    numbered_lines = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df,
        [(line_id, *line) for line_id, line in enumerate(numbered_lines, start=1)],
    )


@pytest.mark.parametrize("header", [HEADER, ""])
def test_restored_files_load_identically_regardless_of_partitioning(spark, header):
    lines_df = make_df(
        spark,
        LINES_SCHEMA,
        make_line_rows(header, *(f"t\t{n}\tx" for n in range(40)), ""),
    )
    loaded_df = read_tsv(spark, restore_files(lines_df.repartition(7)), SCHEMA)
    assert_same_rows(loaded_df, [("t", n, "x") for n in range(40)])


def test_every_data_line_is_either_loaded_or_quarantined(spark):
    lines = make_line_rows(
        HEADER, "a\t\t", "", "\tten", "\tten\t\t", "\\N\tten\tx", "b\tten\tx"
    )
    valid_df, quarantined_df = validate_lines(
        make_df(spark, LINES_SCHEMA, lines), SCHEMA
    )
    assert_same_rows(valid_df, [("a", None, None)])
    reasons = ["too_few_fields", "too_many_fields", "missing_id", "bad_integer"]
    assert_same_rows(
        quarantined_df.select("line_no", "reason"), enumerate(reasons, start=4)
    )


def test_accepts_file_with_up_to_one_percent_malformed_lines(spark):
    lines = [
        *make_line_rows(HEADER, "short", *["a\t1\tx"] * 99, file_name="at the limit"),
        *make_line_rows(
            HEADER, "short", *["a\t1\tx"] * 98, "", file_name="over the limit"
        ),
        *make_line_rows(HEADER.upper(), "a\t1\tx", file_name="wrong header"),
        *make_line_rows(HEADER, file_name="no data"),
    ]
    validation_df = validate_files(make_df(spark, LINES_SCHEMA, lines), SCHEMA)
    assert collect_tuples(validation_df.filter("accepted").select("file_name")) == [
        ("at the limit",)
    ]


def test_identical_rows_are_repartitioned_evenly_across_files(spark, tmp_path):
    lines = make_line_rows("header", *["tt1\tmovie"] * 10_000)
    data_dir = write_data_folder(tmp_path, basics_lines=lines)
    stored_df = load_repartitioned(spark, data_dir)
    row_counts = [
        count
        for _, count in collect_tuples(stored_df.groupBy("_metadata.file_path").count())
    ]
    assert (
        len(row_counts) == 200 and sum(row_counts) == 10_000 and max(row_counts) <= 75
    )
