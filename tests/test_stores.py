"""Round-trip and failure recovery tests for the lake, database tables, batch tables and exports."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelkeep.plans.publishing.migration import migrate_legacy_files
from reelkeep.schemas import CATALOG_SCHEMA, INT, LEGACY_CATALOG_SCHEMA, TEXT, schema
from reelkeep.sources import batches, files
from reelkeep.sources.batches import BatchLog, KeyedTable
from reelkeep.sources.database import DatabaseTable, IncompleteLoadError, new_temp_table
from reelkeep.sources.lake import Lake
from tests.awkward import INT_MAX, INT_MIN, NAMES
from tests.support import assert_same_rows, data_files, make_df, collect_tuples

SCHEMA = schema(itemNo=INT, name=TEXT)
NAME_ROWS = list(enumerate(NAMES))
WRITE_OPERATIONS = {
    "all": Lake.write,
    "partition": lambda lake, df: lake.replace_partitions(df, ["a"]),
    "append": lambda lake, df: lake.append_once(df, "today"),
}


def with_failing_column(df):
    return df.withColumn("name", F.raise_error("stopped on purpose").cast(TEXT))


def stops():
    return pytest.raises(Exception, match="stopped on purpose")


def inject_file_failure(patch, operation, path_substring):
    """Patch a file operation to raise OSError for paths containing the given substring."""
    original = getattr(files, operation)

    def failing_operation(spark, path, *args, **kwargs):
        if path_substring in path:
            raise OSError("stopped on purpose")
        original(spark, path, *args, **kwargs)

    patch.setattr(files, operation, failing_operation)


def test_append_preserves_existing_files_and_overwrite_replaces_them(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write(make_df(spark, SCHEMA, [(1, "a")]), "append")
    initial_files = data_files(lake.path)
    lake.write(make_df(spark, SCHEMA, [(1, "a")]), "append")
    assert initial_files.items() < data_files(lake.path).items()
    assert_same_rows(lake.read(SCHEMA), [(1, "a"), (1, "a")])
    lake.write(make_df(spark, SCHEMA, [(2, "b")]))
    assert_same_rows(lake.read(SCHEMA), [(2, "b")])


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"), partition_by="name")
    lake.write(make_df(spark, SCHEMA, [(1, "a/b=c"), (2, "A"), (3, None), (4, "gone")]))
    other_partition_files = data_files(f"{lake.path}/name=A")
    version = lake.version()
    lake.replace_partitions(make_df(spark, SCHEMA, [(5, "a/b=c"), (6, "A")]), ["a/b=c"])
    assert lake.version() != version
    lake.replace_partitions(make_df(spark, SCHEMA, []), ["gone"])
    assert data_files(f"{lake.path}/name=A") == other_partition_files != {}
    assert_same_rows(lake.read(SCHEMA), [(5, "a/b=c"), (2, "A"), (3, None)])


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_task_failure_during_write_leaves_existing_rows_readable(
    spark, tmp_path, change
):
    lake = Lake(spark, str(tmp_path / "lake"), "name", SCHEMA)
    lake.write(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    version = lake.version()
    with stops():
        WRITE_OPERATIONS[change](
            lake, with_failing_column(make_df(spark, SCHEMA, [(3, "a")]).repartition(2))
        )
    assert lake.version() == version
    assert_same_rows(lake.read(), [(1, "a"), (2, "b")])


@pytest.mark.parametrize("step", ["_DELIVERIES", "_APPLIED"])
@pytest.mark.parametrize(
    ("change", "numbers"), [("all", [3]), ("partition", [2, 3]), ("append", [1, 2, 3])]
)
def test_write_interrupted_after_staging_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, change, numbers, step
):
    lake = Lake(spark, str(tmp_path / "lake"), "name", SCHEMA)
    lake.write(make_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    with monkeypatch.context() as patch, stops():
        inject_file_failure(patch, "write_text", step)
        WRITE_OPERATIONS[change](lake, make_df(spark, SCHEMA, [(3, "a")]))
    assert lake.version() is None
    assert_same_rows(lake.read().select("itemNo"), zip(numbers))
    WRITE_OPERATIONS[change](lake, make_df(spark, SCHEMA, [(3, "a")]))
    assert_same_rows(spark.read.parquet(lake.path).select("itemNo"), zip(numbers))


def test_interrupted_migration_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def make_catalog(catalog_schema, *rows):
        columns = ["titleId", "region", "types"]
        return make_df(spark, catalog_schema, [dict(zip(columns, row)) for row in rows])

    corrected = [
        ("one", None, "x"),
        ("one", None, None),
        ("two", "US", "x"),
        ("two", "US", "y"),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write(make_catalog(CATALOG_SCHEMA, *corrected))
    initial_files = data_files(lake.path)
    legacy = make_catalog(
        LEGACY_CATALOG_SCHEMA,
        ("one", "\\N"),
        ("one", "\\N"),
        ("one", ""),
        ("two", "US"),
    )
    lake.write(legacy.repartition(2), "append")
    with monkeypatch.context() as patch, stops():
        inject_file_failure(patch, "move", "rewrites")
        migrate_legacy_files(lake)
    migrated = [("one", None, "x")] * 2 + [("one", "", None), ("two", "US", None)]
    for _ in range(3):
        assert_same_rows(
            lake.read().select("titleId", "region", "types"), corrected + migrated
        )
        migrate_legacy_files(lake)
    assert initial_files.items() < data_files(lake.path).items()
    assert_same_rows(
        spark.read.parquet(f"{lake.path}.replaced"), collect_tuples(legacy)
    )


def test_rewrite_interrupted_during_staging_leaves_lake_unchanged(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write(make_df(spark, SCHEMA, [(1, "a")]))
    with stops():
        lake.rewrite(with_failing_column(lake.read(SCHEMA)))
    assert_same_rows(lake.read(SCHEMA), [(1, "a")])


def test_rewrite_interrupted_during_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.write(make_df(spark, SCHEMA, [(1, "a"), (1, "a")]))
    original_save = Lake._save

    def fail_on_lake_path(self, df, path):
        original_save(self, with_failing_column(df) if path == lake.path else df, path)

    with monkeypatch.context() as patch, stops():
        patch.setattr(Lake, "_save", fail_on_lake_path)
        lake.rewrite(lake.read(SCHEMA).distinct())
    assert data_files(lake.path) == {}
    assert_same_rows(lake.read(SCHEMA), [(1, "a")])

    lake.write(make_df(spark, SCHEMA, [(2, "b")]), "append")
    assert_same_rows(spark.read.parquet(lake.path), [(1, "a"), (2, "b")])
    assert_same_rows(lake.read(SCHEMA), [(1, "a"), (2, "b")])


def test_database_table_preserves_schema_and_values_and_reads_in_parallel(spark):
    rows = [
        *NAME_ROWS,
        (INT_MIN, "least"),
        (INT_MAX, "greatest"),
        (-3, ""),
        (None, None),
    ]
    table = new_temp_table(spark, "texts")
    table.overwrite(make_df(spark, "other string", [("replaced",)]))
    table.overwrite(make_df(spark, SCHEMA, rows))
    stored = table.read(spark)
    assert stored.dtypes == [("itemNo", "int"), ("name", "string")]
    assert stored.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(stored, rows)


def test_batch_table_read_is_partitioned_by_index_range(spark):
    table = new_temp_table(spark, "batches")
    table.create_for_batches(spark, SCHEMA)
    assert table.read(spark).isEmpty()
    for batch in range(3):
        table.write_batch(
            make_df(spark, SCHEMA, [(n, f"batch {batch}") for n in range(4)]), batch
        )
    stored = table.read(spark).withColumn("task", F.spark_partition_id())
    assert_same_rows(
        stored, [(n, f"batch {batch}", batch) for batch in range(3) for n in range(4)]
    )


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (0, []),
        (1, ["ctid >= '(0,0)'::tid"]),
        (9, ["ctid >= '(0,0)'::tid AND ctid < '(5,0)'::tid", "ctid >= '(5,0)'::tid"]),
    ],
)
def test_page_ranges_are_contiguous_and_open_ended(pages, expected):
    table = DatabaseTable("jdbc:postgresql:films", "catalog", connections=2)
    assert table._page_ranges(SimpleNamespace(number=lambda query: pages)) == expected


def test_failed_database_load_preserves_existing_rows(spark):
    temp_table = new_temp_table(spark, "kept")
    table = DatabaseTable(temp_table.url, f'films."{temp_table.table}.Quoted"')
    table.overwrite(make_df(spark, SCHEMA, [(1, "a")]))
    with stops():
        table.overwrite(
            with_failing_column(make_df(spark, SCHEMA, [(2, "b")]).repartition(2))
        )
    assert_same_rows(table.read(spark), [(1, "a")])
    table.overwrite(make_df(spark, SCHEMA, [(3, "c")]))
    assert_same_rows(table.read(spark), [(3, "c")])


def test_duplicates_from_task_retry_trigger_reload(spark, monkeypatch):
    table = new_temp_table(spark, "retried")
    df = make_df(spark, SCHEMA, [(1, "a")])
    table.create_for_batches(spark, SCHEMA)
    original_send = DatabaseTable._send
    should_duplicate = iter([True, False, True, True, True])

    def send_with_duplicates(self, batch_df, mode):
        original_send(
            self, batch_df.union(batch_df) if next(should_duplicate) else batch_df, mode
        )

    monkeypatch.setattr(DatabaseTable, "_send", send_with_duplicates)
    table.write_batch(df, 0)
    assert_same_rows(table.read(spark), [(1, "a")])
    with pytest.raises(IncompleteLoadError):
        table.overwrite(df)
    assert_same_rows(table.read(spark), [(1, "a")])


def test_batch_log_writes_are_idempotent_and_atomic(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert collect_tuples(log.read()) == []
    for batch in (2, 10, 10):
        log.write(make_df(spark, SCHEMA, [(batch, "a")]), batch)
    with stops():
        log.write(
            with_failing_column(make_df(spark, SCHEMA, [(11, "a")]).repartition(2)), 11
        )
    assert log.batches() == [2, 10]
    assert_same_rows(log.read(), [(2, "a"), (10, "a")])
    assert_same_rows(log.read(before=10), [(2, "a")])


def test_batch_log_compaction_limits_directory_count(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), spark.range(0).schema, merge_every=8)
    for batch in range(200):
        log.write(spark.range(batch, batch + 1, numPartitions=1), batch)
        assert len(list(tmp_path.glob("batch=*"))) <= 18
    assert_same_rows(log.read(before=199), zip(range(199)))
    assert_same_rows(spark.read.parquet(log.path).select("id"), zip(range(200)))


def test_batch_log_preserves_directories_from_previous_runs(
    spark, tmp_path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path), SCHEMA, partition_by="itemNo", merge_every=2)
    for batch in range(5):
        if batch == 2:
            monkeypatch.setattr(batches, "_made_in_this_run", set())
        log.write(make_df(spark, SCHEMA, [(batch % 2, str(batch))]), batch)
    assert_same_rows(log.read(partitions=[1]), [(1, "1"), (1, "3")])
    log.expire(before=4)
    assert sorted(path.name for path in tmp_path.glob("b*")) == [
        "batch=0",
        "batch=1",
        "batch=4",
    ]
    assert_same_rows(log.read(), [(0, "4")])


def test_truncated_manifest_falls_back_to_previous_manifest(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    for batch in (0, 1):
        log.write(make_df(spark, SCHEMA, [(batch, "a")]), batch)
    files.write_text(spark, f"{tmp_path}/_manifest-0.json", "[2, [[0,", renewed=True)
    assert log.batches() == [0]
    log.write(make_df(spark, SCHEMA, [(1, "again")]), 1)
    assert_same_rows(log.read(), [(0, "a"), (1, "again")])


def test_batch_log_without_manifest_resumes_from_completed_batches(spark, tmp_path):
    make_df(spark, SCHEMA, [(0, "a")]).write.parquet(f"{tmp_path}/batch=0")
    (tmp_path / "batch=1").mkdir()
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    assert log.batches() == [0]
    log.write(make_df(spark, SCHEMA, [(1, "b")]), 1)
    assert_same_rows(log.read(), [(0, "a"), (1, "b")])


def test_keyed_table_expires_batches_superseded_by_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["itemNo"], batches_per_snapshot=3)
    for batch in [*range(12), 11]:
        table.upsert(make_df(spark, SCHEMA, [(batch % 5, str(batch))]), batch)
    assert len(list(tmp_path.glob("*/batch=*"))) == 5
    assert_same_rows(table.read(), [(n % 5, str(n)) for n in range(7, 12)])
    assert_same_rows(table.read(before=11), [(n % 5, str(n)) for n in range(6, 11)])


@pytest.mark.parametrize("batches_per_snapshot", [2, 50])
def test_keyed_table_reads_each_key_from_its_latest_batch(
    spark, tmp_path, batches_per_snapshot
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["itemNo"], batches_per_snapshot)
    initial_rows = [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")]
    table.upsert(make_df(spark, SCHEMA, initial_rows), 0)
    deleted_keys = make_df(spark, "itemNo int", [(1,), (2,)])
    table.upsert(make_df(spark, SCHEMA, [(1, "f")]), 1, delete=deleted_keys)
    table.upsert(make_df(spark, SCHEMA, [(None, "g"), (2, "h"), (2, "h")]), 2)
    assert_same_rows(
        table.read(), [(1, "f"), (2, "h"), (2, "h"), (3, "d"), (None, "g")]
    )
    assert_same_rows(table.read(before=2), [(1, "f"), (3, "d"), (None, "e")])
    assert_same_rows(table.read(before=1), initial_rows)
