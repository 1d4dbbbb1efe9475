"""Temporary folders on shared storage, and intermediate tables that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reelkeep.sources import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
MAX_BUCKETS = 100_000

Result = TypeVar("Result")

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
# Records the partition count set by `tune_shuffle_partitions`, to tell it from a user setting.
_SIZED_PARTITIONS_CONF_KEY = "spark.reelkeep.shuffle.sizedPartitions"
_STORED_BYTES_PER_PARTITION = 4 * 2**20
_MAX_INPUT_BYTES_PER_PARTITION = 64 * 2**20
_MAX_PARTITIONS = 200_000
_INITIAL_PARTITIONS_CONF_KEY = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_SMALL_TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
}
_scoped_temp_folders: ContextVar[list[str]] = ContextVar("made_in_block")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelkeep-"))
    return sc.getCheckpointDir()


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder. See `temporary_tables` for cleanup."""
    folder = f"{get_shared_folder(spark)}/reelkeep/{label}-{uuid.uuid4().hex}"
    _scoped_temp_folders.get([]).append(folder)
    return folder


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY))


def tune_shuffle_partitions(spark: SparkSession, *inputs: DataFrame | str) -> None:
    """Increase shuffle partitions to suit the input DataFrames or paths, unless set explicitly.

    Adaptive query execution (AQE) coalesces small partitions, but cannot add any.
    """
    if _has_explicit_shuffle_partitions(spark):
        return
    total_bytes = sum(
        (
            files.get_total_bytes(spark, source)
            if isinstance(source, str)
            else estimate_input_bytes(source)
        )
        for source in inputs
    )
    target_partitions = min(
        total_bytes // _MAX_INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS
    )
    if (
        num_partitions := max(target_partitions, spark.sparkContext.defaultParallelism)
    ) > get_shuffle_partitions(spark):
        spark.conf.set(_SHUFFLE_PARTITIONS_CONF_KEY, num_partitions)
        spark.conf.set(_SIZED_PARTITIONS_CONF_KEY, num_partitions)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: accurate for stored tables, high for derived ones."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the plan's source tables, skipping those of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size != default_size)


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate the partition count for a shuffle that AQE cannot size.

    The count scales with input size, from one partition per core up to any explicitly set value.
    """
    spark = rows.sparkSession
    target_partitions = estimate_input_bytes(rows) // _STORED_BYTES_PER_PARTITION
    max_partitions = (
        get_shuffle_partitions(spark)
        if _has_explicit_shuffle_partitions(spark)
        else _MAX_PARTITIONS
    )
    return min(
        max(target_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(rows: DataFrame, least_width: int = 1) -> Iterator[None]:
    """Temporarily limit partition sizes so that larger inputs get more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, but rows of IDs need many times that to sort or group.
    The initial shuffle partition count therefore scales with the input, even above an explicit
    setting, and coalesced partitions stay small. Only actions run inside the block are affected.
    """
    spark = rows.sparkSession
    target_partitions = max(
        estimate_input_bytes(rows) // _STORED_BYTES_PER_PARTITION, least_width
    )
    initial_partitions = spark.conf.get(_INITIAL_PARTITIONS_CONF_KEY, None)
    num_partitions = max(
        min(target_partitions, _MAX_PARTITIONS),
        int(initial_partitions or get_shuffle_partitions(spark)),
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_settings = {
        key: str(
            min(parse_bytes(spark.conf.get(key, None) or str(max_bytes)), max_bytes)
        )
        for key, max_bytes in _SMALL_TASK_BYTES.items()
    }
    partition_settings = dict.fromkeys(
        (_SHUFFLE_PARTITIONS_CONF_KEY, _INITIAL_PARTITIONS_CONF_KEY),
        str(num_partitions),
    )
    with session_settings(spark, partition_settings | size_settings):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
        return [future.result() for future in futures]


def materialize(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write a DataFrame to the shared folder and read it back to truncate its lineage.

    This also gives downstream steps accurate sizes for join planning and enables column pruning.
    """
    return _write_and_read(rows, new_temp_folder(rows.sparkSession, label))


def materialize_bucketed(
    rows: DataFrame, keys: Sequence[str], buckets: int, label: str = "table"
) -> DataFrame:
    """Like `materialize`, but bucketed so that a join on `keys` shuffles only the other side.

    Each task writes one file per bucket it has rows for, so the input should already be shuffled
    on `keys` into `buckets` partitions. The table is in the catalog only during this call.
    """
    return _write_and_read_bucketed(
        rows, new_temp_folder(rows.sparkSession, label), keys, buckets
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all temporary folders and tables created inside the block."""
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            files.remove_temp_folder(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class LoopState:
    """Checkpoints the state of an iterative job between iterations.

    Only the latest state is kept, so a DataFrame returned by `save` is valid until the next `save`
    completes. If `keys` is given, the state is bucketed as in `materialize_bucketed`.
    """

    def __init__(self, label: str, keys: Sequence[str] = (), buckets: int = 1) -> None:
        self._label = label
        self._keys = keys
        self._buckets = buckets
        self._own_folder: str | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the next state and return it with its lineage truncated."""
        folder = new_temp_folder(rows.sparkSession, self._label)
        if self._keys:
            saved = _write_and_read_bucketed(rows, folder, self._keys, self._buckets)
        else:
            saved = _write_and_read(rows, folder)
        if self._own_folder:
            files.remove_temp_folder(rows.sparkSession, self._own_folder)
        self._own_folder = folder
        return saved


def _has_explicit_shuffle_partitions(spark: SparkSession) -> bool:
    configured, auto_tuned = (
        spark.conf.get(key, None)
        for key in (_SHUFFLE_PARTITIONS_CONF_KEY, _SIZED_PARTITIONS_CONF_KEY)
    )
    return configured not in (None, auto_tuned)


def _write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _write_and_read_bucketed(
    rows: DataFrame, folder: str, keys: Sequence[str], buckets: int
) -> DataFrame:
    spark = rows.sparkSession
    table_name = f"reelkeep_{uuid.uuid4().hex}"
    rows.write.bucketBy(buckets, *keys).saveAsTable(table_name, "parquet", path=folder)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
