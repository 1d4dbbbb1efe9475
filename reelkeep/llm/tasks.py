"""Run this package's vectorized kernels inside Spark tasks, on slices of bounded size.

Kernels only receive valid UTF-8: each invalid byte sequence is replaced with U+FFFD.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelkeep
from reelkeep.sources import files
from reelkeep.workspace import new_temp_folder

MAX_BATCH_BYTES = 2**22
SLICE_BYTES = 2**20

Columns = list[np.ndarray | pa.Array | list]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext and limit the Arrow batch size.

    The default limit is 64 MB, and the JVM and Python each hold several off-heap copies of a
    batch. An explicitly configured limit is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, MAX_BATCH_BYTES)
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(reelkeep.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_temp_folder(spark, 'code')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield balanced row slices of about `size` bytes of text. A single text is never split.

    After the last slice, unused memory in the Arrow pool is released to the operating system.
    """
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    total_bytes = end_offsets.max(initial=0) + 1
    slice_ids = end_offsets * round(total_bytes / size) // total_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    yield from map(slice, boundaries, boundaries[1:])
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func`, which maps an array of texts to `return_type` values, as an Arrow UDF."""
    prepare_session(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slices(texts, slice_bytes)]
        )

    return F.arrow_udf(apply_in_slices, return_type)(F.make_valid_utf8(text))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `df`, sized by `text`. It returns columns for any number of rows."""
    prepare_session(df.sparkSession)
    arrow_schema = spark_to_arrow_schema(schema)

    def apply_in_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[row_slice]), arrow_schema)

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        apply_in_slices, schema
    )


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: StructType | str,
    num_partitions: int,
) -> DataFrame:
    """Apply `func` to each group. It returns columns for any number of rows.

    The caller must bound the group size. The partition count is explicit because a group's size in
    bytes is a poor estimate of its compute cost.
    """
    prepare_session(df.sparkSession)
    arrow_schema = spark_to_arrow_schema(schema)

    def apply_to_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group), schema=arrow_schema)

    return (
        df.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(apply_to_group, schema)
    )


def spark_to_arrow_schema(schema: StructType | str) -> pa.Schema:
    """Convert a Spark schema or DDL string to an Arrow schema."""
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
