"""Deduplication of batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def drop_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate `df`, assuming that rows with the same `keys` are identical.

    Streaming queries keep every key in state indefinitely. Unlike an aggregation, Spark's streaming
    deduplication has no map-side combine, so all duplicates of a hot key would go to one task. To
    avoid this, each Arrow batch is deduplicated locally before the shuffle.
    """
    if not df.isStreaming:
        return df.distinct()

    # Nested so that it is serialized with the tasks and executors do not need this package.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable()).dropDuplicates(
        list(keys)
    )
