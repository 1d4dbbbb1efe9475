"""Streaming sources: Kafka, directories of incoming files, and archive replay."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.schemas import INT, LONG, RATINGS_FILE_SCHEMA, TEXT, TIMESTAMP_NTZ
from reelkeep.sources import files
from reelkeep.sources.tsv import stream_tsv
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import (
    new_temp_folder,
    estimate_num_partitions,
    session_settings,
)

# A message ID packs the Kafka offset into this many low bits and the partition into the high bits.
_OFFSET_BITS = 48

# Number of rows sampled to choose the boundaries between an archive's parts.
_NUM_BOUNDARY_CANDIDATES = 1000


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    columns: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files as they arrive at `path`."""
    reader = spark.readStream.schema(columns)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def read_publisher_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream rating updates from the publisher's TSV files as they arrive.

    Each file has a header and the columns `tconst`, `averageRating` and `numVotes`. Its
    modification time is used as `published_at`. File names must not be reused.
    """
    ratings_df = stream_tsv(spark, path, RATINGS_FILE_SCHEMA)
    update_id = F.xxhash64(*ratings_df.columns).alias("update_id")
    return ratings_df.select(
        update_id,
        *RATINGS_FILE_SCHEMA.names,
        _to_utc_ntz("written").alias("published_at"),
    )


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic's messages from the earliest offset. Requires Spark's Kafka connector."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .options(subscribe=topic, startingOffsets="earliest")
        .options(**(options or {}))
    )
    return parse_kafka_records(reader.load())


def parse_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert a single topic's Kafka records to `msg_id`, `received_at` (UTC) and `payload`."""
    msg_id = F.shiftleft(F.col("partition").cast(LONG), _OFFSET_BITS) + F.col("offset")
    return records_df.select(
        msg_id.alias("msg_id"),
        _to_utc_ntz("timestamp").alias("received_at"),
        F.col("value").cast(TEXT).alias("payload"),
    )


def replay(
    job: StreamJob, archive_df: DataFrame, order_by: Sequence[str], parts: int = 3
) -> DataFrame:
    """Replay an archived feed through a job in arrival order and return the job's result.

    The archive is split into roughly equal parts by the `order_by` columns: arrival time, then
    row ID. For each part, the job resumes from its checkpoint, processes the part as one
    micro-batch, and stops.
    """
    feed_dir = new_temp_folder(job.spark, "feed")
    part_dirs = _write_in_parts(archive_df, order_by, parts, feed_dir)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(estimate_num_partitions(archive_df))
    }
    with session_settings(job.spark, shuffle_conf):
        for count in range(1, len(part_dirs) + 1):
            parts_glob = "{" + ",".join(part_dirs[:count]) + "}"
            stream_df = read_parquet_stream(
                job.spark, f"{feed_dir}/{parts_glob}", archive_df.schema
            )
            job.start(stream_df).awaitTermination()
    return job.result()


def _to_utc_ntz(timestamp_col: str) -> Column:
    """Convert a timestamp column to TIMESTAMP_NTZ in UTC, regardless of the session time zone."""
    since_epoch = F.unix_micros(timestamp_col) * F.expr("INTERVAL 1 MICROSECOND")
    return F.lit("1970-01-01").cast(TIMESTAMP_NTZ) + since_epoch


def _write_in_parts(
    archive_df: DataFrame, order_by: Sequence[str], parts: int, output_dir: str
) -> list[str]:
    """Write range partitions and return their directory names in order. Equal keys share a part."""
    # Collect the boundaries as strings, because Python would apply a time zone to timestamps.
    sample_df = (
        archive_df.select(*order_by)
        .orderBy(F.xxhash64(*order_by))
        .limit(_NUM_BOUNDARY_CANDIDATES)
    )
    sample_df = (
        sample_df.distinct()
        .orderBy(*order_by)
        .select(*(F.col(c).cast(TEXT) for c in order_by))
    )
    candidates = sample_df.collect()
    part_id = F.lit(0)
    for index in range(1, parts if candidates else 0):
        boundary = candidates[index * len(candidates) // parts]
        values = (
            F.lit(boundary[c]).cast(archive_df.schema[c].dataType).alias(c)
            for c in order_by
        )
        part_id += (F.struct(*order_by) >= F.struct(*values)).cast(INT)
    archive_df.withColumn("part", part_id).write.partitionBy("part").parquet(output_dir)
    part_dirs = files.list_subfolders(archive_df.sparkSession, output_dir)
    return sorted(part_dirs, key=lambda name: int(name.removeprefix("part=")))
