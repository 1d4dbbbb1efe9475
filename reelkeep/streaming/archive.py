"""A single archive of all votes, partitioned by vote date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from reelkeep.operators.joins import BatchKeys
from reelkeep.plans.votes import filter_valid_votes
from reelkeep.schemas import DATE, LONG, PAYLOAD_SCHEMA, TEXT, VOTES_SCHEMA, schema
from reelkeep.sources.lake import Lake
from reelkeep.sources.tables import empty_table
from reelkeep.streaming.job import StreamJob
from reelkeep.streaming.messages import message_votes
from reelkeep.workspace import materialize

ARCHIVED_VOTES_SCHEMA = schema(*VOTES_SCHEMA, vote_date=DATE)

_SMALL_FILE_BYTES = 16 * 2**20


class VoteArchive(StreamJob):
    """Merges the message feed into a lake of historical votes, deduplicating on payload columns.

    Backfilled votes keep their `voter_id` and `received_at`. Other votes have a null `voter_id` and
    the earliest `received_at` of their messages. Each batch reads and appends to only the date
    partitions of its votes. A partition is rewritten only if it has more than `small_files` small
    files or a vote turns out to have an earlier `received_at`. The archive is the job's only state,
    so reprocessing a batch is a no-op.
    """

    def __init__(self, spark: SparkSession, folder: str, small_files: int = 8) -> None:
        super().__init__(spark, folder)
        lake_schema = schema(*ARCHIVED_VOTES_SCHEMA, from_feed=BooleanType())
        self.lake = Lake(spark, f"{folder}/archive", "vote_date", lake_schema)
        self._small_files = small_files

    def backfill(self, votes_df: DataFrame) -> None:
        """Initialize the archive with valid historical votes, unless it is already initialized."""
        self.lake.recover()
        if self.lake.version() is None:
            history_df = (
                filter_valid_votes(votes_df)
                .distinct()
                .withColumn("from_feed", F.lit(False))
            )
            self.lake.write(self._laid_out(_with_date(history_df)))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return message_votes(stream_df, "received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.backfill(empty_table(self.spark, VOTES_SCHEMA))
        votes_df = batch_df.groupBy(*PAYLOAD_SCHEMA.names).agg(
            F.min("received_at").alias("received_at"),
            F.lit(None).cast(LONG).alias("voter_id"),
            F.lit(True).alias("from_feed"),
        )
        votes_df = materialize(_with_date(votes_df), "votes")
        dates = _collect_partition_dates(votes_df)
        stored_df = BatchKeys(votes_df, "event_id").narrow(
            self.lake.read(partitions=dates)
        )
        stored_df = stored_df.select(
            *PAYLOAD_SCHEMA.names, F.struct("from_feed", "received_at").alias("stored")
        )
        joined_df = materialize(
            votes_df.join(stored_df, PAYLOAD_SCHEMA.names, "left"), "compared"
        )

        if not (inserts_df := joined_df.filter(F.isnull("stored"))).isEmpty():
            self.lake.write(self._laid_out(inserts_df), "append")
        updates_df = joined_df.filter(
            "stored.from_feed AND received_at < stored.received_at"
        )
        if rewrite_dates := {
            *_collect_partition_dates(updates_df),
            *filter(self._is_fragmented, dates),
        }:
            unchanged_df = self.lake.read(partitions=rewrite_dates).join(
                updates_df, PAYLOAD_SCHEMA.names, "left_anti"
            )
            merged_df = unchanged_df.unionByName(updates_df.drop("stored"))
            self.lake.replace_partitions(self._laid_out(merged_df), rewrite_dates)

    def result(self) -> DataFrame:
        return self.lake.read(ARCHIVED_VOTES_SCHEMA)

    def _is_fragmented(self, date: str | None) -> bool:
        """Check if small files exceed the limit and outnumber the large ones compaction rewrites."""
        sizes = self.lake.data_files([date]).values()
        num_small_files = sum(size < _SMALL_FILE_BYTES for size in sizes)
        return num_small_files > max(self._small_files, len(sizes) - num_small_files)

    def _laid_out(self, votes_df: DataFrame) -> DataFrame:
        """Select the lake columns and rebalance into few files per date; large dates span tasks."""
        return votes_df.select(*self.lake.columns.names).hint("rebalance", "vote_date")


def _with_date(votes_df: DataFrame) -> DataFrame:
    return votes_df.withColumn("vote_date", F.col("ts").cast(DATE))


def _collect_partition_dates(votes_df: DataFrame) -> list[str | None]:
    """Collect distinct vote dates as partition values. The result is bounded at one row per day."""
    return [
        date
        for (date,) in votes_df.select(F.col("vote_date").cast(TEXT))
        .distinct()
        .collect()
    ]
