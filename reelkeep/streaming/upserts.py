"""Persist streaming aggregations by upserting the keys updated in each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep.operators.ranking import latest_per_key
from reelkeep.plans.votes import current_updates, distinct_votes, filter_valid_votes
from reelkeep.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ, schema
from reelkeep.sources.batches import KeyedTable
from reelkeep.streaming.job import StreamJob


class _UpsertJob(StreamJob):
    output_mode = "update"
    columns: StructType
    keys: Sequence[str]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/table", self.columns, self.keys)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class PublishedRatings(_UpsertJob):
    """Maintains each title's latest published rating. Older updates never overwrite newer ones."""

    columns = schema(
        tconst=TEXT,
        averageRating=DOUBLE,
        numVotes=INT,
        published_at=TIMESTAMP_NTZ,
        update_id=LONG,
    )
    keys = ("tconst",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return current_updates(stream)


class CurrentVotes(_UpsertJob):
    """Maintains the latest rating per voter and title, by event time rather than arrival time."""

    columns = schema(
        voter_id=LONG, tconst=TEXT, rating=INT, ts=TIMESTAMP_NTZ, event_id=LONG
    )
    keys = ("voter_id", "tconst")

    def prepare(self, stream: DataFrame) -> DataFrame:
        votes = filter_valid_votes(stream, "voter_id", "ts").select(*self.columns.names)
        return latest_per_key(votes, self.keys, ["ts", "event_id"])


class TitleTotals(_UpsertJob):
    """Maintains each title's vote count, rating sum, average rating and latest vote timestamp."""

    columns = schema(
        tconst=TEXT,
        votes=LONG,
        rating_sum=LONG,
        avg_rating=DOUBLE,
        last_ts=TIMESTAMP_NTZ,
    )
    keys = ("tconst",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        votes_by_title = distinct_votes(filter_valid_votes(stream), "ts").groupBy(
            "tconst"
        )
        return votes_by_title.agg(
            F.count("*").alias("votes"),
            F.sum("rating").alias("rating_sum"),
            F.avg("rating").alias("avg_rating"),
            F.max("ts").alias("last_ts"),
        )
