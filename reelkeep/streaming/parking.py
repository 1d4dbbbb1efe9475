"""Park votes for unknown titles until a later catalog delivery includes those titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_batch, join_skewed
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import distinct_votes, filter_valid_votes
from reelkeep.schemas import TEXT, VOTES_SCHEMA, schema
from reelkeep.sources.batches import BatchLog
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import cached, materialize

MATCHED_VOTES_SCHEMA = schema(*VOTES_SCHEMA, titleType=TEXT, primaryTitle=TEXT)

_TITLE_COLUMNS = ("titleType", "primaryTitle")


class VoteParking(StreamJob):
    """Stores each vote once, either enriched with its title or parked as unmatched."""

    def __init__(self, spark: SparkSession, folder: str, basics: DataFrame) -> None:
        super().__init__(spark, folder)
        self._titles = materialize(distinct_titles(basics, *_TITLE_COLUMNS), "titles")
        self._streamed = BatchLog(
            spark, f"{folder}/matched/origin=stream", MATCHED_VOTES_SCHEMA
        )
        self._recovered = BatchLog(
            spark, f"{folder}/matched/origin=parking", MATCHED_VOTES_SCHEMA
        )
        self._ever_parked = BatchLog(spark, f"{folder}/parked", VOTES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_votes(
            filter_valid_votes(stream), "ts", "voter_id", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        titles = self._titles.withColumn("is_known", F.lit(True))
        with cached(batch_df), cached(
            join_batch(batch_df, titles, "tconst", "left")
        ) as votes:
            self._streamed.write(votes.filter("is_known"), batch_id)
            self._ever_parked.write(votes.filter(F.col("is_known").isNull()), batch_id)

    def recover(self, basics: DataFrame) -> None:
        """Move parked votes whose titles appear in `basics` to the matched table.

        Only one write is needed, because matched votes are excluded from the parked set on read.
        An interruption therefore cannot lose or duplicate a vote, and the call is idempotent.
        """
        matched = join_skewed(
            self.parked(), distinct_titles(basics, *_TITLE_COLUMNS), "tconst"
        )
        self._recovered.write(matched, max(self._recovered.batches(), default=-1) + 1)

    def matched(self) -> DataFrame:
        """Return all matched votes, enriched with the title's type and name."""
        return self._streamed.read().unionByName(self._recovered.read())

    def parked(self) -> DataFrame:
        """Return the votes that have not been matched to a title yet."""
        return self._ever_parked.read().join(
            self._recovered.read(), "event_id", "left_anti"
        )

    def result(self) -> DataFrame:
        """Return every vote that was ever parked, with `status` set to `recovered` or `unknown`."""
        recovered = self._recovered.read().withColumn("status", F.lit("recovered"))
        unmatched = self.parked().withColumn("status", F.lit("unknown"))
        combined = recovered.unionByName(unmatched, allowMissingColumns=True)
        return combined.select(
            "event_id", "tconst", "rating", "status", *_TITLE_COLUMNS
        )
