"""Emit an announcement when a title reaches its 10th, 100th, 1,000th vote and so on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.joins import BatchKeys, join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.plans.votes import distinct_votes, filter_valid_votes
from reelkeep.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema
from reelkeep.sources.batches import BatchLog, KeyedTable
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import materialize

ANNOUNCEMENTS_SCHEMA = schema(
    tconst=TEXT,
    milestone=LONG,
    event_id=LONG,
    received_at=TIMESTAMP_NTZ,
    avg_rating=DOUBLE,
)

_MILESTONES = [10**power for power in range(1, 19)]


class VoteMilestones(StreamJob):
    """Appends one row per title and power of ten, with the milestone vote and running average.

    Votes are numbered in batch order, and within a batch by `received_at` and `event_id`. Only
    votes for titles that reach a milestone in the batch are sorted.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        totals_schema = schema(tconst=TEXT, votes=LONG, rating_sum=LONG)
        self._progress = KeyedTable(
            spark, f"{folder}/progress", totals_schema, ["tconst"]
        )
        self._announced = BatchLog(spark, f"{folder}/announced", ANNOUNCEMENTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_votes(filter_valid_votes(stream), "received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        votes = materialize(batch_df, "votes")
        previous_totals = self._progress.read(
            before=batch_id, wanted=BatchKeys(votes, "tconst")
        )
        totals = materialize(_update_totals(previous_totals, votes), "progress")
        self._announced.write(_build_announcements(totals, votes), batch_id)
        self._progress.upsert(totals, batch_id)

    def result(self) -> DataFrame:
        return self._announced.read()


def _update_totals(totals: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the previous and updated totals for each title with new votes."""
    batch_totals = votes.groupBy("tconst").agg(
        F.count("*").alias("added"), F.sum("rating").alias("added_sum")
    )
    return (
        batch_totals.join(
            totals.toDF("tconst", "before", "before_sum"), "tconst", "left"
        )
        .fillna(0)
        .withColumn("votes", F.col("before") + F.col("added"))
        .withColumn("rating_sum", F.col("before_sum") + F.col("added_sum"))
    )


def _build_announcements(totals: DataFrame, votes: DataFrame) -> DataFrame:
    reached_milestone = F.length(F.col("votes").cast(TEXT)) > F.length(
        F.col("before").cast(TEXT)
    )
    milestone_titles = totals.filter(reached_milestone).select(
        "tconst", "before", "before_sum"
    )
    ordered_votes = OrderedGroups.of(
        join_skewed(votes, milestone_titles, "tconst"),
        ["tconst"],
        ["received_at", "event_id"],
    )
    return (
        ordered_votes.with_running_sums(added=F.lit(1), added_sum=F.col("rating"))
        .rows.withColumn("milestone", F.col("before") + F.col("added"))
        .filter(F.col("milestone").isin(_MILESTONES))
        .withColumn(
            "avg_rating",
            (F.col("before_sum") + F.col("added_sum")) / F.col("milestone"),
        )
    )
