"""Vote aggregations over event-time windows.

No watermark is used, because the rows a watermark drops depend on how the stream was batched.
A window is updated whenever a vote for it arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.operators.joins import join_batch, join_skewed
from reelkeep.operators.ranking import latest_per_key, top_n_per_group
from reelkeep.plans.catalog import distinct_titles
from reelkeep.plans.votes import distinct_votes, filter_valid_votes
from reelkeep.schemas import (
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIMESTAMP_NTZ,
    VOTES_SCHEMA,
    schema,
)
from reelkeep.sources.batches import BatchLog, KeyedTable
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import cached, materialize


class HourlyVotes(StreamJob):
    """Maintains vote counts and the average rating per hour and title type.

    A vote that arrives more than `grace` after its event time counts only toward `overdue_votes`
    and is written to the `overdue` table.
    """

    _KEYS = ("hour_start", "titleType")
    _SUMS = ("votes", "rating_sum", "overdue_votes")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        basics: DataFrame,
        grace: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, folder)
        hourly_schema = schema(
            hour_start=TIMESTAMP_NTZ, titleType=TEXT, **dict.fromkeys(self._SUMS, LONG)
        )
        self._hours = KeyedTable(spark, f"{folder}/hours", hourly_schema, self._KEYS)
        self._types = materialize(distinct_titles(basics, "titleType"), "title-types")
        self._grace = grace
        self.overdue = BatchLog(spark, f"{folder}/overdue", VOTES_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_votes(
            filter_valid_votes(stream, "ts"), "ts", "voter_id", "received_at"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_overdue = F.col("received_at") > F.col("ts") + F.lit(self._grace)
        with cached(batch_df):
            self.overdue.write(batch_df.filter(is_overdue), batch_id)
            increments = join_batch(batch_df, self._types, "tconst", "left").select(
                F.window("ts", "1 hour")["start"].alias("hour_start"),
                "titleType",
                (~is_overdue).cast(LONG).alias("votes"),
                F.when(is_overdue, 0).otherwise(F.col("rating")).alias("rating_sum"),
                is_overdue.cast(LONG).alias("overdue_votes"),
                F.lit(True).alias("is_new"),
            )
            totals = (
                increments.unionByName(
                    self._hours.read(before=batch_id), allowMissingColumns=True
                )
                .groupBy(*self._KEYS)
                .agg(
                    *(F.sum(c).alias(c) for c in self._SUMS),
                    F.bool_or("is_new").alias("is_new"),
                )
            )
            self._hours.upsert(totals.filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        avg_rating = F.try_divide("rating_sum", "votes").alias("avg_rating")
        return self._hours.read().select(
            *self._KEYS, "votes", avg_rating, "overdue_votes"
        )


class TrendingTitles(StreamJob):
    """Maintains the top `n` titles by vote count for each sliding window.

    Counts only increase, so a window's ranking can be recomputed from its previous ranking and
    the titles updated in the batch. All other counts stay in the state store and are not read.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        n: int = 10,
        length: str = "24 hours",
        slide: str = "6 hours",
    ) -> None:
        super().__init__(spark, folder)
        ranking_schema = schema(
            window_start=TIMESTAMP_NTZ,
            row_rank=INT,
            tconst=TEXT,
            votes=LONG,
            avg_rating=DOUBLE,
        )
        self._lists = KeyedTable(
            spark, f"{folder}/lists", ranking_schema, ["window_start"]
        )
        self._n = n
        self._window = F.window("ts", length, slide)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            distinct_votes(filter_valid_votes(stream, "ts"), "ts")
            .groupBy(self._window, "tconst")
            .agg(F.count("*").alias("votes"), F.avg("rating").alias("avg_rating"))
            .select(
                F.col("window.start").alias("window_start"),
                "tconst",
                "votes",
                "avg_rating",
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_top_n = materialize(self._top(batch_df), "risers")
        previous_top_n = join_skewed(
            self._lists.read(before=batch_id), batch_top_n, "window_start", "left_semi"
        )
        counts = latest_per_key(
            batch_top_n.unionByName(previous_top_n),
            ["window_start", "tconst"],
            ["votes"],
        )
        self._lists.upsert(self._top(counts), batch_id)

    def result(self) -> DataFrame:
        return self._lists.read()

    def _top(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(
            counts, ["window_start"], [F.desc("votes"), "tconst"], self._n
        )
