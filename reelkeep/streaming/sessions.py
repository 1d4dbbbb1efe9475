"""Incremental sessionization of votes, with support for arbitrarily late events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkeep.operators.joins import BatchKeys, join_skewed
from reelkeep.plans.votes import distinct_votes, filter_valid_votes
from reelkeep.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP_NTZ, schema
from reelkeep.sources.batches import BatchLog, KeyedTable
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import materialize

SESSIONS_SCHEMA = schema(
    voter_id=LONG,
    first_ts=TIMESTAMP_NTZ,
    last_ts=TIMESTAMP_NTZ,
    votes=LONG,
    titles=LONG,
    avg_rating=DOUBLE,
)

_DAY = timedelta(days=1)
# Sessions are partitioned by start day; those longer than a day go to this partition instead.
_LONG_SESSIONS_PARTITION = -1


class VoterSessions(StreamJob):
    """Maintains each voter's open and closed sessions, split on inactivity longer than `gap`.

    Spark's built-in session windows would require a watermark and hold each session's set of
    titles in a single task. Instead, time is bucketed into slots of length `gap`, so a voter's
    votes in one slot always share a session. Each batch's slots are merged with the stored
    sessions, which a late vote may bridge, and only the affected sessions are re-aggregated. The
    merge processes at most two rows per voter and time slot, regardless of vote volume. Votes and
    sessions are partitioned by day, and each batch reads only the partitions it needs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        super().__init__(spark, folder)
        votes_schema = schema(
            voter_id=LONG, ts=TIMESTAMP_NTZ, tconst=TEXT, rating=INT, day=LONG
        )
        sessions_schema = schema(*SESSIONS_SCHEMA, day=LONG)
        keys = ["voter_id", "first_ts", "day"]
        self._votes = BatchLog(
            spark, f"{folder}/votes", votes_schema, partition_by="day"
        )
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", sessions_schema, keys, partition_by="day"
        )
        self._gap = gap

    def prepare(self, stream: DataFrame) -> DataFrame:
        return distinct_votes(
            filter_valid_votes(stream, "voter_id", "ts"), "voter_id", "ts"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._votes.write(
            batch_df.withColumn("day", _time_bucket(F.col("ts"), _DAY)), batch_id
        )
        votes = self._votes.read_batches([batch_id])
        voter_keys = BatchKeys(votes, "voter_id")
        candidate_days = _collect_spanned_days(
            votes, F.col("ts") - F.lit(self._gap + _DAY), F.col("ts") + F.lit(self._gap)
        )
        stored_sessions = self._sessions.read(
            batch_id, voter_keys, partitions=[_LONG_SESSIONS_PARTITION, *candidate_days]
        )
        affected_sessions = materialize(
            self._merge(votes, stored_sessions), "touched-sessions"
        )
        superseded_keys = affected_sessions.select("voter_id", F.inline("absorbed"))
        affected_days = _collect_spanned_days(
            affected_sessions, F.col("first_ts"), F.col("last_ts")
        )
        vote_history = voter_keys.narrow(
            self._votes.read(batch_id + 1, partitions=affected_days)
        )
        self._sessions.upsert(
            self._count(affected_sessions, vote_history),
            batch_id,
            delete=superseded_keys,
        )

    def result(self) -> DataFrame:
        return self._sessions.read().drop("day")

    def _merge(self, votes: DataFrame, stored_sessions: DataFrame) -> DataFrame:
        """Return the bounds of sessions with new votes, with superseded keys in `absorbed`."""
        intervals = (
            votes.groupBy("voter_id", self._slot("ts"))
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select(
                "voter_id", "first_ts", "last_ts", F.lit(None).cast(LONG).alias("day")
            )
        )
        intervals = intervals.union(stored_sessions.select(*intervals.columns))
        is_new = F.isnull("day")

        voter_window = Window.partitionBy("voter_id").orderBy("first_ts")
        previous_end = F.max("last_ts").over(
            voter_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "after_pause", F.col("first_ts") > previous_end + F.lit(self._gap)
            )
            .withColumn("session_no", F.count_if("after_pause").over(voter_window))
            .groupBy("voter_id", "session_no")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.collect_list(F.when(~is_new, F.struct("first_ts", "day"))).alias(
                    "absorbed"
                ),
                F.bool_or(is_new).alias("is_touched"),
            )
            .filter("is_touched")
        )

    def _count(self, sessions: DataFrame, votes: DataFrame) -> DataFrame:
        slots = F.explode(F.sequence(self._slot("first_ts"), self._slot("last_ts")))
        session_slots = sessions.select(
            "voter_id", "first_ts", "last_ts", slots.alias("slot")
        )
        is_long = F.col("last_ts") - F.col("first_ts") > F.lit(_DAY)
        partition_day = F.when(is_long, _LONG_SESSIONS_PARTITION).otherwise(
            _time_bucket(F.col("first_ts"), _DAY)
        )
        return (
            join_skewed(
                votes.withColumn("slot", self._slot("ts")),
                session_slots,
                ["voter_id", "slot"],
            )
            .groupBy("voter_id", "first_ts", "last_ts")
            .agg(
                F.count("*").alias("votes"),
                F.count_distinct("tconst").alias("titles"),
                F.avg("rating").alias("avg_rating"),
            )
            .withColumn("day", partition_day)
        )

    def _slot(self, timestamp_col: str) -> Column:
        return _time_bucket(F.col(timestamp_col), self._gap)


def _time_bucket(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the time bucket of size `length` that contains the timestamp."""
    seconds = (timestamp - F.lit("0001-01-01").cast(TIMESTAMP_NTZ)).cast(LONG)
    return F.floor(seconds / int(length.total_seconds()))


def _collect_spanned_days(df: DataFrame, start: Column, end: Column) -> list[int]:
    """Collect the distinct days spanned by any row. The date range bounds the result size."""
    days = df.select(
        F.explode(F.sequence(_time_bucket(start, _DAY), _time_bucket(end, _DAY)))
    )
    return [day for (day,) in days.distinct().collect()]
