"""Find heavy-hitter titles using a mergeable Misra-Gries summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.schemas import LONG, TEXT, schema
from reelkeep.sources.batches import BatchLog
from reelkeep.streaming.job import StreamJob
from reelkeep.workspace import cached


class HotTitles(StreamJob):
    """Tracks estimated row counts for at most `counters` titles over all N rows, valid or not.

    Counts are never overestimated, and are underestimated by less than N / `counters` regardless
    of batching (Agarwal et al., 2012). Titles are reported once their estimate reaches that
    threshold, so any title with a true count of at least twice the threshold is included.
    """

    def __init__(
        self, spark: SparkSession, folder: str, counters: int = 10_000
    ) -> None:
        super().__init__(spark, folder)
        summary_schema = schema(tconst=TEXT, rows=LONG)
        self._summaries = BatchLog(
            spark, f"{folder}/summaries", summary_schema, merge_every=None
        )
        self._counters = counters

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("tconst").dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        merged = self.summary(before=batch_id).union(batch_df.rollup("tconst").count())
        with cached(
            merged.groupBy("tconst").agg(F.sum("rows").alias("rows"))
        ) as counts:
            title_counts = counts.dropna()
            total = counts.filter(F.col("tconst").isNull())
            decremented = title_counts.withColumn(
                "rows", F.col("rows") - self._count_to_cut(title_counts)
            )
            self._summaries.write(
                decremented.filter(F.col("rows") > 0).union(total), batch_id
            )
        self._summaries.expire(
            before=max(self._summaries.newest(before=batch_id), default=batch_id)
        )

    def summary(self, before: int | None = None) -> DataFrame:
        """Return the latest summary, prior to batch `before` if given. The null-ID row holds N."""
        return self._summaries.read_batches(self._summaries.newest(before)).select(
            "tconst", "rows"
        )

    def result(self) -> DataFrame:
        summary = self.summary()
        total = summary.filter(F.col("tconst").isNull()).agg(F.sum("rows")).scalar()
        estimates = (
            summary.dropna()
            .toDF("tconst", "estimated_rows")
            .withColumn("total_rows", total)
        )
        return estimates.filter(
            F.col("estimated_rows") * self._counters >= F.col("total_rows")
        )

    def _count_to_cut(self, title_counts: DataFrame) -> int:
        """Return the decrement: the (`counters` + 1)-th largest count, or 0 if all titles fit."""
        histogram = (
            title_counts.groupBy("rows")
            .count()
            .orderBy(F.desc("rows"))
            .take(self._counters + 1)
        )
        cumulative_titles = 0
        for row_count, num_titles in histogram:
            cumulative_titles += num_titles
            if cumulative_titles > self._counters:
                return row_count
        return 0
