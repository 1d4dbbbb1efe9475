"""Base class for streaming jobs with a working directory, a checkpoint and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelkeep.sources import files
from reelkeep.workspace import session_settings, temporary_tables

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Applied unless the session overrides them. Late votes are never dropped, so state is unbounded:
# keep it on disk rather than on the heap, and checkpoint only each batch's changes.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Without Hadoop's native library, the default manager spawns a process per local checkpoint file.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


class StreamJob(ABC):
    """A streaming job that stores its offsets, state and tables in one directory.

    On restart, Spark replays the unfinished batch with the same batch ID. `store` must therefore
    key its writes by that ID and read its own tables only as they were before that batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job.

        `interval` is the trigger interval, such as "1 minute". Without it, the job processes all
        available data and stops. State keeps the shuffle partition count of the first run.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        with session_settings(self.spark, self._settings()):
            return writer.trigger(**trigger).start()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has stored so far."""

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark disables adaptive query execution (AQE) for stateful streams. The joins in `store`
        # need it to handle skewed keys.
        aqe_context = session_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        )
        with aqe_context, temporary_tables(self.spark):
            self.store(batch_df, batch_id)

    def _settings(self) -> dict[str, str]:
        defaults = dict(_STATE_STORE_DEFAULTS)
        if files.is_on_local_disk(self.spark, self.folder):
            defaults |= _LOCAL_DISK_DEFAULTS
        return {key: self.spark.conf.get(key, value) for key, value in defaults.items()}
