"""Data directory access: one Parquet file or directory per table, read with its declared schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelkeep import schemas
from reelkeep.workspace import tune_shuffle_partitions


def empty_table(spark: SparkSession, columns: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    null_columns = (
        F.lit(None).cast(column.dataType).alias(column.name) for column in columns
    )
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Tables:
    """The tables in a data directory, each stored as `<name>.parquet`.

    Reading a large table raises the session's shuffle partition count unless it was set explicitly.
    """

    spark: SparkSession
    folder: str

    @property
    def akas(self) -> DataFrame:
        """Alternate titles from the last loaded delivery."""
        return self._read("title_akas", schemas.AKAS_SCHEMA)

    @property
    def basics(self) -> DataFrame:
        """Title metadata from the last loaded delivery. Rows sharing a `tconst` are duplicates."""
        return self._read("title_basics", schemas.BASICS_SCHEMA)

    @property
    def akas_lines(self) -> DataFrame:
        """Raw lines from the next delivery's alternate title files."""
        return self._read("akas_lines", schemas.LINES_SCHEMA)

    @property
    def basics_lines(self) -> DataFrame:
        """Raw lines from the next delivery's title metadata files."""
        return self._read("basics_lines", schemas.LINES_SCHEMA)

    @property
    def votes(self) -> DataFrame:
        """Archived individual votes. Rows sharing an `event_id` are duplicates."""
        return self._read("rating_votes", schemas.VOTES_SCHEMA)

    @property
    def messages(self) -> DataFrame:
        """Raw broker messages from the live vote feed."""
        return self._read("rating_messages", schemas.MESSAGES_SCHEMA)

    @property
    def updates(self) -> DataFrame:
        """Publisher ratings, one row per change. Rows sharing an `update_id` are duplicates."""
        return self._read("rating_updates", schemas.UPDATES_SCHEMA)

    def create(self, **tables: DataFrame) -> None:
        """Write the named tables to the data directory, failing if one already exists."""
        for name, df in tables.items():
            df.write.parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the storage path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(self.path(name))
        tune_shuffle_partitions(self.spark, df)
        return df
