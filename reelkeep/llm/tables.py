"""Corpus table readers and holdout splits for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.workspace import tune_shuffle_partitions


@dataclass(frozen=True)
class Corpus:
    """The corpus tables in a data directory, each stored as `<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Text documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def labels(self) -> DataFrame:
        """Labels for a subset of documents: `doc_id`, plus `quality` and `toxic` as 0 or 1."""
        return self._read("labels")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must not leak into training data: `item_id` and `text`."""
        return self._read("benchmark")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: `vec_id`, `embedding` and `label`."""
        return self._read("embeddings")

    @property
    def pages(self) -> DataFrame:
        """Crawled pages: `page_id`, `url` and `html`."""
        return self._read("pages")

    @property
    def conversations(self) -> DataFrame:
        """Chat turns: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    def _read(self, table_name: str) -> DataFrame:
        df = self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")
        tune_shuffle_partitions(self.spark, df)
        return df


def held_out_of_classifiers() -> Column:
    """Return whether a document is in the classifier holdout (1/3), or null if its ID is null."""
    return _id_checksum() % 3 == 1


def held_out_of_language_model() -> Column:
    """Return whether a document is in the language model holdout (1/7)."""
    return _id_checksum() % 7 == 2


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string"))
