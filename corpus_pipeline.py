"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
are filters that preserve the input schema. Empty input produces empty output, and columns outside
the `documents` schema are passed through without being read.
"""

from pyspark.sql import DataFrame, SparkSession

from reelkeep.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from reelkeep.llm.language import fit_language_identifier
from reelkeep.llm.quality import fit_quality_classifier
from reelkeep.llm.queries import pack_documents
from reelkeep.llm.simhash import drop_near_duplicates, cluster_by_simhash
from reelkeep.llm.tables import Corpus, held_out_of_classifiers
from reelkeep.workspace import new_temp_folder, temporary_tables

MIN_QUALITY = 0.5
MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below `MIN_QUALITY`.

    Null text is scored as empty, and duplicate rows score the same. Without labels, all rows pass.
    """
    train_df = docs.filter(~held_out_of_classifiers())
    classifier = fit_quality_classifier(train_df, Corpus(spark, sf_dir).labels)
    return docs.filter(classifier.score("text") >= MIN_QUALITY)


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a single language accounts for at least half of the words.

    Texts that are null or contain no letters are dropped, and duplicate rows get the same result.
    If no row has a `lang` label to train on, every document containing a letter is kept.
    """
    identifier = fit_language_identifier(docs.filter(~held_out_of_classifiers()))
    if not identifier.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(identifier.identify("text")["score"] >= MIN_LANGUAGE_SHARE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest `doc_id` per near-duplicate cluster.

    Texts that are null or have no words form a single cluster. Rows with a null id are dropped.
    """
    return drop_near_duplicates(
        docs, cluster_by_simhash(docs, shingle_words=3, max_distance=3)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, in any order.

    Null or empty text never matches. Rows sharing a `doc_id` are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_benchmark_overlaps(docs, Corpus(spark, sf_dir).benchmark)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token ids into sequences, returning the chunks and their positions.

    Null text produces only an end token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_identified_language),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        output_dir = new_temp_folder(spark, name)
        with temporary_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(output_dir)
        docs = spark.read.parquet(output_dir)
    return docs
