"""Multilingual title search by name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.text import normalize_name, has_text, collapse_spaces, words
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ranking import RANK, top_n
from reelkeep.schemas import DOUBLE, LONG, TEXT, schema
from reelkeep.sources.lake import Lake
from reelkeep.workspace import materialize

INDEX_SCHEMA = schema(
    word=TEXT, titleId=TEXT, name_count=LONG, title_count=LONG, weight=DOUBLE
)


def find_ambiguous_names(akas: DataFrame) -> DataFrame:
    """Find names shared by multiple titles in a region, ignoring case and extra spaces."""
    names = akas.dropna(subset=["titleId", "region"]).filter(has_text(F.col("title")))
    return (
        names.select(
            "region",
            collapse_spaces(normalize_name(F.col("title"))).alias("name"),
            "titleId",
        )
        .distinct()
        .groupBy("region", "name")
        .agg(
            F.count("*").alias("titles"),
            F.min("titleId").alias("first_id"),
            F.max("titleId").alias("last_id"),
        )
        .filter(F.col("titles") > 1)
    )


def build_index(akas: DataFrame) -> DataFrame:
    """Build an inverted index of names, with one row and TF-IDF `weight` per word and title.

    `name_count` is the number of the title's distinct names containing the word, and
    `title_count` is the number of titles containing it. The weight is
    name_count * ln(1 + N / title_count), where N is the number of indexed titles.
    """
    postings = (
        akas.select("titleId", "title")
        .dropna()
        .distinct()
        .select(
            F.explode(F.array_distinct(words(F.col("title")))).alias("word"), "titleId"
        )
        .groupBy("word", "titleId")
        .agg(F.count("*").alias("name_count"))
    )
    postings = materialize(postings, "postings")
    doc_frequencies = postings.groupBy("word").agg(F.count("*").alias("title_count"))
    num_titles = postings.agg(F.count_distinct("titleId")).scalar()
    weight = F.col("name_count") * F.log(1 + num_titles / F.col("title_count"))
    return join_skewed(postings, doc_frequencies, "word").withColumn("weight", weight)


def write_index(akas: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the index and read it back. Files are sorted by word to enable data skipping."""
    lake = Lake(akas.sparkSession, output_dir, columns=INDEX_SCHEMA)
    lake.write(build_index(akas).sortWithinPartitions("word"))
    return lake.read()


def search(index: DataFrame, query: str, n: int = 10) -> DataFrame:
    """Return the top `n` titles by number of matching query terms, then by TF-IDF `score`."""
    query_terms = index.sparkSession.range(1).select(words(F.lit(query))).first()[0]
    matches = (
        index.filter(F.col("word").isin(query_terms))
        .groupBy("titleId")
        .agg(F.count("*").alias("words"), F.sum("weight").alias("score"))
    )
    top_matches = top_n(matches, [F.desc("words"), F.desc("score"), "titleId"], n)
    return top_matches.select(RANK, "titleId", "words", "score")
