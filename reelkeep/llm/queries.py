"""Queries that run the operators with production settings on full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkeep.llm.chat_digests import digest_conversations
from reelkeep.llm.decontamination import find_benchmark_overlaps, flag_contaminated
from reelkeep.llm.html_extraction import extract_main_text
from reelkeep.llm.language import fit_language_identifier
from reelkeep.llm.language_model import score_documents
from reelkeep.llm.packing import pack, estimate_packing_groups, tokenize_into_pieces
from reelkeep.llm.quality import fit_quality_classifier
from reelkeep.llm.range_join import cluster_embeddings
from reelkeep.llm.reply_trees import format_conversations
from reelkeep.llm.simhash import cluster_by_simhash
from reelkeep.llm.tables import (
    Corpus,
    held_out_of_classifiers,
    held_out_of_language_model,
)
from reelkeep.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from reelkeep.llm.vocabularies import load_piece_scores, resolve_tokenizer_path

SEQUENCE_LENGTH = 2048
END_ID = 1
PACKING_TOKENIZER = "word_bpe_49k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"
URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse each conversation, returning digests of its turns and trainable text."""
    return digest_conversations(format_conversations(turns))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and identify the item."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents
    return flag_contaminated(
        documents, find_benchmark_overlaps(documents, corpus.benchmark)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third in training."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents
    held_out = held_out_of_classifiers()
    classifier = fit_quality_classifier(documents.filter(~held_out), corpus.labels)
    score = classifier.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's dominant language and its share, holding out a third in training."""
    documents = Corpus(spark, data_dir).documents
    held_out = held_out_of_classifiers()
    language = fit_language_identifier(documents.filter(~held_out)).identify("text")
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("found")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page."""
    texts = extract_main_text(Corpus(spark, data_dir).pages)
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated", "n_kept"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster at cosine similarity >= 0.93 within its label."""
    return cluster_embeddings(Corpus(spark, data_dir).embeddings)


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and cluster at Hamming distance <= 3."""
    clusters = cluster_by_simhash(Corpus(spark, data_dir).documents)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a subword model and a word-count model."""
    scores = load_piece_scores(resolve_tokenizer_path(SUBWORD_VOCABULARY))
    return score_documents(
        Corpus(spark, data_dir).documents, scores, held_out_of_language_model()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to the link graph."""
    return classify_urls(Corpus(spark, data_dir).pages, URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(Corpus(spark, data_dir).documents, with_ids=False)


def pack_documents(documents: DataFrame, *, with_ids: bool = True) -> DataFrame:
    """Pack documents into 2048-token sequences: one row per piece, with a token ID checksum.

    Pass `with_ids=False` to avoid shuffling the token IDs when only the layout is needed.
    """
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        documents, tokenizer, max_length=SEQUENCE_LENGTH, end_id=END_ID
    )
    metadata_cols = [
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    pieces = (
        pieces.select(*metadata_cols, "ids")
        if with_ids
        else pieces.select(*metadata_cols)
    )
    num_groups = estimate_packing_groups(documents, max_length=SEQUENCE_LENGTH)
    return pack(pieces, max_length=SEQUENCE_LENGTH, groups=num_groups)
