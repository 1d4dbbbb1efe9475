"""Test lattice likelihoods against brute force, and baseline scores against unigram counts."""

import math
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkeep.llm.kernels.arrays import lengths_to_offsets
from reelkeep.llm.kernels.lattice import PieceTrie
from reelkeep.llm.language_model import score_documents
from reelkeep.llm.queries import SUBWORD_VOCABULARY
from reelkeep.llm.vocabularies import load_piece_scores, resolve_tokenizer_path
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples

PIECE_SCORES = {
    b" ": -2.0,
    b" ka": -1.0,
    b"ka": -1.5,
    b"kari": -2.5,
    b"ri": -2.0,
    b"a ": -1,
    b"k": -6,
}
HOLDOUT_FILTER = "doc_id % 5 = 0"


def enumerate_segmentations(word, pieces):
    if not word:
        yield []
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b"\n"]


def test_lattice_marginalizes_over_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"aba", b"bb", b"abab"]
    words = [b"ababab", b"b", b"abba", b"aaa"]
    weights = -np.random.default_rng(1).exponential(2, len(pieces))
    counts = np.array([1, 5, 2, 3])
    marginals = []
    expected_counts = np.zeros(len(pieces))
    for word, count in zip(words, counts):
        paths = [
            (path, np.exp(weights[path].sum()))
            for path in enumerate_segmentations(word, pieces)
        ]
        marginals.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            np.add.at(expected_counts, path, count * prob / marginals[-1])
    data = np.frombuffer(b"".join(words), np.uint8)
    lattice = PieceTrie(pieces).lattice(data, lengths_to_offsets([*map(len, words)]))
    assert lattice.log_marginals(weights) == pytest.approx(np.log(marginals))
    assert lattice.expected_uses(weights, counts) == pytest.approx(expected_counts)


@pytest.mark.parametrize("broadcast_words", [0, 300])
def test_scores_match_reference_unigram_counts_and_forward_algorithm(
    spark, broadcast_words
):
    rows = [*make_edge_case_rows(), *((n, generate_prose(n, 80)) for n in range(40))]
    train_counts = Counter(
        token
        for doc_id, text in rows
        if doc_id and doc_id % 5
        for token in reference_tokenize(text)
    )
    weights = {bytes([byte]): -6.0 for byte in range(256)} | PIECE_SCORES
    del weights[b"a "]
    log_normalizer = np.logaddexp.reduce([*weights.values()])

    def log_marginal(word):
        forward_scores = [0.0]
        for end in range(1, len(word) + 1):
            starts = [n for n in range(max(end - 4, 0), end) if word[n:end] in weights]
            incoming_scores = [
                forward_scores[n] + weights[word[n:end]] - log_normalizer
                for n in starts
            ]
            forward_scores.append(np.logaddexp.reduce(incoming_scores))
        return float(forward_scores[-1]) / math.log(10)

    expected = []
    smoothed_total = train_counts.total() + len(train_counts) + 1
    for doc_id, text in rows:
        token_counts = Counter(reference_tokenize(text))
        in_vocab_count = sum(
            n for token, n in token_counts.items() if token in train_counts
        )
        baseline = sum(
            n * math.log10((train_counts[token] + 1) / smoothed_total)
            for token, n in token_counts.items()
        )
        score = sum(
            n * log_marginal(t if t == b"\n" else b" " + t)
            for t, n in token_counts.items()
        )
        held_out = doc_id is None or doc_id % 5 == 0
        expected.append(
            (
                doc_id,
                held_out,
                token_counts.total(),
                in_vocab_count,
                train_counts.total(),
                baseline,
                score,
            )
        )

    docs_df = with_clashing_columns(documents(spark, rows))
    scores_df = score_documents(
        docs_df,
        PIECE_SCORES,
        F.expr(HOLDOUT_FILTER),
        fitting_steps=0,
        broadcast_words=broadcast_words,
    )
    assert_same_rows(scores_df, expected, within=1e-9)


def test_fitting_pretrained_vocabulary_favours_held_out_text_in_training_language(
    spark,
):
    rows = [
        (n, generate_prose(n, 100, "cc" if n % 10 == 0 else "aa"))
        for n in range(1, 101)
    ]
    docs_df = documents(spark, rows)
    piece_scores = load_piece_scores(resolve_tokenizer_path(SUBWORD_VOCABULARY))

    def score_per_token(steps):
        scores_df = score_documents(
            docs_df, piece_scores, F.expr(HOLDOUT_FILTER), fitting_steps=steps
        )
        scores = collect_tuples(scores_df.selectExpr("doc_id % 10", "score / n_tokens"))
        return (
            [score for last_digit, score in scores if last_digit == digit]
            for digit in (5, 0)
        )

    (unfitted, _), (same_language, other_language) = score_per_token(
        0
    ), score_per_token(2)
    assert (
        min(same_language) > max(other_language)
        and fmean(same_language) > fmean(unfitted) + 3
    )


def test_handles_empty_training_set_and_empty_input(spark):
    scores_df = score_documents(
        documents(spark, [(5, "ka")]), PIECE_SCORES, F.expr(HOLDOUT_FILTER)
    )
    assert collect_tuples(scores_df.drop("score")) == [(5, True, 2, 0, 0, 0.0)]
    assert (
        collect_tuples(
            score_documents(documents(spark, []), PIECE_SCORES, F.expr(HOLDOUT_FILTER))
        )
        == []
    )
