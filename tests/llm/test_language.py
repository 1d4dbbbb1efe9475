"""Test forward-backward against brute force, and language ID on synthetic and held-out text."""

from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelkeep.llm.kernels.chain import ChainBeliefs
from reelkeep.llm.language import fit_language_identifier
from reelkeep.llm.queries import document_languages
from reelkeep.llm.tables import Corpus, held_out_of_classifiers
from tests.llm.support import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def identifier(spark):
    doc_counts = dict(zip(SYLLABLES, [300, 20, 20, 2]))
    rows = [
        (n, generate_prose(n, 150, lang), lang)
        for lang in doc_counts
        for n in range(doc_counts[lang])
    ]
    rows += [rows[0]] * 300 + [
        (None, None, "ee"),
        (1, "12", "ff"),
        (2, generate_prose(2, 50), None),
    ]
    return fit_language_identifier(
        with_clashing_columns(documents(spark, rows)), sample_runs=2000
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=(3, 7))
    transitions = rng.normal(size=(3, 3))
    is_first = np.array([1, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [(labels[n - 1], labels[n]) for n in np.flatnonzero(~is_first)]
        weight = np.exp(
            scores[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    beliefs = ChainBeliefs.infer(scores, transitions, is_first)
    normalizer = marginals[:, 0].sum()
    assert beliefs.marginals() == pytest.approx(marginals / normalizer)
    assert beliefs.expected_transitions() == pytest.approx(
        transition_counts / normalizer
    )


def test_evidence_propagates_across_chunks_with_strong_self_transitions():
    scores = np.zeros((2, 1000))
    scores[0, 0], scores[1, -1] = 2, 1
    beliefs = ChainBeliefs.infer(scores, 40 * np.eye(2), np.arange(1000) == 0)
    assert beliefs.marginals()[0] == pytest.approx(1 / (1 + np.exp(-1)), abs=1e-5)


def test_labels_language_per_word_in_code_switched_text(spark, identifier):
    segments = [
        (lang, generate_prose(f"unseen {n}", 9, lang))
        for n in range(10)
        for lang in SYLLABLES
    ]
    mixed_df = documents(spark, [(1, " 42, ".join(text for _, text in segments))])
    words, prediction = mixed_df.select(
        identifier.label_words("text"), identifier.identify("text")
    ).first()
    expected = [lang for lang, text in segments for _ in text.split()]
    assert (
        fmean(word["lang"] == lang for word, lang in zip(words, expected, strict=True))
        > 0.98
    )
    assert prediction["score"] == pytest.approx(0.25, abs=0.03)
    weights = identifier.tagger.value.transition_weights
    assert (weights.argmax(axis=1) == np.arange(4)).all()


def test_identify_uses_full_text_and_returns_undetermined_without_letters(
    spark, identifier
):
    rows = [
        *make_edge_case_rows(),
        (1, f"{generate_prose(1, 2000, 'bb')} {generate_prose(1, 6000, 'cc')}"),
        (2, "\u0301 1"),
    ]
    actual = collect_tuples(
        documents(spark, rows).select("doc_id", identifier.identify("text"))
    )
    assert identifier.languages == [*SYLLABLES] and len(actual) == len(rows)
    for doc_id, prediction in actual:
        has_letter = doc_id not in (2, 1000, 1001, 1002, 1005)
        assert (
            (prediction["lang"] in SYLLABLES)
            == (0 < prediction["score"] <= 1)
            == has_letter
        )
    assert dict(actual)[1000] == {"lang": "und", "score": 0}
    assert dict(actual)[1] == {"lang": "cc", "score": pytest.approx(0.75, abs=0.02)}


def test_handles_null_text_and_empty_input(spark, identifier):
    untrained_model = fit_language_identifier(documents(spark, []))
    for model, text in [(identifier, None), (untrained_model, "words")]:
        columns = model.identify("text"), model.label_words("text")
        assert documents(spark, [(1, text)]).select(*columns).first() == (
            ("und", 0),
            [],
        )
        assert collect_tuples(documents(spark, []).select(*columns)) == []


def test_raises_on_too_many_languages_for_model_size(spark):
    with pytest.raises(ValueError, match="feature_bits"):
        fit_language_identifier(
            documents(spark, [(1, "a", lang) for lang in "xyz"]), feature_bits=24
        )


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    corpus = Corpus(spark, sample_dir)
    predictions_df = document_languages(spark, sample_dir)
    holdout_df = predictions_df.filter("held_out").join(corpus.documents, "doc_id")
    assert holdout_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98

    masked_lang = F.when(held_out_of_classifiers(), "xx").otherwise(F.col("lang"))
    corpus.documents.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        document_languages(spark, str(tmp_path)),
        collect_tuples(predictions_df),
        within=1e-5,
    )
