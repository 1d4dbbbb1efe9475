"""Test the quadratic discriminant quality classifier against its formula and on held-out text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelkeep.llm.kernels.statistics import STATISTICS, compute_text_statistics
from reelkeep.llm.quality import fit_quality_classifier
from reelkeep.llm.queries import quality_scores
from reelkeep.llm.tables import Corpus, held_out_of_classifiers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_corrupted_text,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    generate_corrupted_text(n, 30 + n) if n % 4 == 0 else generate_prose(n, 1 + n)
    for n in range(240)
]
QUALITY_LABELS = [int(n % 4 > 0) for n in range(240)]


def collect_scores(classifier, docs_df):
    return collect_tuples(docs_df.select("doc_id", classifier.score("text")))


def test_text_statistics_are_independent_of_batching():
    texts = pa.array(["a b a b a b", "b a", *EDGE_CASE_TEXTS[:-1], "one"])
    unbatched_stats = np.vstack(
        [compute_text_statistics(texts[n : n + 1]) for n in range(len(texts))]
    )
    assert unbatched_stats.shape[1] == len(STATISTICS) and np.array_equal(
        compute_text_statistics(texts), unbatched_stats
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    docs_df = documents(
        spark, [*enumerate(TEXTS), (None, "no id"), (999, "not labelled")]
    )
    labels = [
        *enumerate(QUALITY_LABELS),
        (0, 0),
        (999, None),
        (999, 2),
        (None, 1),
        (-5, 1),
    ]
    labels = with_clashing_columns(make_df(spark, LABELS_SCHEMA, labels))
    classifier = fit_quality_classifier(
        with_clashing_columns(docs_df), labels, pooling=0.9, shrinkage=0.8
    )

    features = compute_text_statistics(pa.array(TEXTS))
    classes = np.array(QUALITY_LABELS)
    class_covariances = [
        np.cov(features[classes == label].T, bias=True) for label in (0, 1)
    ]
    pooled, densities = sum(class_covariances) / 2, []
    for label, covariance in enumerate(class_covariances):
        covariance = 0.2 * (0.1 * covariance + 0.9 * pooled) + np.diag(
            0.8 * np.diag(pooled) + 1e-3
        )
        deviations = features - features[classes == label].mean(axis=0)
        distances = np.einsum(
            "ij,ji->i", deviations, np.linalg.solve(covariance, deviations.T)
        )
        weight = (sum(classes == label) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(-distances / 2))
    expected = enumerate((densities[1] / sum(densities)).tolist())
    assert_same_rows(
        collect_scores(classifier, docs_df.filter("doc_id < 999")),
        expected,
        within=1e-6,
    )


def test_scores_edge_case_rows_and_detects_trailing_corruption(spark):
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(QUALITY_LABELS))
    classifier = fit_quality_classifier(
        documents(spark, [*enumerate(TEXTS)]), labels_df
    )
    rows = [
        *make_edge_case_rows(),
        (1, generate_prose(1, 300)),
        (2, f"{generate_prose(1, 300)} {generate_corrupted_text(0, 3000)}"),
    ]
    scores = collect_scores(classifier, documents(spark, rows))
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert (
        scores_by_id[1000] == scores_by_id[1001]
        and scores_by_id[1] > 0.5 > scores_by_id[2]
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    classifier = fit_quality_classifier(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert_same_rows(
        collect_scores(classifier, docs_df), [(1, expected), (2, expected)]
    )
    assert collect_scores(classifier, documents(spark, [])) == []


def test_predicts_held_out_documents_without_label_leakage(spark, sample_dir, tmp_path):
    corpus = Corpus(spark, sample_dir)
    scores_df = quality_scores(spark, sample_dir)
    holdout_df = scores_df.filter("held_out").join(corpus.labels, "doc_id")
    assert holdout_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97

    flipped_label = F.when(held_out_of_classifiers(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    corpus.labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    corpus.documents.drop("lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        quality_scores(spark, str(tmp_path)), collect_tuples(scores_df), within=1e-6
    )
