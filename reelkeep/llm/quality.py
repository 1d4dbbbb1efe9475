"""Text quality classification by regularised quadratic discriminant analysis (Friedman 1989).

Each class is modelled as a Gaussian over text statistics. Means and covariances reduce to sums,
so Spark aggregates all labelled documents and collects only two small matrices to the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.kernels.statistics import STATISTICS, compute_text_statistics
from reelkeep.llm.tasks import apply_text_udf
from reelkeep.operators.joins import join_skewed

_NUM_FEATURES = len(STATISTICS)
_MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal, stored as its mean and the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> "Gaussian":
        """Build a Gaussian from a positive definite covariance, factorising it once up front."""
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density of each row, up to a constant that depends only on the dimension."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier holding the prior log odds of good text and the (bad, good) Gaussians."""

    prior_log_odds: float
    classes: tuple[Gaussian, Gaussian] | None

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is good quality, treating null as empty."""
        return apply_text_udf(
            lambda texts: pa.array(self.probabilities(texts)), text, "double"
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text in a batch is good quality."""
        log_odds = np.full(len(texts), self.prior_log_odds)
        if self.classes:
            bad, good = self.classes
            features = compute_text_statistics(texts)
            log_odds += good.log_density(features) - bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.1
) -> QualityClassifier:
    """Fit a classifier on `documents` (`doc_id`, `text`) joined to `labels` (`doc_id`, `quality`).

    Each class covariance is shrunk towards the mean covariance of both classes with weight
    `pooling`, and then towards that mean's diagonal with weight `shrinkage`.

    Null ids never match, and labels other than 0 and 1 are ignored. Label rows are deduplicated;
    documents are not. If either class has no examples, every text is scored with the smoothed
    fraction of good examples, which is 0.5 when there are no examples at all. Other columns are
    not read.
    """
    labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    features_df = documents.select(
        "doc_id", _extract_features("text").alias("statistics")
    )
    moments = _compute_class_moments(join_skewed(features_df, labels, "doc_id"))

    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityClassifier(prior_log_odds, None)
    moments = moments / class_counts[:, None, None]
    means = moments[:, 0, 1:]
    covariances = moments[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    pooled = covariances.mean(axis=0)
    covariances = (1 - pooling) * covariances + pooling * pooled
    covariances = (1 - shrinkage) * covariances + shrinkage * np.diag(np.diag(pooled))
    bad, good = map(
        Gaussian.of, means, covariances + _MIN_VARIANCE * np.eye(_NUM_FEATURES)
    )
    return QualityClassifier(prior_log_odds, (bad, good))


def _extract_features(text_col: str) -> Column:
    """Return text statistics with a leading 1, so their outer products also give counts and sums."""

    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        rows = np.column_stack([np.ones(len(texts)), compute_text_statistics(texts)])
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * (_NUM_FEATURES + 1), rows.ravel()
        )

    return apply_text_udf(build_feature_vectors, text_col, "array<double>")


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer products of the feature vectors in each of the two classes."""
    # Use an outer explode: Spark adds a filter before an inner one, which recomputes the statistics.
    exploded_df = examples.select(
        "*", F.posexplode_outer("statistics").alias("row", "factor")
    )
    product_sums = [
        F.sum(F.col("factor") * F.col("statistics")[i])
        for i in range(_NUM_FEATURES + 1)
    ]
    moments = np.zeros((2, _NUM_FEATURES + 1, _NUM_FEATURES + 1))
    for quality, row, *sums in (
        exploded_df.groupBy("quality", "row").agg(*product_sums).collect()
    ):
        moments[int(quality), row] = sums
    return moments
