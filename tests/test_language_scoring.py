"""Test language scoring on synthetic titles made of hex digits shared by all languages."""

from reelkeep.plans.models import languages
from tests.support import assert_same_rows, collect_tuples


def names(spark, num_rows, num_languages):
    language_expr = f"if(id < 160, string(id % {num_languages}), NULL) AS language"
    return spark.range(num_rows).selectExpr(
        "'tt1' AS titleId", "md5(string(id)) AS title", language_expr
    )


def test_frequent_ngrams_are_scored_without_shuffle(spark, as_if_large, shuffled_bytes):
    predictions = languages.fill_languages(names(spark, 8160, 16)).collect()
    assert len(predictions) == 8000 and all(
        row.predicted_language for row in predictions
    )
    # Training shuffles about 7 MB here; shuffling a row per n-gram and language would exceed 50 MB.
    assert shuffled_bytes() < 10_000_000


def test_predictions_are_independent_of_broadcast_limit(spark, monkeypatch):
    expected = collect_tuples(languages.fill_languages(names(spark, 500, 20)))
    monkeypatch.setattr(languages, "_MOST_BROADCAST_ROWS", 100)
    assert_same_rows(languages.fill_languages(names(spark, 500, 20)), expected)
