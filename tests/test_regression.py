"""Tests that the per-row cost of token regression does not grow with vocabulary size."""

from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import LinearRegression

from reelkeep.operators.regression import regress_on_tokens
from tests.support import get_final_plan


def test_coefficients_are_dense_and_fits_do_not_rehash_tokens(spark, monkeypatch):
    plans = []
    models = []
    original_fit = LinearRegression.fit

    def spy_fit(estimator, dataset):
        plans.append(get_final_plan(dataset))
        models.append(original_fit(estimator, dataset))
        return models[-1]

    monkeypatch.setattr(LinearRegression, "fit", spy_fit)
    token_exprs = (
        "array(string(id % 2)) AS facts",
        "array(concat('word', id % 5)) AS hints",
    )
    df = spark.range(400).selectExpr("double(id % 2) AS label", *token_exprs)

    predictions = regress_on_tokens(df, df, usual_error=1.0)

    assert predictions.filter("abs(predicted - label) < 0.05").count() == 400
    assert all(isinstance(model.coefficients, DenseVector) for model in models)
    assert len(plans) == 3 and not any("xxhash64" in plan for plan in plans)
