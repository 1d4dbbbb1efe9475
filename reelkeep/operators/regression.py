"""Ridge regression on categorical features that is robust to outlier labels."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.vectors import sparse_vector
from reelkeep.schemas import DOUBLE
from reelkeep.workspace import materialize

_NUM_REFITS = 2
_MAX_ITER_PER_FIT = 30
# A token's weight is the sum of the coefficients of this many hashed features. Two tokens remain
# distinguishable unless all of their hashes collide.
_FEATURES_PER_TOKEN = 2
_FEATURE_SPACE_FACTOR = 4
_MAX_FEATURES = 2**22


def regress_on_tokens(
    training: DataFrame,
    wanted: DataFrame,
    *,
    usual_error: float,
    fact_penalty: float = 3.0,
    hint_penalty: float = 30.0,
) -> DataFrame:
    """Fit `label` on the `facts` and `hints` token arrays and add a `predicted` column to `wanted`.

    Every token is used, however rare. The model is iteratively reweighted to downweight rows whose
    residual far exceeds `usual_error`. `training` is read several times and should be
    materialized. The prediction is null if `training` is empty.

    Each penalty is a number of pseudo-observations in which the token occurs alone with no effect.
    This equals a ridge penalty, but MLlib's built-in one converges very slowly with rare tokens.
    """
    mean, stddev = training.agg(F.avg("label"), F.std("label")).first()
    if not stddev:
        return wanted.withColumn("predicted", F.lit(mean).cast(DOUBLE))
    penalty_rows = _build_regularization_rows(training, "facts", fact_penalty).union(
        _build_regularization_rows(training, "hints", hint_penalty)
    )
    penalty_rows = materialize(penalty_rows, "tokens")
    num_features = min(
        _FEATURE_SPACE_FACTOR * _FEATURES_PER_TOKEN * (penalty_rows.count() + 1),
        _MAX_FEATURES,
    )
    penalty_rows = _with_hashed_features(
        penalty_rows, F.array("token"), num_features
    ).drop("token")
    used_features = penalty_rows.select(
        F.explode(F.unwrap_udt("features")["indices"])
    ).distinct()
    index_map = np.full(num_features, -1, np.int32)
    used_indices = np.sort(used_features.toArrow()[0].to_numpy())
    index_map[used_indices] = np.arange(len(used_indices))
    training, wanted = (
        _reindex_features(
            _with_hashed_features(df, F.concat("facts", "hints"), num_features),
            index_map,
        )
        for df in (training, wanted)
    )
    # Materialize the features because each fit reads its input three times.
    penalty_rows = materialize(_reindex_features(penalty_rows, index_map), "features")
    training = materialize(training.select("label", "features"), "features")

    ridge = LinearRegression(
        weightCol="trust",
        fitIntercept=False,
        solver="l-bfgs",
        maxIter=_MAX_ITER_PER_FIT,
    )
    centred = training.withColumn("label", F.col("label") - mean)
    fitted = centred.withColumn("prediction", F.col("label"))
    scaled_residual = (F.col("label") - F.col("prediction")) / (2 * usual_error)
    for _ in range(1 + _NUM_REFITS):
        weighted = fitted.withColumn("trust", 1 / (1 + scaled_residual**2))
        model = ridge.fit(penalty_rows.union(weighted.select(*penalty_rows.columns)))
        fitted = model.transform(centred)
    predictions = model.transform(wanted).withColumn(
        "predicted", mean + F.col("prediction")
    )
    return predictions.drop("features", "prediction")


def _build_regularization_rows(
    training: DataFrame, tokens_col: str, weight: float
) -> DataFrame:
    distinct_tokens = training.select(F.explode(tokens_col).alias("token")).distinct()
    return distinct_tokens.withColumns({"label": F.lit(0.0), "trust": F.lit(weight)})


def _with_hashed_features(
    df: DataFrame, tokens: Column, num_features: int
) -> DataFrame:
    def hash_token(token: Column) -> Column:
        return F.array(
            *(F.xxhash64(token, F.lit(seed)) for seed in range(_FEATURES_PER_TOKEN))
        )

    hashing_tf = HashingTF(
        inputCol="_keys", outputCol="features", numFeatures=num_features
    )
    with_hashes = df.withColumn("_keys", F.flatten(F.transform(tokens, hash_token)))
    return hashing_tf.transform(with_hashes).drop("_keys")


def _reindex_features(df: DataFrame, index_map: np.ndarray) -> DataFrame:
    """Remap the `features` indices with `index_map`, dropping those that no training token uses.

    Unused features would get zero coefficients. MLlib stores a model with many zeros as a sparse
    vector, and then scans all of its coefficients for every row that it predicts.
    """

    # Nested so that it is serialized with the tasks and executors do not need this package.
    def remap_indices(indices: pa.Array) -> pa.Array:
        offsets = indices.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], index_map[indices.flatten().to_numpy()]
        )

    hashed = F.unwrap_udt("features")
    new_indices = F.arrow_udf(remap_indices, "array<int>")(hashed["indices"])
    entries = F.filter(
        F.arrays_zip("_place", "_count"), lambda entry: entry["_place"] >= 0
    )
    features = sparse_vector(
        int(index_map.max(initial=0)) + 1, entries["_place"], entries["_count"]
    )
    reindexed = df.withColumns({"_place": new_indices, "_count": hashed["values"]})
    return reindexed.withColumn("features", features).drop("_place", "_count")
