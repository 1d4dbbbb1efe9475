"""Predict missing title attributes from known attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.picks import descending_key, min_row_by
from reelkeep.functions.titles import genre_list
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.regression import regress_on_tokens
from reelkeep.plans.models.examples import (
    genre_tokens,
    is_training,
    name_tokens,
    release_tokens,
    round_prediction,
    row_kind,
    runtime_tokens,
)
from reelkeep.plans.votes import current_updates, clamp_rating
from reelkeep.schemas import LONG
from reelkeep.workspace import materialize

# Fallback prediction when there are no runtimes to train on.
_BASELINE_RUNTIME_MINUTES = 90.0

# Sum scores as fixed-point integers so that summation order cannot affect tie-breaking.
_FIXED_POINT_SCALE = 10**9


def impute_runtimes(basics: DataFrame) -> DataFrame:
    """Return `predicted` minutes for titles without a positive runtime and for holdout titles.

    Fits log runtime, because type and genre effects are multiplicative and there are large outliers.
    """
    valid_runtime = F.when(F.col("runtimeMinutes") > 0, F.col("runtimeMinutes"))
    titles = basics.distinct().withColumn("actual", valid_runtime)
    attribute_tokens = F.concat(release_tokens(), genre_tokens())
    predicted_minutes = F.coalesce(F.exp("predicted"), F.lit(_BASELINE_RUNTIME_MINUTES))
    predictions = _regress(
        titles,
        F.log("actual"),
        attribute_tokens,
        name_tokens(),
        usual_error=0.25,
        fact_penalty=0.5,
    )
    return predictions.withColumn(
        "predicted", round_prediction(F.greatest(predicted_minutes, F.lit(1.0)))
    )


def forecast_ratings(basics: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `predicted` published rating for unrated titles and for holdout titles."""
    ratings = current_updates(updates).select(
        "tconst", F.col("averageRating").alias("actual")
    )
    titles = basics.distinct().join(ratings, "tconst", "left")
    attribute_tokens = F.concat(release_tokens(), genre_tokens(), runtime_tokens())
    empty_tokens = F.array().cast("array<string>")
    predictions = _regress(
        titles, F.col("actual"), attribute_tokens, empty_tokens, usual_error=1.0
    )
    return predictions.withColumn(
        "predicted", round_prediction(clamp_rating(F.col("predicted")))
    )


def suggest_genres(basics: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Return one `predicted_genre` for each title that has no genres or is held out.

    Each name or attribute token scores a genre by the squared share of its training titles that
    have the genre. `smoothing` is added to the denominator to down-weight rare tokens. The genre
    with the highest total is chosen. The model is a table, so it scales to any vocabulary size.
    """
    genres = F.when(F.size(genre_list()) > 0, genre_list())
    # Every title has the empty token, which acts as a prior based on each genre's overall share.
    tokens = F.concat(
        F.array(F.lit("")), release_tokens(), runtime_tokens(), name_tokens()
    )
    titles = basics.distinct().select(
        "tconst", row_kind("tconst", genres), "genres", tokens.alias("tokens")
    )
    title_tokens = materialize(titles, "examples").withColumn(
        "token", F.explode("tokens")
    )

    training = title_tokens.filter(is_training())
    cooccurrences = (
        training.withColumn("genre", F.explode(genre_list()))
        .groupBy("token", "genre")
        .count()
    )
    token_counts = training.groupBy("token").agg(F.count("*").alias("bearers"))
    share = F.col("count") / (F.col("bearers") + smoothing)
    genre_score = F.struct(
        "genre", (share * share * _FIXED_POINT_SCALE).cast(LONG).alias("evidence")
    )
    model = (
        cooccurrences.join(token_counts, "token")
        .groupBy("token")
        .agg(F.array_agg(genre_score).alias("hints"))
    )
    best_genre = min_row_by(["genre"], [descending_key("evidence"), "genre"])["genre"]
    return (
        join_skewed(title_tokens.filter(~is_training()), model, "token")
        .repartition("tconst")
        .select("tconst", "row_kind", "genres", F.inline("hints"))
        .groupBy("tconst", "row_kind", "genres", "genre")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("tconst", "row_kind", "genres")
        .agg(best_genre.alias("predicted_genre"))
    )


def _regress(
    titles: DataFrame,
    label: Column,
    attribute_tokens: Column,
    text_tokens: Column,
    **hyperparams: float
) -> DataFrame:
    model_columns = (
        label.alias("label"),
        attribute_tokens.alias("facts"),
        text_tokens.alias("hints"),
    )
    examples = titles.select(
        "tconst", row_kind("tconst", label), "actual", *model_columns
    )
    examples = materialize(examples, "examples")
    predictions = regress_on_tokens(
        examples.filter(is_training()), examples.filter(~is_training()), **hyperparams
    )
    return predictions.select("tconst", "row_kind", "actual", "predicted")
