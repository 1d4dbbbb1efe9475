"""Language identification for alternate names using character n-grams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.functions.parsing import with_optimizer_barrier
from reelkeep.functions.text import character_ngrams, normalize_name, has_text
from reelkeep.operators.joins import join_skewed
from reelkeep.operators.ordered import OrderedGroups
from reelkeep.plans.models.examples import is_training, row_kind
from reelkeep.schemas import LONG
from reelkeep.workspace import materialize, estimate_num_partitions

# Additive smoothing: the pseudocount per n-gram and language, and the assumed vocabulary size.
_SMOOTHING = 0.05
_NGRAM_VOCAB_SIZE = 2**16

# Sum scores as fixed-point integers so that summation order cannot affect tie-breaking.
_FIXED_POINT_SCALE = 10**9

# Languages are scored in fixed-size bands, pivoted to one column per language instead of one row.
_LANGUAGES_PER_BAND = 16
_GAIN_COLUMNS = [f"gain{slot}" for slot in range(_LANGUAGES_PER_BAND)]
_MOST_BROADCAST_ROWS = 2**16


def fill_languages(akas: DataFrame) -> DataFrame:
    """Return a `predicted_language` for each distinct name that is unlabeled or held out.

    Uses naive Bayes with the name's character n-grams (lengths 1 to 3) as the only features. The
    model is stored as a table, so it scales to any number of n-grams and languages. Each n-gram
    joins only to the language bands in which it was observed.
    """
    names = (
        akas.filter(F.col("titleId").isNotNull() & has_text(F.col("title")))
        .select("titleId", "title", "language")
        .distinct()
        .repartition(estimate_num_partitions(akas), "titleId", "title", "language")
        .select("*", row_kind("titleId", F.col("language")))
    )
    names = materialize(names, "names")
    training = names.filter(is_training())
    to_predict = names.filter(~is_training())
    ngram_counts = training.select("language", F.explode(_name_ngrams()).alias("piece"))
    ngram_counts = materialize(
        ngram_counts.groupBy("piece", "language").count(), "piece-counts"
    )
    titles = (
        to_predict.select("title")
        .distinct()
        .repartition(estimate_num_partitions(names), "title")
    )
    return join_skewed(
        to_predict, _predict_languages(titles, ngram_counts), "title", "left"
    )


def _predict_languages(titles: DataFrame, ngram_counts: DataFrame) -> DataFrame:
    """Return the highest-scoring language for each title.

    A language's baseline score treats every n-gram as unseen; each observed n-gram adds a gain.
    """
    languages = _build_language_index(ngram_counts)
    gain = _to_fixed_point(F.log1p(F.col("count") / _SMOOTHING))
    slot_gains = (
        F.sum(_value_at_slot(slot, gain)).alias(name)
        for slot, name in enumerate(_GAIN_COLUMNS)
    )
    grouped = join_skewed(ngram_counts, languages, "language").groupBy("piece", "band")
    gains = materialize(
        grouped.agg(F.sum("count").alias("count"), *slot_gains), "gains"
    )
    baseline = F.struct("language", "prior", "unseen")
    baselines = (
        F.max(_value_at_slot(slot, baseline)).alias(f"start{slot}")
        for slot in range(_LANGUAGES_PER_BAND)
    )
    bands = materialize(languages.groupBy("band").agg(*baselines), "bands")

    def build_sort_key(slot: int) -> Column:
        score = F.expr(f"start{slot}.prior + size * start{slot}.unseen + gain{slot}")
        sort_key = F.struct((-score).alias("doubt"), F.col(f"start{slot}.language"))
        return F.when(score.isNotNull(), sort_key)

    best_language = F.min(F.least(*map(build_sort_key, range(_LANGUAGES_PER_BAND))))[
        "language"
    ]
    title_gains = join_skewed(
        _sum_ngram_gains(titles, gains, bands.count()), bands, "band"
    )
    return title_gains.groupBy("title").agg(best_language.alias("predicted_language"))


def _build_language_index(ngram_counts: DataFrame) -> DataFrame:
    """Return each language's `band`, slot (`seat`), log `prior` and `unseen` log-likelihood."""
    # Every padded name contains the n-gram " ", so a language's max count is its number of names.
    unseen_prob = _SMOOTHING / (F.sum("count") + _SMOOTHING * _NGRAM_VOCAB_SIZE)
    baselines = ngram_counts.groupBy("language").agg(
        _to_fixed_point(F.log(F.max("count"))).alias("prior"),
        _to_fixed_point(F.log(unseen_prob)).alias("unseen"),
    )
    indexed = (
        OrderedGroups.of(baselines, [], ["language"])
        .with_running_sums(number=F.lit(1))
        .rows
    )
    position_exprs = (
        f"(number - 1) DIV {_LANGUAGES_PER_BAND} AS band",
        f"(number - 1) % {_LANGUAGES_PER_BAND} AS seat",
    )
    return materialize(
        indexed.selectExpr(*baselines.columns, *position_exprs), "languages"
    )


def _sum_ngram_gains(titles: DataFrame, gains: DataFrame, num_bands: int) -> DataFrame:
    """Sum n-gram gains per title and `band`, including the title's n-gram count as `size`.

    A bounded set of the most frequent n-grams is broadcast, so most gains are aggregated map-side.
    Only the remaining n-grams need a shuffle join.
    """
    frequencies = gains.groupBy("piece").agg(F.sum("count").alias("count"))
    top_ngrams = frequencies.orderBy(F.desc("count"), "piece").limit(
        _MOST_BROADCAST_ROWS // max(num_bands, 1)
    )
    common_gains = materialize(
        gains.join(top_ngrams, "piece", "left_semi"), "common-gains"
    )

    ngrams = titles.select(
        "title", with_optimizer_barrier(_name_ngrams().alias("pieces"))
    )
    ngrams = ngrams.select(
        "title", with_optimizer_barrier(F.size("pieces").alias("size"), F.col("pieces"))
    )
    ngrams = ngrams.select("title", "size", F.explode("pieces").alias("piece"))
    rare_ngrams = ngrams.join(
        F.broadcast(common_gains.select("piece")), "piece", "left_anti"
    )
    matched = ngrams.join(F.broadcast(common_gains), "piece").unionByName(
        join_skewed(rare_ngrams, gains, "piece")
    )
    return matched.groupBy("title", "size", "band").agg(
        *(F.sum(name).alias(name) for name in _GAIN_COLUMNS)
    )


def _value_at_slot(slot: int, value: Column) -> Column:
    return F.when(F.col("seat") == slot, value)


def _name_ngrams() -> Column:
    padded = F.concat(F.lit(" "), normalize_name(F.col("title")), F.lit(" "))
    return F.array_distinct(
        F.concat(*(character_ngrams(padded, length) for length in (1, 2, 3)))
    )


def _to_fixed_point(score: Column) -> Column:
    return (score * _FIXED_POINT_SCALE).cast(LONG)
