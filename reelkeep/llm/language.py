"""Word-level and document-level language identification for code-switched text.

A conditional random field is fitted on a bounded sample of labelled text and broadcast. Tasks
then run forward-backward over all words of their texts, so labelling a corpus needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelkeep.llm.kernels.word_tagger import WordTagger
from reelkeep.llm.kernels.words import Words
from reelkeep.llm.tasks import SLICE_BYTES, apply_text_udf

UNDETERMINED = "und"

_MAX_WEIGHTS = 2**25
_RUN_WORDS = 12
_RUN_CHARACTERS = 300
_MIN_RUNS_PER_DOCUMENT = 4


@dataclass(frozen=True)
class LanguageIdentifier:
    """The learned languages and a broadcast word tagger (None if there was no training data)."""

    languages: list[str]
    tagger: Broadcast | None

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the text's dominant language (`lang`) and its word share (`score`).

        The score is the mean of the words' marginal probabilities, with ties broken by language
        sort order. Returns `und` and 0 if the text is null or has no letters, or if no language
        was learned.
        """
        if not self.tagger:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        return_type = "struct<lang: string, score: double>"
        return apply_text_udf(self._identify, text, return_type, self._slice_bytes)

    def label_words(self, text: Column | str) -> Column:
        """Return an array of each lowercased `word`, its most likely `lang` and the `probability`.

        The array is empty if the text is null or has no words, or if no language was learned.
        """
        return_type = "array<struct<word: string, lang: string, probability: float>>"
        if not self.tagger:
            return F.array().cast(return_type)
        return apply_text_udf(self._label_words, text, return_type, self._slice_bytes)

    @property
    def _slice_bytes(self) -> int:
        """The slice size in bytes, scaled down since memory per word grows with the language count."""
        return min(SLICE_BYTES, 8 * SLICE_BYTES // len(self.languages))

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        totals = np.stack(
            [words.sum_per_text(row) for row in self.tagger.value.marginals(words)]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        languages = pa.array(self.languages).take(totals.argmax(axis=0))
        scores = np.minimum(totals.max(axis=0) / np.maximum(words.counts, 1), 1)
        fields = pc.if_else(has_letter, languages, UNDETERMINED), pc.if_else(
            has_letter, scores, 0
        )
        return pa.StructArray.from_arrays(fields, ["lang", "score"])

    def _label_words(self, texts: pa.Array) -> pa.Array:
        words = Words.of_letters(texts)
        marginals = self.tagger.value.marginals(words)
        languages = pa.array(self.languages).take(marginals.argmax(axis=0))
        fields = [pc.take(*words.encode()), languages, marginals.max(axis=0)]
        labelled = pa.StructArray.from_arrays(fields, ["word", "lang", "probability"])
        return pa.ListArray.from_arrays(words.offsets, labelled)


def fit_language_identifier(
    examples: DataFrame,
    *,
    sample_runs: int = 20_000,
    feature_bits: int = 16,
    epochs: int = 2,
) -> LanguageIdentifier:
    """Fit an identifier for every language in `examples` (`text`, `lang`) on a bounded sample.

    The sample has about `sample_runs` runs of twelve consecutive words, capped at twice that
    number and split evenly across languages. Sampling is hash-based, so row order and duplicates
    do not affect it. Rows with no language or no letters are ignored, as are other columns.

    The model has 2^`feature_bits` weights per language. If the total would exceed 2^25, this
    raises `ValueError` rather than dropping a language.
    """
    examples = examples.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    max_languages = _MAX_WEIGHTS >> feature_bits
    stats_df = examples.groupBy("lang").agg(
        F.approx_count_distinct("text"), F.min(_sampling_key())
    )
    language_stats = stats_df.take(max_languages + 1)
    if len(language_stats) > max_languages:
        raise ValueError(f"more than {max_languages} languages need fewer feature_bits")
    if not language_stats:
        return LanguageIdentifier([], None)

    sample = _sample_runs(examples, language_stats, sample_runs).toArrow()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tagger = WordTagger.fit(
        sample["run"].combine_chunks(), labels, 2**feature_bits, epochs
    )
    return LanguageIdentifier(
        list(languages), examples.sparkSession.sparkContext.broadcast(tagger)
    )


def _sampling_key() -> Column:
    return F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52


def _sample_runs(
    examples: DataFrame, language_stats: list[tuple[str, int, float]], sample_size: int
) -> DataFrame:
    """Return (`lang`, `run`) rows taken from evenly spaced positions in randomly sampled texts.

    `language_stats` holds each language's text count and minimum sampling key. The text with the
    minimum key is always sampled.
    """
    languages, text_counts, min_keys = map(list, zip(*language_stats))
    quotas = [sample_size / len(languages) / count for count in text_counts]
    quota, min_key = (
        F.map_from_arrays(F.lit(languages), F.lit(values))[F.col("lang")]
        for values in (quotas, min_keys)
    )
    is_sampled = _sampling_key() <= F.greatest(quota / _MIN_RUNS_PER_DOCUMENT, min_key)
    sampled_df = examples.filter(is_sampled).select(
        "lang", F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), 0).alias("words")
    )
    available_runs = F.ceil(F.size("words") / _RUN_WORDS)
    num_runs = F.least(
        available_runs, F.greatest(F.ceil(quota), F.lit(_MIN_RUNS_PER_DOCUMENT))
    )

    def extract_run(index: Column) -> Column:
        start = F.floor((index + 0.5) * available_runs / num_runs) * _RUN_WORDS + 1
        words = F.slice("words", start.cast("int"), _RUN_WORDS)
        return F.substring(F.array_join(words, " "), 1, _RUN_CHARACTERS)

    runs = F.explode(
        F.transform(F.sequence(F.lit(0), num_runs - 1), extract_run)
    ).alias("run")
    runs_df = sampled_df.select("lang", runs).distinct()
    return runs_df.orderBy(F.xxhash64("run"), "lang").limit(2 * sample_size)
