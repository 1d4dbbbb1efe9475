"""Document-level text statistics, transformed to be roughly normally distributed for prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkeep.llm.kernels.arrays import KarpRabin, mix_hashes
from reelkeep.llm.kernels.words import Words

# Word category -> (regex, expected fraction of matching words in typical prose).
_WORD_CATEGORIES = {
    "without_letters": (r"^[^\p{L}]*$", 0.01),
    "with_digits": (r"\p{N}", 0.005),
    "with_symbols": (r"[\p{S}#%&*@\\_{}]", 0.005),
    "exclaimed": (r"[!?]$", 0.005),
    "in_capitals": (r"^[^\p{Ll}]*\p{Lu}{2}[^\p{Ll}]*$", 0.005),
    "capitalised": (r"^\p{Lu}", 0.1),
    "ending_a_clause": (r"[.,;:]$", 0.12),
    "short": (r"^.{1,3}$", 0.35),
    "long": (r"^.{15}", 0.005),
}
# Word n-gram length -> expected fraction of repeated n-grams in typical prose.
_REPEATED_NGRAM_SHARES = {1: 0.3, 2: 0.02, 5: 0.005}
_ADJACENT_REPEAT_SHARE = 0.005
_LINE_END_SHARE = 0.02
# Smoothing pseudocount: each text is treated as having this many extra words of typical prose.
# Without it, sampling noise would give very short texts extreme ratios.
_PRIOR_WORDS = 20

STATISTICS = [
    "log_words",
    *_WORD_CATEGORIES,
    *(f"repeated_runs_of_{length}" for length in _REPEATED_NGRAM_SHARES),
    "same_as_previous",
    "line_ends",
]


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of `STATISTICS` per text, arcsine-transforming ratios to stabilise variance."""
    words = Words.between_spaces(texts)
    vocab, codes = words.encode()

    def compute_ratio_feature(count: np.ndarray, prior: float) -> np.ndarray:
        smoothed = (count + _PRIOR_WORDS * prior) / (words.counts + _PRIOR_WORDS)
        return np.arcsin(np.sqrt(np.minimum(smoothed, 1)))

    columns = [np.log1p(words.counts)]
    for pattern, prior in _WORD_CATEGORIES.values():
        in_category = pc.match_substring_regex(vocab, pattern).to_numpy(
            zero_copy_only=False
        )
        columns.append(
            compute_ratio_feature(words.sum_per_text(in_category[codes]), prior)
        )
    hasher = KarpRabin(mix_hashes(codes.astype(np.uint64)))
    for length, prior in _REPEATED_NGRAM_SHARES.items():
        columns.append(
            compute_ratio_feature(
                _count_repeated_ngrams(words, hasher.windows(length), length), prior
            )
        )
    is_adjacent_repeat = (np.diff(codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    columns.append(
        compute_ratio_feature(
            words.sum_per_text(is_adjacent_repeat), _ADJACENT_REPEAT_SHARE
        )
    )
    columns.append(
        compute_ratio_feature(
            pc.count_substring(texts, "\n").fill_null(0).to_numpy(), _LINE_END_SHARE
        )
    )
    return np.column_stack(columns)


def _count_repeated_ngrams(
    words: Words, ngram_hashes: np.ndarray, length: int
) -> np.ndarray:
    """Count the n-grams already seen earlier in each text, using one sort on (text, hash) keys."""
    text_ids = words.owners[: len(ngram_hashes)]
    in_same_text = text_ids == words.owners[length - 1 :]
    text_id_bits = np.uint64(len(words.counts).bit_length())
    hash_bits = np.uint64(64) - text_id_bits
    keys = (text_ids.astype(np.uint64) << hash_bits) | (ngram_hashes >> text_id_bits)
    keys = np.sort(keys[in_same_text])
    duplicate_keys = keys[1:][keys[1:] == keys[:-1]]
    return np.bincount(
        (duplicate_keys >> hash_bits).astype(np.int64), minlength=len(words.counts)
    )
