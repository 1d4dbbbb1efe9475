"""Encode batches of texts as token ids using an existing tokenizer."""

import re
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelkeep.llm.kernels.arrays import lengths_to_offsets
from reelkeep.llm.kernels.words import Words

_WORDS_PER_CALL = 500
# Split off a period or comma that follows a letter, which leaves far fewer distinct words.
_PUNCTUATION_PATTERN = "([a-z])([.,])"


class TextEncoder:
    """Encoder that passes each full text to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Nulls are treated as empty."""
        encode = self._tokenizer.encode
        ids = [
            encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain(*ids), np.uint32), np.fromiter(map(len, ids), np.int64)


class WordEncoder(TextEncoder):
    """Encoder with a per-word cache, for tokenizers that split on whitespace, periods and commas.

    When the cached words and ids exceed `memory_bytes`, the least recently used half is evicted.
    """

    def __init__(self, tokenizer: Tokenizer, memory_bytes: int = 48 * 2**20) -> None:
        super().__init__(tokenizer)
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab(with_added_tokens=False) if suffix else {}
        self._ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._idle_batches = np.empty(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text token counts. Nulls are treated as empty."""
        words = Words.between_spaces(
            pc.replace_substring_regex(texts, _PUNCTUATION_PATTERN, r"\1 \2")
        )
        distinct_words, codes = words.encode()
        ids = self._recall(distinct_words).take(codes)
        return ids.flatten().to_numpy(), words.sum_per_text(
            ids.value_lengths().to_numpy()
        )

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memory_bytes:
            most_recent = np.argsort(self._idle_batches, kind="stable")[
                : len(self._words) // 2
            ]
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._idle_batches = self._idle_batches[most_recent]
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[
            pc.sort_indices(pc.utf8_is_alpha(distinct_words.take(misses))).to_numpy()
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = distinct_words.take(misses)
        chunks = (
            new_words.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._idle_batches = np.pad(
            np.where(batch_indices < 0, self._idle_batches + 1, 0), (0, len(new_words))
        )
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, joining alphabetic ones for speed if each yields one end-of-word token."""
        if self._ends_word.any() and pc.all(pc.utf8_is_alpha(words)).as_py():
            text = " ".join(words.to_pylist())
            (encoded,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoded.ids, np.uint32)
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return pa.ListArray.from_arrays(np.append(0, word_ends + 1), ids)
        encode = self._tokenizer.encode
        encoded = encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoded.ids, np.uint32)
        )


def create_encoder(tokenizer_json: str) -> TextEncoder:
    """Create the fastest encoder compatible with the given JSON tokenizer definition."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = tokenizer.pre_tokenizer
    probe = (
        pre_tokenizer.pre_tokenize_str("a b\tc\nd\ve\ff\rg.h,i")
        if pre_tokenizer
        else []
    )
    splits_words = [word for word, _ in probe] == list("abcdefg.h,i")
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    can_cache_words = splits_words and not any(
        re.search(r"[\s.,]", content) for content in added_tokens
    )
    return WordEncoder(tokenizer) if can_cache_words else TextEncoder(tokenizer)
