"""Vectorised word tokenisation for batches of texts, without a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkeep.llm.kernels.arrays import (
    KarpRabin,
    lengths_to_offsets,
    lengths_to_span_ids,
    span_sums,
)

_SPACE = ord(" ")
_WHITE_SPACE = b" \t\n\v\f\r"
_ASCII = [bytes([code]) for code in range(128)]
_NOT_LETTERS = b"".join(character for character in _ASCII if not character.isalpha())
_NOT_ALPHANUMERIC = b"".join(
    character for character in _ASCII if not character.isalnum()
)
# Scripts written without spaces. Each character is treated as a separate word.
_UNSPACED_SCRIPTS = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offset of each text, treating nulls as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, each followed by one space in `data`.

    Word `i` starts at byte `starts[i]`, and text `t` starts at word `offsets[t]`. Both arrays
    include a trailing end offset. A null text has no words.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalising the words."""
        return cls._between(texts, _WHITE_SPACE)

    @classmethod
    def of_letters(cls, texts: pa.Array, *, digits: bool = False) -> "Words":
        """Extract lowercased words made of letters, combining marks and, optionally, digits."""
        word_chars = r"\p{L}\p{M}" + (r"\p{N}" if digits else "")
        texts = pc.replace_substring_regex(
            pc.utf8_lower(texts), rf"[^{word_chars}\x00-\x7f]", " "
        )
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \1 ")
        return cls._between(texts, _NOT_ALPHANUMERIC if digits else _NOT_LETTERS)

    @classmethod
    def _between(cls, texts: pa.Array, separators: bytes) -> "Words":
        data, text_offsets = utf8_bytes(texts)
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        data = (
            np.insert(data, text_offsets[1:], _SPACE)
            .tobytes()
            .translate(translation_table)
        )
        data = np.frombuffer(data, np.uint8)
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        boundaries = np.flatnonzero(in_word != prev_in_word)
        starts, ends = boundaries[::2], boundaries[1::2]
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(
            data[in_word | prev_in_word], lengths_to_offsets(ends - starts + 1), offsets
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return lengths_to_span_ids(self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values (scalars or rows) within each text."""
        return span_sums(values, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return KarpRabin(self.data).spans(self.starts[:-1], self.starts[1:])

    def encode(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index in it."""
        buffers = pa.py_buffer(self.starts), pa.py_buffer(self.data)
        encoded = pa.LargeStringArray.from_buffers(
            len(self), *buffers
        ).dictionary_encode()
        vocab = pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string())
        return vocab, encoded.indices.to_numpy()
