"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira 2001).

Word features are affixes (prefixes and suffixes), character n-grams and lexicon membership.
Affixes and n-grams use feature hashing with a fixed number of slots.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelkeep.llm.kernels.arrays import (
    KarpRabin,
    lengths_to_offsets,
    lengths_to_span_ids,
)
from reelkeep.llm.kernels.chain import ChainBeliefs
from reelkeep.llm.kernels.words import Words, utf8_bytes

_AFFIX_LENGTHS = (1, 2, 3, 4)
_NGRAM_LENGTHS = (1, 2, 3)
_MIN_LEXICON_COUNT = 3
_RUNS_PER_SEQUENCE = 8
_RUNS_PER_STEP = 256
_MIN_STEPS = 40
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5
_PENALTY = 0.01


@dataclass(frozen=True)
class _Features:
    """Features for each distinct word. Slot 0 means no feature and always has zero weight."""

    affix_slots: np.ndarray
    ngram_slots: np.ndarray
    offsets: np.ndarray
    in_lexicon: np.ndarray


@dataclass(frozen=True)
class WordTagger:
    """A CRF word tagger, holding its lexicons and weight matrices with one row per label."""

    lexicon: pa.Array
    lexicon_labels: np.ndarray
    slot_weights: np.ndarray
    lexicon_weights: np.ndarray
    transition_weights: np.ndarray

    @classmethod
    def fit(
        cls, runs: pa.Array, labels: np.ndarray, num_slots: int, epochs: int
    ) -> "WordTagger":
        """Maximise the L2-regularised conditional likelihood with AdaGrad.

        Each run is a span of consecutive words with a single label. Runs are concatenated in
        random order into mixed-label sequences, so the transition weights learn that labels
        usually persist and how much evidence a label change requires.
        """
        num_labels = labels.max() + 1
        shapes = [
            (num_labels, num_slots),
            (num_labels, num_labels),
            (num_labels, num_labels),
        ]
        weights = [np.zeros(shape, np.float32) for shape in shapes]
        accumulators = [np.ones(shape, np.float32) for shape in shapes]
        learning_rates = _LEARNING_RATE, _LEARNING_RATE, _TRANSITION_LEARNING_RATE
        model = cls(*_build_lexicons(runs, labels), *weights)
        rng = np.random.default_rng(0)
        for _ in range(max(_MIN_STEPS, epochs * len(runs) // _RUNS_PER_STEP)):
            batch_indices = rng.integers(len(runs), size=_RUNS_PER_STEP)
            gradients = model.gradients(
                Words.of_letters(runs.take(batch_indices)), labels[batch_indices]
            )
            for weight, accumulator, gradient, rate in zip(
                weights, accumulators, gradients, learning_rates
            ):
                gradient = gradient.astype(np.float32) - _PENALTY * weight
                accumulator += np.square(gradient)
                weight += rate * gradient / np.sqrt(accumulator)
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability of each label (row) for each word (column), given its full text."""
        vocab, codes = words.encode()
        return self._infer(self._features(vocab), codes, words.owners).marginals()

    def gradients(self, runs: Words, run_labels: np.ndarray) -> list[np.ndarray]:
        """Compute the log-likelihood gradients for the slot, lexicon and transition weights."""
        num_labels, num_slots = self.slot_weights.shape
        vocab, codes = runs.encode()
        features = self._features(vocab)
        beliefs = self._infer(features, codes, runs.owners // _RUNS_PER_SEQUENCE)
        labels = run_labels[runs.owners]

        residuals = np.eye(num_labels)[:, labels] - beliefs.marginals()
        word_grad = np.stack([np.bincount(codes, row, len(vocab)) for row in residuals])
        slot_ids = np.concatenate(
            [features.affix_slots.ravel(), features.ngram_slots.ravel()]
        )
        word_ids = np.concatenate(
            [
                np.tile(np.arange(len(vocab)), len(features.affix_slots)),
                np.tile(
                    lengths_to_span_ids(np.diff(features.offsets)),
                    len(features.ngram_slots),
                ),
            ]
        )
        slot_grad = np.stack(
            [np.bincount(slot_ids, row[word_ids], num_slots) for row in word_grad]
        )
        slot_grad[:, 0] = 0

        positions = np.flatnonzero(~beliefs.is_first)
        observed = np.bincount(
            labels[positions - 1] * num_labels + labels[positions],
            minlength=num_labels * num_labels,
        )
        transition_grad = (
            observed.reshape(num_labels, num_labels) - beliefs.expected_transitions()
        )
        return [slot_grad, word_grad @ features.in_lexicon.T, transition_grad]

    def _infer(
        self, features: _Features, codes: np.ndarray, sequence_ids: np.ndarray
    ) -> ChainBeliefs:
        scores = self.lexicon_weights @ features.in_lexicon
        for label, weights in enumerate(self.slot_weights):
            char_scores = weights.take(features.ngram_slots).sum(axis=0)
            scores[label] += np.add.reduceat(char_scores, features.offsets[:-1])
            scores[label] += weights.take(features.affix_slots).sum(axis=0)
        is_first = np.diff(sequence_ids, prepend=-1) != 0
        return ChainBeliefs.infer(
            scores.take(codes, axis=1), self.transition_weights, is_first
        )

    def _features(self, vocab: pa.Array) -> _Features:
        text = utf8_bytes(vocab)[0].tobytes().decode()
        code_points = np.frombuffer(
            (text + " " * max(_NGRAM_LENGTHS)).encode("utf-32-le"), "<u4"
        )
        hasher = KarpRabin(code_points)
        lengths = pc.utf8_length(vocab).to_numpy()
        offsets = lengths_to_offsets(lengths)
        starts, ends = offsets[:-1], offsets[1:]

        affixes = []
        for length in _AFFIX_LENGTHS:
            affix_lengths = np.minimum(lengths, length)
            affixes.append(
                self._slots(hasher.spans(starts, starts + affix_lengths), kind=1)
            )
            affixes.append(
                self._slots(hasher.spans(ends - affix_lengths, ends), kind=2)
            )
        remaining_chars = np.repeat(ends, lengths) - np.arange(len(text))
        ngrams = [
            self._slots(hasher.windows(length)[: len(text)], kind=0)
            * (remaining_chars >= length)
            for length in _NGRAM_LENGTHS
        ]
        lexicon_indices = (
            pc.index_in(vocab, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        in_lexicon = self.lexicon_labels.take(lexicon_indices, axis=1).astype(
            np.float32
        )
        return _Features(np.stack(affixes), np.stack(ngrams), offsets, in_lexicon)

    def _slots(self, hashes: np.ndarray, kind: int) -> np.ndarray:
        return (hashes.view(np.int64) + kind) & (self.slot_weights.shape[1] - 1)


def _build_lexicons(runs: pa.Array, labels: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the words that are frequent for any label, and a label-by-word membership matrix.

    The matrix has an extra final column for out-of-vocabulary words.
    """
    words = Words.of_letters(runs)
    vocab, codes = words.encode()
    num_labels = labels.max() + 1
    pairs, counts = np.unique(
        codes * num_labels + labels[words.owners], return_counts=True
    )
    frequent_codes, frequent_labels = np.divmod(
        pairs[counts >= _MIN_LEXICON_COUNT], num_labels
    )
    lexicon_codes, lexicon_indices = np.unique(frequent_codes, return_inverse=True)
    membership = np.zeros((num_labels, len(lexicon_codes) + 1), bool)
    membership[frequent_labels, lexicon_indices] = True
    return vocab.take(lexicon_codes), membership
