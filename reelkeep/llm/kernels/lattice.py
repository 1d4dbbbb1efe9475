"""Batched lattices of all segmentations of words into subword pieces (Kudo 2018)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from reelkeep.llm.kernels.arrays import lengths_to_span_ids

_NONE = -1


class PieceTrie:
    """A trie of byte strings with edge lookups vectorised across positions."""

    def __init__(self, pieces: list[bytes]) -> None:
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = _NONE
            for byte in piece:
                node = edges.setdefault(256 * node + byte, len(edges))
            terminal_nodes.append(node)
        self._edges = pd.Index(np.fromiter(edges, np.int64))
        self._piece_at = np.full(len(edges), _NONE, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, data: np.ndarray, offsets: np.ndarray) -> "Lattice":
        """Build a lattice of all piece matches in the words delimited by `offsets`."""
        word_lengths = np.diff(offsets)
        byte_word_ids = lengths_to_span_ids(word_lengths)
        starts = np.arange(len(data))
        word_ends = offsets[1:][byte_word_ids]
        nodes = np.full(len(data), _NONE)
        length = 0
        arcs = []
        while not arcs or len(starts):
            nodes = self._edges.get_indexer(256 * nodes + data[starts + length])
            length += 1
            pieces = np.where(nodes == _NONE, _NONE, self._piece_at[nodes])
            match_starts = starts[pieces != _NONE]
            arcs.append(
                (
                    match_starts,
                    np.full(len(match_starts), length, np.int32),
                    pieces[pieces != _NONE],
                )
            )
            is_active = (nodes != _NONE) & (starts + length < word_ends)
            starts = starts[is_active]
            word_ends = word_ends[is_active]
            nodes = nodes[is_active]

        starts, piece_lengths, pieces = map(np.concatenate, zip(*arcs))
        word_ids = byte_word_ids[starts]
        depths = (starts - offsets[word_ids]).astype(
            np.min_scalar_type(word_lengths.max(initial=0))
        )
        order = np.argsort(depths, kind="stable")
        sources = (starts + word_ids)[order]
        step_ends = np.cumsum(np.bincount(depths)).tolist()
        return Lattice(
            sources=sources,
            targets=sources + piece_lengths[order],
            pieces=pieces[order],
            words=word_ids[order],
            steps=[*map(slice, [0, *step_ends], step_ends)],
            first_nodes=offsets[:-1] + np.arange(len(word_lengths)),
            last_nodes=offsets[1:] + np.arange(len(word_lengths)),
        )


@dataclass(frozen=True)
class Lattice:
    """A graph with one node per byte boundary in each word and one arc per matching piece.

    Arcs are grouped into `steps` by their start offset within the word. Arcs in the same step have
    distinct target nodes, and all arcs into their source nodes belong to earlier steps.
    """

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    words: np.ndarray
    steps: list[slice]
    first_nodes: np.ndarray
    last_nodes: np.ndarray

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all its segmentations."""
        return self._forward(log_probabilities[self.pieces])[self.last_nodes]

    def expected_uses(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by word frequency."""
        weights = log_probabilities[self.pieces]
        forward = self._forward(weights)
        backward = self._backward(weights)
        arc_scores = forward[self.sources] + weights + backward[self.targets]
        expected_counts = (
            np.exp(arc_scores - forward[self.last_nodes][self.words])
            * word_counts[self.words]
        )
        return np.bincount(self.pieces, expected_counts, len(log_probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        scores = self._starting_from(self.first_nodes)
        for arcs in self.steps:
            targets = self.targets[arcs]
            incoming = scores[self.sources[arcs]] + weights[arcs]
            scores[targets] = np.logaddexp(scores[targets], incoming)
        return scores

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        scores = self._starting_from(self.last_nodes)
        for arcs in reversed(self.steps):
            np.logaddexp.at(
                scores, self.sources[arcs], scores[self.targets[arcs]] + weights[arcs]
            )
        return scores

    def _starting_from(self, nodes: np.ndarray) -> np.ndarray:
        scores = np.full(self.last_nodes.max(initial=0) + 1, -np.inf)
        scores[nodes] = 0
        return scores
