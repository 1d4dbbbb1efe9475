"""Greedy string tiling with running Karp-Rabin matching (Wise 1993)."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from reelkeep.llm.kernels.arrays import KarpRabin, lengths_to_offsets


class Tile(NamedTuple):
    """A token span shared by a pattern and a text. Tiles never overlap."""

    pattern_start: int
    text_start: int
    length: int


class _Tokens:
    """A token sequence (pattern or text) with a mask of the tokens already covered by tiles."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.marked = np.zeros(len(values), bool)
        self._hashes = KarpRabin(values)

    def free_windows(self, length: int) -> dict[int, dict[int | None, list[int]]]:
        """Group the start positions of unmarked windows by hash and preceding unmarked token."""
        cumulative_marked = lengths_to_offsets(self.marked)
        starts = np.flatnonzero(
            cumulative_marked[length:] == cumulative_marked[:-length]
        )
        windows = defaultdict(lambda: defaultdict(list))
        for start, window_hash in zip(
            starts.tolist(), self._hashes.windows(length)[starts].tolist()
        ):
            prev_token = (
                self.values[start - 1] if start and not self.marked[start - 1] else None
            )
            windows[window_hash][prev_token].append(start)
        return windows


def greedy_tiles(pattern: np.ndarray, text: np.ndarray, min_length: int) -> list[Tile]:
    """Repeatedly tile the longest common span of unmarked tokens, down to `min_length`.

    Ties are broken by earliest position in the pattern, then in the text. The search length
    starts at its maximum and is halved after each scan, so long matches are marked before their
    many shorter substrings would be enumerated.
    """
    sequences = (_Tokens(pattern), _Tokens(text))
    tiles = []
    length = min(len(pattern), len(text))
    while length >= min_length:
        tiles += _mark_tiles(
            _find_maximal_matches(*sequences, length), *sequences, length
        )
        length = max(length // 2, min_length) if length > min_length else 0
    return tiles


def _find_maximal_matches(pattern: _Tokens, text: _Tokens, length: int) -> list[Tile]:
    """Find all unmarked matches of at least `length` that cannot be extended on either side."""
    text_windows, matches = text.free_windows(length), []
    for window_hash, starts_by_prev_token in pattern.free_windows(length).items():
        for pattern_prev, pattern_starts in starts_by_prev_token.items():
            for text_prev, text_starts in text_windows.get(window_hash, {}).items():
                if pattern_prev is None or pattern_prev != text_prev:
                    matches += (
                        _extend(pattern, p, text, t)
                        for p in pattern_starts
                        for t in text_starts
                    )
    return [match for match in matches if match.length >= length]


def _extend(pattern: _Tokens, p: int, text: _Tokens, t: int) -> Tile:
    max_length = min(len(pattern.values) - p, len(text.values) - t)
    pattern_span = slice(p, p + max_length)
    text_span = slice(t, t + max_length)
    is_mismatch = pattern.values[pattern_span] != text.values[text_span]
    stop_mask = is_mismatch | pattern.marked[pattern_span] | text.marked[text_span]
    return Tile(p, t, int(stop_mask.argmax()) if stop_mask.any() else max_length)


def _mark_tiles(
    matches: list[Tile], pattern: _Tokens, text: _Tokens, min_length: int
) -> list[Tile]:
    """Mark matches as tiles, longest first, requeuing the unmarked parts of overlapping matches."""
    queue = sorted((-length, p, t) for p, t, length in matches)
    tiles = []
    while queue:
        negative_length, p, t = heapq.heappop(queue)
        pattern_span = slice(p, p - negative_length)
        text_span = slice(t, t - negative_length)
        is_marked = pattern.marked[pattern_span] | text.marked[text_span]
        if not is_marked.any():
            pattern.marked[pattern_span] = text.marked[text_span] = True
            tiles.append(Tile(p, t, -negative_length))
            continue
        unmarked_spans = np.flatnonzero(
            np.diff(is_marked, prepend=True, append=True)
        ).reshape(-1, 2)
        for start, end in unmarked_spans.tolist():
            if end - start >= min_length:
                heapq.heappush(queue, (start - end, p + start, t + start))
    return tiles
