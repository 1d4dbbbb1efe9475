"""Vectorised helpers for indexing, summing and hashing spans of flat arrays."""

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)
# The multipliers of the SplitMix64 finaliser (Steele, Lea and Flood 2014).
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_span_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the span index of each element, given the lengths of consecutive spans."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the positions covered by each span, concatenated in span order."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def span_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each span, returning 0 for empty ones. The spans must cover all of `values`."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def span_coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions marking those covered by a span of `length` at any start."""
    covered = np.zeros(size + length, bool)
    for offset in range(length):
        covered[starts + offset] = True
    return covered[:size]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer so that every output bit depends on every input bit."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * multiplier
    return hashes ^ (hashes >> np.uint64(31))


class KarpRabin:
    """64-bit polynomial rolling hash over an integer sequence, in constant time per span."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _BASE, np.uint64).cumprod()
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(powers * values.astype(np.uint64, copy=False), out=self._sums[1:])
        self._shifts = np.full(len(values) + 1, _INVERSE_BASE, np.uint64).cumprod()

    def spans(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return a position-independent hash of each span."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, in order."""
        return self.spans(
            slice(0, max(len(self._sums) - length, 0)), slice(length, None)
        )
