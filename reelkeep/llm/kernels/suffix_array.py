"""Suffix arrays over token streams, used to find substrings repeated across pages."""

import numpy as np

from reelkeep.llm.kernels.arrays import lengths_to_offsets, lengths_to_span_ids


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` tokens, and a mask of group starts.

    Uses prefix doubling (Manber and Myers 1993), re-sorting only tied suffixes (Larsson and
    Sadakane 2007). The mask marks the first suffix of each group, where a group is an interval of
    the suffix array with a common prefix of at least `depth` tokens.
    """
    size = len(tokens)
    suffixes = np.argsort(tokens)
    is_group_start = np.diff(tokens[suffixes], prepend=tokens.min(initial=0) - 1) != 0
    ranks = np.zeros(size + depth, np.int64)
    sorted_depth = 1
    while sorted_depth < depth and not is_group_start.all():
        ranks[suffixes] = np.cumsum(is_group_start)
        step = min(sorted_depth, depth - sorted_depth)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        starts = suffixes[tied]
        keys = ranks[starts] * (size + 1) + ranks[starts + step]
        order = np.argsort(keys)
        suffixes[tied] = starts[order]
        is_group_start[tied] = np.diff(keys[order], prepend=-1) != 0
        sorted_depth += step
    return suffixes, is_group_start


class NgramIndex:
    """Index of the distinct n-grams of `length` tokens in a set of pages, backed by a suffix array.

    `tokens` holds the concatenated non-negative tokens of all pages, and `firsts` gives one
    position in it for each n-gram. Longer repeats consist of repeats of this length, so sorting
    to a greater depth is unnecessary.
    """

    def __init__(
        self, tokens: np.ndarray, page_lengths: np.ndarray, length: int
    ) -> None:
        page_ends = lengths_to_offsets(page_lengths)[1:]
        # End each page with a unique sentinel so that repeats cannot cross page boundaries.
        stream = np.insert(
            tokens.astype(np.int64), page_ends, -1 - np.arange(len(page_ends))
        )
        suffixes, is_group_start = build_suffix_array(stream, length)
        page_ids = lengths_to_span_ids(page_lengths + 1).astype(np.int32)[suffixes]
        starts = suffixes.astype(np.int32) - page_ids
        within_page = starts + length <= page_ends[page_ids]
        self._size, self._length = len(tokens), length
        self._starts = starts[within_page]
        self._owners = page_ids[within_page]
        self._runs = np.cumsum(is_group_start[within_page], dtype=np.int32) - 1
        self.firsts = starts[within_page & is_group_start]

    def pages(self, page_mask: np.ndarray) -> np.ndarray:
        """Return each n-gram's document frequency among the pages selected by `page_mask`."""
        num_pages = np.int64(len(page_mask))
        keys = (self._runs * num_pages + self._owners)[page_mask[self._owners]]
        keys.sort()
        distinct_keys = keys[np.diff(keys, prepend=-1) != 0]
        return np.bincount(distinct_keys // num_pages, minlength=len(self.firsts))

    def most_around(self, page_counts: np.ndarray) -> np.ndarray:
        """Return the maximum page count of the n-grams covering each token, with a floor of 1."""
        is_shared = (page_counts > 1)[self._runs]
        starts = self._starts[is_shared]
        page_counts = page_counts[self._runs[is_shared]]
        max_counts = np.ones(self._size, np.int64)
        for offset in range(self._length):
            max_counts[starts + offset] = np.maximum(
                max_counts[starts + offset], page_counts
            )
        return max_counts
