"""A hierarchical index of 64-bit codes in Gray order (Tang, Yu, Aref, Malluhi and Ouzzani 2015).

Adjacent codes in Gray order share many bits. Each node stores the bits common to all codes in its
subtree as a mask and a pattern, and tracks which of them its parent does not already cover. The
Hamming distance between two nodes therefore accumulates during descent, and a pair is pruned,
along with all its descendant pairs, once the distance exceeds the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_BATCH = 2**16


@dataclass(frozen=True)
class GrayIndex:
    """A binary forest. A node covers `size` codes from `start`; its children are stored adjacently."""

    start: np.ndarray
    size: np.ndarray
    first_child: np.ndarray
    mask: np.ndarray
    own_mask: np.ndarray
    pattern: np.ndarray

    @classmethod
    def build(cls, codes: np.ndarray, root_starts: np.ndarray) -> "GrayIndex":
        """Index segments of distinct codes, each in Gray order; node `i` is the root of segment `i`.

        A node is split where its highest varying bit flips, which happens exactly once.
        """
        levels, num_nodes = [], 0
        positions = np.arange(len(codes))
        starts = root_starts
        parent_mask = np.zeros(len(starts), np.uint64)
        while len(starts):
            level_codes = codes[positions]
            sizes = np.diff(starts, append=len(positions))
            pattern = np.bitwise_and.reduceat(level_codes, starts)
            varying_bits = np.bitwise_or.reduceat(level_codes, starts) ^ pattern
            is_internal = sizes > 1
            num_nodes += len(starts)
            first_child = num_nodes + 2 * (np.cumsum(is_internal) - 1)
            mask = ~varying_bits
            levels.append(
                (
                    positions[starts],
                    sizes,
                    first_child,
                    mask,
                    mask ^ parent_mask,
                    pattern,
                )
            )

            split_bits = level_codes & np.repeat(_highest_bit(varying_bits), sizes)
            is_child_start = split_bits != np.roll(split_bits, 1)
            is_child_start[starts] = True
            is_active = np.repeat(is_internal, sizes)
            positions = positions[is_active]
            starts = np.flatnonzero(is_child_start[is_active])
            parent_mask = np.repeat(mask[is_internal], 2)
        return cls(*map(np.concatenate, zip(*levels)))

    def close_pairs(
        self, left: np.ndarray, right: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of code pairs within `max_distance` bits under the given node pairs.

        Results come in bounded batches. A node paired with itself yields each of its pairs once.
        """
        stack = [(left, right, self._differences(left, right, self.mask))]
        while stack:
            batch = stack.pop()
            if len(batch[0]) > _PAIRS_PER_BATCH:
                stack += zip(*(np.array_split(column, 2) for column in batch))
                continue
            left, right, distance = (
                column[batch[2] <= max_distance] for column in batch
            )
            larger = np.where(self.size[left] < self.size[right], right, left)
            smaller = left + right - larger
            is_internal = self.size[larger] > 1
            is_self_pair = left == right
            yield self.start[left[~is_internal & ~is_self_pair]], self.start[
                right[~is_internal & ~is_self_pair]
            ]
            if is_internal.any():
                should_descend = is_internal & ~is_self_pair
                child_batches = [
                    *self._descend(
                        larger[should_descend],
                        smaller[should_descend],
                        distance[should_descend],
                    ),
                    *self._within(left[is_internal & is_self_pair]),
                ]
                stack.append(tuple(map(np.concatenate, zip(*child_batches))))

    def _descend(
        self, nodes: np.ndarray, others: np.ndarray, distance: np.ndarray
    ) -> list[tuple]:
        """Pair each child with the other node, adding the distance over the child's `own_mask`."""
        return [
            (child, others, distance + self._differences(child, others, self.own_mask))
            for child in (self.first_child[nodes], self.first_child[nodes] + 1)
        ]

    def _within(self, nodes: np.ndarray) -> list[tuple]:
        first = self.first_child[nodes]
        second = self.first_child[nodes] + 1
        pairs = (first, first), (first, second), (second, second)
        return [(a, b, self._differences(a, b, self.mask)) for a, b in pairs]

    def _differences(
        self, nodes: np.ndarray, others: np.ndarray, masks: np.ndarray
    ) -> np.ndarray:
        differing_bits = self.pattern[nodes] ^ self.pattern[others]
        return np.bitwise_count(differing_bits & masks[nodes] & self.mask[others])


def _highest_bit(values: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values ^ values >> np.uint64(1)
