"""First-fit decreasing bin packing in O(n log n) using a tournament tree (Johnson 1974)."""

import numpy as np


class TournamentTree:
    """Tracks each bin's remaining capacity. Each internal node stores the maximum in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it; return the bin index and offset within it."""
        remaining, node = self._room, 1
        if not 0 <= size <= remaining[node]:
            raise ValueError(f"no bin has room for an item of size {size}")
        while node < self._first_leaf:
            node = 2 * node + (remaining[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - remaining[node]
        remaining[node] -= size
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    for idx, size in zip(order.tolist(), sizes[order].tolist()):
        placements[idx] = tree.place(size)
    return placements[:, 0], placements[:, 1]
