"""Karmarkar-Karp multiway differencing: sizes dealt into windows of nearly equal sums."""

from __future__ import annotations

import heapq

import numpy as np


def balanced_windows(sizes: np.ndarray, count: int) -> np.ndarray:
    """The window, 0 to count - 1, of each size.

    Each size starts as a partial partition of its own with one filled window. The two partitions with the largest
    imbalance are merged again and again, the fullest window of one with the emptiest of the other, until one is left.
    A partial partition lists its filled windows only, fullest first.
    """
    if not len(sizes):
        return np.zeros(0, np.int64)
    sums = {i: np.array([s]) for i, s in enumerate(sizes.tolist())}
    heap = [(-s, i) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        first, second = sums.pop(a), sums.pop(b)
        # The second one's windows follow, emptiest first, and overlap the first one's only where there are too few windows.
        at = min(len(first), count - len(second))
        total = np.zeros(max(len(first), at + len(second)), np.int64)
        total[:len(first)] = first
        total[at:at + len(second)] += second[::-1]
        order = np.argsort(-total, kind="stable").astype(np.int32)
        made = len(sizes) + len(merges)
        merges.append((a, b, at, len(first), len(second), order))
        total = total[order]
        sums[made] = total - total[-1] if len(total) == count else total
        heapq.heappush(heap, (-int(sums[made][0]), made))
    # From the last merge back: the window that each place of a partial partition ended in.
    places = {heap[0][1]: np.arange(count)}
    for made in range(len(merges) - 1, -1, -1):
        a, b, at, first, second, order = merges[made]
        held = np.empty(len(order), np.int64)
        held[order] = places.pop(len(sizes) + made)[:len(order)]
        places[a], places[b] = held[:first], held[at:at + second][::-1]
    return np.array([places[i][0] for i in range(len(sizes))])


def packed_windows(sizes: np.ndarray, capacity: int, most: int) -> tuple[np.ndarray, int] | None:
    """The window of each size and the number of windows, none of them over capacity; None where `most` windows are too few.

    The count starts at the fewest windows that can hold the sum, and rises by one whenever a window exceeds its capacity.
    """
    for count in range(max(1, -(-int(sizes.sum()) // capacity)), most + 1):
        windows = balanced_windows(sizes, count)
        if np.bincount(windows, sizes, count).max() <= capacity:
            return windows, count
    return None
