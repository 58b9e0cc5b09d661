"""Balanced window packing by multiway differencing (Karmarkar and Karp, 1982)."""

import heapq
import math
from itertools import count

import numpy as np

# Fraction by which the window count grows after each attempt that overflows a window.
WINDOW_GROWTH_RATE = 0.002


def karmarkar_karp_partition(lengths: list[int], num_windows: int) -> np.ndarray:
    """Assign each item to a window so that the window sums are nearly equal.

    Every item starts as its own partial partition. The two partitions with the largest difference
    between their maximum and minimum window sums are merged, pairing the largest sums of one with
    the smallest of the other, until one is left. A partition stores only its non-empty windows, in
    a heap, so merging in a single item does not require a pass over all windows.
    """
    parent = list(range(len(lengths)))
    partitions = [
        (-length, item, length, [(length, item)]) for item, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, id_a, max_a, a), (_, _, max_b, b) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        max_sum = max(max_a, max_b)
        # The largest sums on each side pair with empty windows, so only the smallest need merging.
        overlap = range(len(large) + len(small) - num_windows)
        left, right = (
            [heapq.heappop(heap) for _ in overlap] for heap in (large, small)
        )
        for (left_sum, left_item), (right_sum, right_item) in zip(
            left, reversed(right)
        ):
            parent[right_item] = left_item
            small.append((left_sum + right_sum, left_item))
            max_sum = max(max_sum, left_sum + right_sum)
        for window in small:
            heapq.heappush(large, window)
        min_sum = large[0][0] if len(large) == num_windows else 0
        heapq.heappush(partitions, (min_sum - max_sum, id_a, max_sum, large))

    root = np.array(parent, int)
    while (root[root] != root).any():
        root = root[root]
    return np.unique(root, return_inverse=True)[1]


def pack_windows(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Split items into chunks and pack them; return each chunk's item, start, length and window.

    Each item first fills as many full windows as it can. The remainders are partitioned across the
    fewest windows that could hold them. While any window exceeds the capacity, partitioning is
    retried with more windows. The excess is also split off each overfull window's longest chunk,
    because differencing balances better with short chunks; this halves the padding.
    """
    num_full, remainder = np.divmod(lengths, capacity)
    item = np.flatnonzero(remainder)
    start = num_full[item] * capacity
    length = remainder[item]
    for attempt in count():
        num_windows = math.ceil(
            remainder.sum() * (1 + WINDOW_GROWTH_RATE * attempt) / capacity
        )
        window = karmarkar_karp_partition(length.tolist(), num_windows)
        excess = np.bincount(window, length).astype(int) - capacity
        overfull = np.flatnonzero(excess > 0)
        if not len(overfull):
            break
        order = np.lexsort((length, window))
        longest = order[np.searchsorted(window[order], overfull, side="right") - 1]
        split_length = np.minimum(excess[overfull], length[longest] // 2)
        longest = longest[split_length > 0]
        split_length = split_length[split_length > 0]
        length[longest] -= split_length
        item = np.append(item, item[longest])
        start = np.append(start, (start + length)[longest])
        length = np.append(length, split_length)

    full_window = np.arange(num_full.sum())
    full_item = np.repeat(np.arange(len(lengths)), num_full)
    full_start = (full_window - (np.cumsum(num_full) - num_full)[full_item]) * capacity
    return (
        np.append(full_item, item),
        np.append(full_start, start),
        np.append(np.full(len(full_window), capacity), length),
        np.append(full_window, window + len(full_window)),
    )
