"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

With the fingerprints sorted, each trie node is a contiguous range. Node pairs are traversed in
vectorised batches. Taking different branches adds one to a pair's distance, and pairs that exceed
the maximum distance are pruned along with their subtrees.
"""

from collections.abc import Iterator

import numpy as np

_PAIRS_AT_ONCE = 2**15


def _expand_child_pairs(
    pairs: np.ndarray, zeros_before: np.ndarray, max_distance: int
) -> np.ndarray:
    """Expand node pairs by one level. Each column holds two (start, end) ranges and a distance."""
    a_start, a_end, b_start, b_end, distance = pairs
    a_split = a_start + zeros_before[a_end] - zeros_before[a_start]
    b_split = b_start + zeros_before[b_end] - zeros_before[b_start]
    may_differ = distance < max_distance
    child_pairs = []
    for *child, allowed in (
        (a_start, a_split, b_start, b_split, distance, True),
        (a_split, a_end, b_split, b_end, distance, True),
        (a_start, a_split, b_split, b_end, distance + 1, may_differ),
        (
            a_split,
            a_end,
            b_start,
            b_split,
            distance + 1,
            may_differ & (a_start != b_start),
        ),
    ):
        valid_indices = np.flatnonzero(
            (child[0] < child[1]) & (child[2] < child[3]) & allowed
        )
        child_pairs.append([field[valid_indices] for field in child])
    return np.hstack(child_pairs)


def find_close_pairs(
    fingerprints: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs of sorted, distinct fingerprints within ``max_distance`` bits."""
    zero_masks = (
        (fingerprints >> np.uint64(shift) & np.uint64(1)) == 0
        for shift in range(63, -1, -1)
    )
    levels = [
        np.cumulative_sum(is_zero, dtype=np.int32, include_initial=True)
        for is_zero in zero_masks
        if is_zero.any() and not is_zero.all()
    ]
    root = np.array([[0], [len(fingerprints)], [0], [len(fingerprints)], [0]], np.int32)
    stack = [(0, root)] if levels else []
    while stack:
        depth, parents = stack.pop()
        pairs = _expand_child_pairs(parents, levels[depth], max_distance)
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        # When both nodes hold a single fingerprint, compare them directly instead of descending.
        left = pairs[0][is_leaf_pair]
        right = pairs[2][is_leaf_pair]
        distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
        is_close = (distance > 0) & (distance <= max_distance)
        if is_close.any():
            yield left[is_close], right[is_close]
        internal_pairs = pairs.compress(~is_leaf_pair, axis=1)
        for start in range(0, internal_pairs.shape[1], _PAIRS_AT_ONCE):
            stack.append((depth + 1, internal_pairs[:, start : start + _PAIRS_AT_ONCE]))


def find_component_roots(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in the connected component of each sorted, distinct fingerprint."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, max_distance):
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return roots
