"""A hierarchical k-means tree with best-bin-first leaf traversal (Muja and Lowe, 2009)."""

import heapq
import math
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

_LLOYD_ITERATIONS = 12


def _nearest_centre(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.vecdot(centres, centres) - 2 * vectors @ centres.T).argmin(axis=1)


def _fit_kmeans(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit up to k centres, using k-means++ seeding so duplicates cannot supply every seed."""
    seeds, min_sq_dists = [], np.ones(len(vectors))
    while len(seeds) < k and min_sq_dists.any():
        seeds.append(
            vectors[rng.choice(len(vectors), p=min_sq_dists / min_sq_dists.sum())]
        )
        sq_dists = np.square(vectors - seeds[-1]).sum(axis=1)
        min_sq_dists = (
            np.minimum(min_sq_dists, sq_dists) if len(seeds) > 1 else sq_dists
        )
    centres = np.array(seeds)
    for _ in range(_LLOYD_ITERATIONS):
        labels = _nearest_centre(vectors, centres)
        centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centres


class KMeansTree(NamedTuple):
    """Each node's centre and range of child ids. Node 0 is the root; leaves have empty ranges."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching_factor: int, leaf_size: float, seed: int
    ) -> Self:
        """Split a sample until each leaf has at most ``leaf_size`` vectors, or only duplicates."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1])]
        children = []
        queue = deque([sample])
        while queue:
            vectors, first_child = queue.popleft(), len(centres)
            if len(vectors) > leaf_size:
                k = min(branching_factor, math.ceil(len(vectors) / leaf_size))
                child_centres = _fit_kmeans(vectors, k, rng)
                labels = _nearest_centre(vectors, child_centres)
                if len(unique_labels := np.unique(labels)) > 1:
                    centres.extend(child_centres[unique_labels])
                    queue.extend(vectors[labels == label] for label in unique_labels)
            children.append(range(first_child, len(centres)))
        return cls(np.array(centres), children)

    @property
    def n_leaves(self) -> int:
        """The number of leaves."""
        return sum(not children for children in self.children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                labels = _nearest_centre(vectors[rows], self.centres[children])
                stack += (
                    (children[label], rows[labels == label])
                    for label in np.unique(labels)
                )
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and pushes its siblings onto a priority queue, keyed
        by the distance to their centres. The next descent starts from the head of that queue.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while children := self.children[node]:
                offsets = self.centres[children.start : children.stop] - query
                (_, node), *siblings = sorted(
                    zip(np.vecdot(offsets, offsets).tolist(), children)
                )
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node
