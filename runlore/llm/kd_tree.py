"""A KD-tree with batched best-first search for nearest neighbours."""

import math
from itertools import pairwise

import numpy as np

LEAF_ROWS = 256


class InnerProduct:
    """Scores a point by its inner product with the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every point for every query."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over the bounding box, attained at a corner."""
        return np.maximum(queries * low, queries * high).sum(axis=1)


class Euclidean:
    """Scores a point by its negative squared distance from the query."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score of every point for every query."""
        return (
            2 * queries @ points.T
            - (queries**2).sum(axis=1)[:, None]
            - (points**2).sum(axis=1)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each query's maximum score over the bounding box, at its nearest point."""
        return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)


Metric = type[InnerProduct] | type[Euclidean]


class KDTree:
    """A KD-tree with median splits on the widest axis and a minimum bounding box per node.

    Nodes are indexed as in a binary heap, so the children of ``n`` are ``2n + 1`` and ``2n + 2``.
    """

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS):
        id_order = np.argsort(ids, kind="stable")
        self.ids = ids[id_order]
        self.points = points[id_order]
        self.first_leaf = (
            2 ** max(0, math.ceil(math.log2(len(ids) / max(2, leaf_rows)))) - 1
        )
        self.members = [np.arange(len(ids))]
        self.low, self.high = np.empty((2, 2 * self.first_leaf + 1, points.shape[1]))
        for node, members in enumerate(self.members):
            node_points = self.points[members]
            self.low[node], self.high[node] = node_points.min(axis=0), node_points.max(
                axis=0
            )
            if node < self.first_leaf:
                axis = (self.high[node] - self.low[node]).argmax()
                mid = len(members) // 2
                self.members += np.split(
                    members[np.argpartition(node_points[:, axis], mid)], [mid]
                )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
        metric: Metric,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, point id and score of each query's top ``k`` matches.

        A match must score at least the query's threshold. At each step, every query expands the
        frontier node with the highest upper bound. Its threshold rises to its kth best score, and
        it stops when all remaining bounds are lower. Ties are broken by smallest id, and points
        with the query's own id are excluded.
        """
        frontier = np.full((len(queries), len(self.members)), -np.inf)
        frontier[:, 0] = np.inf
        thresholds = np.maximum(thresholds, np.finfo(float).min)
        # Complex numbers sort by real part, then imaginary: by score, then by negated row index.
        top_k = np.full((len(queries), k), -np.inf, complex)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            can_improve = frontier[active, nodes] >= thresholds[active]
            active = active[can_improve]
            nodes = nodes[can_improve]
            frontier[active, nodes] = -np.inf

            order = np.argsort(nodes)
            group_offsets = np.flatnonzero(np.diff(nodes[order], prepend=-1, append=-1))
            for start, stop in pairwise(group_offsets):
                node = nodes[order[start]]
                batch = active[order[start:stop]]
                if node < self.first_leaf:
                    for child in (2 * node + 1, 2 * node + 2):
                        bbox = self.low[child], self.high[child]
                        frontier[batch, child] = metric.bounds(queries[batch], *bbox)
                    continue
                rows = self.members[node]
                scores = metric.scores(queries[batch], self.points[rows])
                not_self = query_ids[batch, None] != self.ids[rows]
                is_match = not_self & (scores >= thresholds[batch, None])
                has_match = is_match.any(axis=1)
                batch = batch[has_match]
                candidates = np.where(is_match, scores, -np.inf)[has_match]
                merged = np.hstack([top_k[batch], candidates - 1j * rows])
                top_k[batch] = np.partition(merged, -k, axis=1)[:, -k:]
                thresholds[batch] = np.maximum(thresholds[batch], top_k[batch, 0].real)

        query_idx, hit_idx = np.nonzero(top_k.real > -np.inf)
        hits = top_k[query_idx, hit_idx]
        return query_idx, self.ids[-hits.imag.astype(int)], hits.real
