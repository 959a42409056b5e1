"""Dual-tree maximum inner product search between two blocks of vectors.

Based on Curtin and Ram, "Dual-tree fast exact max-kernel search" (2014), with sibling nodes
batched so that bounds and scores are matrix products.
"""

from __future__ import annotations

import math

import numpy as np

from tagpulse.llm.arrays import expand_groups, find_runs

BASE = 1.3
LEAF_SIZE = 32
QUERY_TILE, DATA_TILE = 128, 1024
# Bounds are widened by this relative tolerance, so that rounding error never prunes a tied pair.
_TOLERANCE = 1e-9


class CoverTree:
    """A cover tree with small buckets as leaves.

    The children of a node cover its points with balls whose radius is the next smaller power of ``BASE``. Their
    centres are further apart than that radius, and the first child shares its parent's centre. Node ``n`` holds
    ``size[n]`` points of ``order`` starting at ``start[n]``, the first of which is its centre.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = np.arange(len(points))
        self.children: list[np.ndarray] = []
        starts, sizes, radii = [0], [len(points)], []
        for start, size in zip(starts, sizes):
            members = self.order[start : start + size]
            radii.append(
                np.linalg.norm(points[members] - points[members[0]], axis=1).max()
            )
            subsets = self._cover(members, radii[-1]) if size > LEAF_SIZE else []
            self.children.append(np.arange(len(starts), len(starts) + len(subsets)))
            if subsets:
                members[:] = np.concatenate(subsets)
            for subset in subsets:
                starts.append(start)
                sizes.append(len(subset))
                start += len(subset)
        self.start = np.array(starts)
        self.size = np.array(sizes)
        self.radius = np.array(radii)
        self.centre = points[self.order[self.start]]
        self.norm = np.linalg.norm(self.centre, axis=1)
        leaves = np.flatnonzero([not len(children) for children in self.children])
        self._leaf_of = np.empty(len(points), np.int64)
        self._leaf_of[self.members(leaves)] = np.repeat(leaves, self.size[leaves])

    def _cover(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Greedily split ``members`` into balls smaller than ``radius``. Identical points are chunked into leaves."""
        if not 0 < radius < math.inf:
            return np.array_split(members, math.ceil(len(members) / LEAF_SIZE))
        scale = BASE ** math.floor(math.log(radius, BASE) - 1e-6)
        points = (self.points[members] - self.points[members[0]]) / scale
        squared_norms = np.einsum("ij,ij->i", points, points)
        subsets = []
        while len(members):
            covered = squared_norms + squared_norms[0] - 2 * (points @ points[0]) <= 1
            subsets.append(members[covered])
            members = members[~covered]
            points = points[~covered]
            squared_norms = squared_norms[~covered]
        return subsets

    def members(self, nodes: np.ndarray) -> np.ndarray:
        node_indices, offsets = expand_groups(self.size[nodes])
        return self.order[self.start[nodes][node_indices] + offsets]

    def leaves(self, nodes: np.ndarray) -> np.ndarray:
        return np.unique(self._leaf_of[self.members(nodes)])

    def descend(self, nodes: np.ndarray) -> list[np.ndarray]:
        """Return a single node's children, or split sibling nodes into two batches with similar point counts."""
        if len(nodes) == 1:
            return [self.children[nodes[0]]]
        cum_sizes = np.cumsum(self.size[nodes])
        return np.split(
            nodes,
            [np.clip(np.searchsorted(cum_sizes, cum_sizes[-1] / 2), 1, len(nodes) - 1)],
        )


class DualTreeSearch:
    """Finds each query's top ``k`` data points by inner product, skipping its ``excluded`` point.

    After construction, ``scores`` and ``found`` have a row per query, sorted by descending score with ties broken
    by lower index. Unfilled entries score negative infinity. ``scored`` counts the pairs that were not pruned.
    """

    def __init__(
        self, queries: np.ndarray, data: np.ndarray, k: int, excluded: np.ndarray
    ):
        self._queries = CoverTree(queries)
        self._data = CoverTree(data)
        self._k = k
        self._excluded = excluded
        # Upper bound on scores between the balls around q and d: q.d + (|q| + radius_q)(|d| + radius_d) - |q||d|.
        self._query_balls, self._data_balls = (
            np.column_stack(
                [
                    tree.centre,
                    (tree.norm + tree.radius) * (1 + _TOLERANCE),
                    sign * tree.norm,
                ]
            )
            for tree, sign in ((self._queries, 1), (self._data, -1))
        )
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), len(data))
        self.scored = 0
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            stack.extend(self._visit(*self._prune(*stack.pop())))

    def _prune(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the nodes of every pair whose upper bound reaches the query node's lowest kth-best score."""
        query_tree = self._queries
        upper_bounds = self._query_balls[query_nodes] @ self._data_balls[data_nodes].T
        sizes = query_tree.size[query_nodes]
        thresholds = np.minimum.reduceat(
            self.scores[query_tree.members(query_nodes), -1], np.cumsum(sizes) - sizes
        )
        prunable = upper_bounds < thresholds[:, None]
        return query_nodes[~prunable.all(axis=1)], data_nodes[~prunable.all(axis=0)]

    def _visit(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Score the unpruned leaves if the pair fits in one tile; otherwise split its larger side.

        Returns the pairs to visit next, with the most promising last so that it is popped first.
        """
        if not len(query_nodes):
            return []
        query_tree, data_tree = self._queries, self._data
        query_tiles = query_tree.size[query_nodes].sum() / QUERY_TILE
        data_tiles = data_tree.size[data_nodes].sum() / DATA_TILE
        if max(query_tiles, data_tiles) <= 1:
            query_nodes, data_nodes = self._prune(
                query_tree.leaves(query_nodes), data_tree.leaves(data_nodes)
            )
            if len(query_nodes):
                self._score(
                    query_tree.members(query_nodes), data_tree.members(data_nodes)
                )
            return []
        if query_tiles > data_tiles:
            return [(batch, data_nodes) for batch in query_tree.descend(query_nodes)]
        query_centroid = query_tree.centre[query_nodes].mean(axis=0)
        batches = sorted(
            data_tree.descend(data_nodes),
            key=lambda batch: (data_tree.centre[batch] @ query_centroid).max(),
        )
        return [(query_nodes, batch) for batch in batches]

    def _score(self, query_ids: np.ndarray, data_ids: np.ndarray) -> None:
        k = self._k
        scores = self._queries.points[query_ids] @ self._data.points[data_ids].T
        scores[self._excluded[query_ids, None] == data_ids] = -np.inf
        self.scored += scores.size
        thresholds = self.scores[query_ids, -1]
        if len(data_ids) > k and np.isinf(thresholds).any():
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, cols = np.nonzero(scores >= thresholds[:, None])
        candidate_scores = np.concatenate(
            [self.scores[query_ids].ravel(), scores[rows, cols]]
        )
        candidate_ids = np.concatenate([self.found[query_ids].ravel(), data_ids[cols]])
        rows = np.concatenate([np.repeat(np.arange(len(query_ids)), k), rows])
        order = np.lexsort((candidate_ids, -candidate_scores, rows))
        top_k = order[find_runs(rows[order])[0][:, None] + np.arange(k)]
        self.scores[query_ids], self.found[query_ids] = (
            candidate_scores[top_k],
            candidate_ids[top_k],
        )
