"""A vantage-point tree (Yianilos, 1993) for maximum inner product search.

The inner product is not a metric, so each vector gets an extra coordinate that lifts it onto a
common sphere (Bachrach et al., 2014). On that sphere, a query's nearest neighbour is the point with
the largest inner product, and the triangle inequality holds.

Queries traverse the tree in batches, so each step is a single matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from priceloupe.llm.support.batches import run_starts

# Tolerances that prevent floating-point error from pruning tied candidates.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class _Node:
    """A subtree with its points' minimum and maximum distance from the parent's vantage point."""

    nearest: float
    farthest: float
    points: np.ndarray
    children: tuple[_Node, ...] = ()


class VantageTree:
    """A nearest-neighbour index over the rows of a matrix. Ties go to the lower row index."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = 128):
        self.vectors = vectors
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        self.lifted = np.column_stack(
            [scaled, np.sqrt(squared_norms.max() - squared_norms)]
        )
        self.lifted /= np.sqrt(squared_norms.max())
        self._leaf_size = leaf_size
        self.root = self._build(np.arange(len(vectors)), np.zeros(1))

    def search(
        self, queries: np.ndarray, k: int, relaxation: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` row indices and scores, best first; missing indices are -1.

        Subtrees beyond the search radius are pruned. With ``relaxation`` 1, the radius is the
        distance to the current k-th neighbour and the search is exact. Otherwise, the margin between
        the nearest and k-th distances is divided by ``relaxation``. Dividing the whole radius would
        prune too aggressively, as lifting puts even the nearest low-norm vectors far away.
        """
        state = _SearchState(self, queries, k, relaxation)
        query_ids = np.arange(len(queries))
        state.descend(self.root, query_ids)
        state.backtrack(self.root, query_ids)
        return state.rows, state.scores

    def _build(self, points: np.ndarray, parent_distances: np.ndarray) -> _Node:
        """Build a subtree by splitting at the median distance from the vantage point.

        The vantage point is the last point, which is the farthest from the parent's vantage point.
        """
        children = ()
        if len(points) > self._leaf_size:
            distances = _cosine_to_distance(
                self.lifted[points] @ self.lifted[points[-1]]
            )
            halves = np.array_split(np.argsort(distances, kind="stable"), 2)
            children = tuple(
                self._build(points[half], distances[half]) for half in halves
            )
        return _Node(parent_distances.min(), parent_distances.max(), points, children)


class _SearchState:
    """The current top-k results for a batch of queries."""

    def __init__(
        self, tree: VantageTree, queries: np.ndarray, k: int, relaxation: float
    ):
        self._tree = tree
        self._queries = queries
        self._relaxation = relaxation
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._lifted = np.pad(
            scaled / np.linalg.norm(scaled, axis=1)[:, None], ((0, 0), (0, 1))
        )
        self._home = np.full(len(queries), -1)
        self._worst_cosine = np.full(len(queries), -np.inf)
        self._radius = np.full(len(queries), np.inf)
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), -np.inf)

    def descend(self, node: _Node, query_ids: np.ndarray) -> None:
        """Scan only the leaf each query falls into, to get a tight initial search radius."""
        if not node.children:
            self._home[query_ids] = node.points[0]
            self._scan(node.points, query_ids)
        elif len(query_ids):
            nearest_child = np.argmin(self._lower_bounds(node, query_ids), axis=0)
            for child_index, child in enumerate(node.children):
                self.descend(child, query_ids[nearest_child == child_index])

    def backtrack(self, node: _Node, query_ids: np.ndarray) -> None:
        """Scan the remaining leaves that cannot be pruned by the triangle inequality."""
        if not node.children:
            self._scan(node.points, query_ids[self._home[query_ids] != node.points[0]])
        elif len(query_ids):
            for child, bound in zip(node.children, self._lower_bounds(node, query_ids)):
                self.backtrack(child, query_ids[bound <= self._radius[query_ids]])

    def _lower_bounds(self, node: _Node, query_ids: np.ndarray) -> list[np.ndarray]:
        distances = _cosine_to_distance(
            self._lifted[query_ids] @ self._tree.lifted[node.points[-1]]
        )
        bounds = (
            np.maximum(child.nearest - distances, distances - child.farthest)
            for child in node.children
        )
        return [bound - _DISTANCE_TOLERANCE for bound in bounds]

    def _scan(self, points: np.ndarray, query_ids: np.ndarray) -> None:
        cosines = self._lifted[query_ids] @ self._tree.lifted[points].T
        query_indices, point_indices = np.nonzero(
            cosines >= self._worst_cosine[query_ids, None] - _COSINE_TOLERANCE
        )
        for start in range(0, len(query_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            self._admit(query_ids[query_indices[batch]], points[point_indices[batch]])

    def _admit(self, query_ids: np.ndarray, row_ids: np.ndarray) -> None:
        """Merge candidate pairs into the top k, scoring each separately so equal vectors tie exactly."""
        scores = (self._queries[query_ids] * self._tree.vectors[row_ids]).sum(axis=1)
        unique_query_ids = query_ids[run_starts(query_ids)]
        k = self.rows.shape[1]
        query_ids = np.append(query_ids, np.repeat(unique_query_ids, k))
        row_ids = np.append(row_ids, self.rows[unique_query_ids])
        scores = np.append(scores, self.scores[unique_query_ids])
        order = np.lexsort((row_ids, -scores, query_ids))
        best = order[
            np.flatnonzero(run_starts(query_ids[order]))[:, None] + np.arange(k)
        ]
        self.rows[unique_query_ids], self.scores[unique_query_ids] = (
            row_ids[best],
            scores[best],
        )

        filled_query_ids = unique_query_ids[self.rows[unique_query_ids, -1] >= 0]
        best_and_worst_vectors = self._tree.lifted[
            self.rows[filled_query_ids][:, [0, -1]].T
        ]
        best, worst = (self._lifted[filled_query_ids] * best_and_worst_vectors).sum(
            axis=2
        )
        self._worst_cosine[filled_query_ids] = worst
        margin = (
            _cosine_to_distance(worst) - _cosine_to_distance(best)
        ) / self._relaxation
        self._radius[filled_query_ids] = _cosine_to_distance(best) + margin


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
