"""An M-tree with best-first search over one block of integer vectors (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric, so maximum inner product search is reduced to nearest neighbor search. Each vector
gets an extra component that raises its norm to the maximum norm, and the query gets a zero. Then
distance² = |query|² + max_norm² - 2 * score, so the nearest vectors have the highest scores.
Distances are floats and are used only for pruning, with a tolerance for rounding error. Scores are exact integers.
"""

import heapq
import math
from itertools import count
from typing import NamedTuple

import numpy as np

_BOUND_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


class _Page(NamedTuple):
    """A tree node with up to one page of entries: data vectors in a leaf, otherwise one routing vector per child."""

    ids: np.ndarray
    vectors: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list["_Page"]


class MetricTree:
    """A bulk-loaded M-tree. ``scores_computed`` counts the inner products that pruning could not avoid."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_size: int):
        self._ids = ids
        self._vectors = vectors
        self._page_size = page_size
        sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._longest = math.sqrt(sq_norms.max())
        self._lifted = np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)])
        self._random = np.random.default_rng(0)
        self._root = self._load(np.arange(len(ids)), np.zeros(len(ids)))
        self.scores_computed = 0

    def search(
        self, query: np.ndarray, k: int, excluded_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` entries by descending score, breaking ties by ascending id."""
        query_norm = math.sqrt(np.square(query, dtype=np.float64).sum())
        sq_norm_sum = query_norm**2 + self._longest**2
        tolerance = _BOUND_TOLERANCE * (query_norm + self._longest)
        may_overflow = query_norm * self._longest > _INT64_INFO.max / 2
        if may_overflow:
            query = query.astype(object)
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0, np.int64)
        min_score = _INT64_INFO.min
        search_radius = math.inf
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), 0.0, self._root)]
        while queue and queue[0][0] <= search_radius:
            _, _, parent_dist, page = heapq.heappop(queue)
            # Prune with the triangle inequality, which bounds the distance to a subtree without an inner product.
            (unpruned,) = (
                np.abs(parent_dist - page.parent_distances) - page.covering_radii
                <= search_radius
            ).nonzero()
            scores = page.vectors.take(unpruned, axis=0) @ query
            self.scores_computed += len(unpruned)
            if page.children:
                distances = np.sqrt(
                    np.maximum(sq_norm_sum - 2 * scores.astype(np.float64), 0)
                )
                bounds = distances - page.covering_radii[unpruned]
                for entry, bound, distance in zip(
                    unpruned.tolist(), bounds.tolist(), distances.tolist(), strict=True
                ):
                    heapq.heappush(
                        queue, (bound, next(tiebreaker), distance, page.children[entry])
                    )
                continue
            if may_overflow:
                scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
            if (eligible := scores >= min_score).any():
                ids = page.ids[unpruned]
                eligible &= ids != excluded_id
                ids = np.concatenate([top_ids, ids[eligible]])
                scores = np.concatenate([top_scores, scores[eligible]])
                order = np.lexsort((ids, ~scores))[:k]
                top_ids, top_scores = ids[order], scores[order]
                if (
                    len(order) == k
                    and (min_score := int(top_scores[-1])) > _INT64_INFO.min
                ):
                    search_radius = (
                        math.sqrt(max(sq_norm_sum - 2 * min_score, 0)) + tolerance
                    )
        return top_ids, top_scores

    def _load(self, indices: np.ndarray, parent_distances: np.ndarray) -> _Page:
        """Build the subtree for ``indices``: a leaf if they fit in a page, otherwise partitioned by nearest pivot."""
        if len(indices) <= self._page_size:
            return _Page(
                self._ids[indices],
                self._vectors[indices],
                parent_distances,
                np.zeros(len(indices)),
                [],
            )
        points = self._lifted[indices]
        fan_out = min(self._page_size, math.ceil(1.5 * len(indices) / self._page_size))
        pivots = self._random.choice(len(indices), fan_out, replace=False)
        nearest = np.argmax(points @ points[pivots].T, axis=1)
        nearest[pivots] = np.arange(fan_out)
        groups = [np.flatnonzero(nearest == entry) for entry in range(fan_out)]
        if max(map(len, groups)) > 0.9 * len(indices):
            # Duplicate vectors all map to the same pivot. Fall back to an even split to keep the tree shallow.
            groups = np.array_split(np.argsort(points @ points[pivots[0]]), fan_out)
            pivots = np.array([group[0] for group in groups])
        children, radii = [], []
        for pivot, group in zip(pivots, groups, strict=True):
            distances = np.linalg.norm(points[group] - points[pivot], axis=1)
            children.append(self._load(indices[group], distances))
            radii.append(distances.max())
        entries = indices[pivots]
        return _Page(
            self._ids[entries],
            self._vectors[entries],
            parent_distances[pivots],
            np.array(radii),
            children,
        )
