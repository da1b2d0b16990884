"""Per-shard M-tree (Ciaccia, Patella and Zezula, 1997) over points on the unit sphere.

A page holds a bounded number of entries. A routing entry references a child page and stores a covering radius that
contains all points in its subtree. A leaf entry is a point. Every entry stores its distance to its page's routing point.
"""

import math
from collections import deque
from typing import NamedTuple, Self

import numpy as np

from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.vectors import cosine_to_euclidean, safe_norms

LEAF = -1
# Widen distance bounds by more than the rounding error so that ties are never pruned.
DISTANCE_TOLERANCE = 1e-6


class MTree(NamedTuple):
    """M-tree entries in columnar form, sorted by page. Page 0 is the root and has no routing point."""

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray

    @classmethod
    def bulk_load(
        cls, points: np.ndarray, page_size: int, rng: np.random.Generator
    ) -> tuple[Self, np.ndarray]:
        """Build the tree top-down from sampled routing points, and return it with each entry's point index."""
        pending = deque([(np.arange(len(points)), np.zeros(len(points)))])
        n_pages = 1
        pages = []
        while pending:
            members, parent_distances = pending.popleft()
            selected, child, radius = (
                np.arange(len(members)),
                np.full(len(members), LEAF),
                np.zeros(len(members)),
            )
            if len(members) > page_size:
                selected = rng.choice(
                    selected,
                    min(page_size, math.ceil(2 * len(members) / page_size)),
                    replace=False,
                )
                distances = cosine_to_euclidean(
                    points[members] @ points[members[selected]].T
                )
                # Add jitter to spread points across equidistant routing points.
                nearest = (
                    distances + DISTANCE_TOLERANCE * rng.random(distances.shape)
                ).argmin(axis=1)
                nearest[selected] = np.arange(len(selected))
                subtrees = [
                    (members[nearest == i], distances[nearest == i, i])
                    for i in range(len(selected))
                ]
                child = n_pages + np.arange(len(selected))
                radius = np.array(
                    [member_distances.max() for _, member_distances in subtrees]
                )
                pending.extend(subtrees)
                n_pages += len(selected)
            pages.append(
                (
                    np.full(len(selected), len(pages)),
                    child,
                    radius,
                    parent_distances[selected],
                    members[selected],
                )
            )
        *tree_columns, point_idx = map(np.concatenate, zip(*pages))
        return cls(*tree_columns), point_idx


class BestFirstSearch:
    """Searches one tree for a batch of queries, using a priority queue per query.

    Pages are prioritised by a lower bound on the distance to any point in their subtree. In each iteration, every query
    pops its best pages, and each page is read once for all queries that popped it. Early iterations pop a single page
    to tighten the search radius quickly. The number then grows geometrically, keeping the iteration count logarithmic.
    """

    def __init__(self, tree: MTree, top_k: TopKAccumulator, max_norm: float):
        self.tree, self.leaders = tree, top_k
        self.n_distances = 0
        self._scales = safe_norms(top_k.queries) * max_norm
        self._queries = top_k.queries / self._scales[:, None]
        self._vectors = top_k.vectors.astype(float)
        self._page_starts = np.searchsorted(tree.page, np.arange(tree.page[-1] + 2))
        self._queues = np.full((len(self._queries), tree.page[-1] + 1), np.inf)
        self._queues[:, 0] = 0
        self._to_routing_point = np.zeros_like(self._queues)

    def run(self) -> None:
        """Submit every point that the distance bounds cannot prune to the top-k accumulator."""
        pages_per_step = 1.0
        while True:
            self._queues[self._queues > self._search_radius(slice(None))[:, None]] = (
                np.inf
            )
            n_selected = min(int(pages_per_step), self._queues.shape[1])
            best_pages = np.argpartition(self._queues, n_selected - 1, axis=1)[
                :, :n_selected
            ]
            selected = np.zeros(self._queues.shape, bool)
            np.put_along_axis(selected, best_pages, True, axis=1)
            selected &= self._queues < np.inf
            if not selected.any():
                return
            for page in np.flatnonzero(selected.any(axis=0)):
                self._read_page(page, np.flatnonzero(selected[:, page]))
            self._queues[selected] = np.inf
            pages_per_step = min(1.5 * pages_per_step, self._queues.shape[1])

    def _search_radius(self, query_idx: np.ndarray | slice) -> np.ndarray:
        return (
            cosine_to_euclidean(
                self.leaders.floors[query_idx] / self._scales[query_idx]
            )
            + DISTANCE_TOLERANCE
        )

    def _read_page(self, page: int, query_idx: np.ndarray) -> None:
        tree = self.tree
        entry_idx = np.arange(*self._page_starts[page : page + 2])
        max_distances = self._search_radius(query_idx)[:, None] + tree.radius[entry_idx]
        # The triangle inequality gives a lower bound on the query-to-entry distance from two precomputed distances.
        candidate_mask = (
            np.abs(
                self._to_routing_point[query_idx, page][:, None]
                - tree.parent_distance[entry_idx]
            )
            <= max_distances
        )
        distances = self._distances(query_idx, entry_idx, candidate_mask)
        rows, columns = np.nonzero(candidate_mask & (distances <= max_distances))
        query_idx = query_idx[rows]
        children = tree.child[entry_idx[columns]]
        if tree.child[entry_idx[0]] == LEAF:
            self.leaders.offer(query_idx, entry_idx[columns])
        else:
            self._to_routing_point[query_idx, children] = distances[rows, columns]
            self._queues[query_idx, children] = (
                distances[rows, columns] - tree.radius[entry_idx[columns]]
            )

    def _distances(
        self, query_idx: np.ndarray, entry_idx: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Compute candidate distances in one matrix product, skipping queries and entries with no candidate pairs."""
        rows = np.flatnonzero(candidate_mask.any(axis=1))
        columns = np.flatnonzero(candidate_mask.any(axis=0))
        computed = cosine_to_euclidean(
            self._queries[query_idx[rows]] @ self._vectors[entry_idx[columns]].T
        )
        self.n_distances += computed.size
        if computed.shape == candidate_mask.shape:
            return computed
        distances = np.full(candidate_mask.shape, np.inf)
        distances[np.ix_(rows, columns)] = computed
        return distances
