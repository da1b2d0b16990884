"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), built and searched one level at a time.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, all matches for a probe at
distance d from a node are in the subtrees keyed d - radius to d + radius, so only those are traversed.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

from tabloom.llm.batches import concat_ranges

ROOT = -1

# Hamming distances range from 0 to 64.
_MAX_FANOUT = 65
_VISIT_BATCH_SIZE = 2**17


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bits between 64-bit integers, element-wise."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKForest(NamedTuple):
    """A forest with one BK-tree per distinct value of ``fingerprint & mask``.

    Nodes are numbered in level order. ``edges`` holds ``65 * parent + distance`` for each node and is therefore
    sorted. Roots come first, ordered by masked value.
    """

    mask: int
    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def grow(cls, fingerprints: np.ndarray, mask: int) -> Self:
        """Bulk-load the forest. Of the fingerprints reaching an unused edge, one becomes the node; the rest descend."""
        pending = np.unique(fingerprints)
        edge_keys = pending & mask
        values = []
        edges = []
        n_nodes = 0
        while len(pending):
            level_edges, first_indices, node_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            values.append(pending[first_indices])
            edges.append(level_edges if edges else np.full(len(level_edges), ROOT))
            distances = hamming_distance(pending, values[-1][node_indices])
            edge_keys = (_MAX_FANOUT * (n_nodes + node_indices) + distances)[
                distances > 0
            ]
            pending = pending[distances > 0]
            n_nodes += len(level_edges)
        return cls(mask, np.concatenate(values), np.concatenate(edges))

    def visits(
        self, probes: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse each probe's tree, yielding (probe indices, node indices, distances) in bounded batches."""
        root_keys = self.values[self.edges == ROOT] & self.mask
        probe_keys = probes & self.mask
        probe_indices = np.flatnonzero(np.isin(probe_keys, root_keys))
        stack = [(probe_indices, np.searchsorted(root_keys, probe_keys[probe_indices]))]
        while stack:
            probe_indices, nodes = stack.pop()
            if len(nodes) > _VISIT_BATCH_SIZE:
                stack += zip(np.array_split(probe_indices, 2), np.array_split(nodes, 2))
            elif len(nodes):
                distances = hamming_distance(probes[probe_indices], self.values[nodes])
                yield probe_indices, nodes, distances
                start, end = np.searchsorted(
                    self.edges,
                    _MAX_FANOUT * nodes
                    + np.clip(
                        [distances - radius, distances + radius + 1], 0, _MAX_FANOUT
                    ),
                )
                stack.append(
                    (
                        np.repeat(probe_indices, end - start),
                        concat_ranges(start, end - start),
                    )
                )

    def links(self, probes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprint pairs with the same connected components as all matches within ``radius``.

        There are always fewer pairs than fingerprints, even for a dense cluster of near duplicates.
        """
        fingerprints, indices = np.unique(
            np.concatenate([probes, self.values]), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for probe_indices, nodes, distances in self.visits(probes, radius):
            is_match = (distances > 0) & (distances <= radius)
            roots = _union_groups(
                roots,
                indices[probe_indices[is_match]],
                indices[len(probes) + nodes[is_match]],
            )
        is_child = roots != np.arange(len(fingerprints))
        return fingerprints[is_child], fingerprints[roots[is_child]]


def _union_groups(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). On entry and return, ``roots`` maps every element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots
