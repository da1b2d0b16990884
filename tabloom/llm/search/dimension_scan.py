"""Scan an inverted list one block of dimensions at a time, pruning candidates early (Gao and Long, 2023).

After a random rotation, the first d of D coordinates account for about d / D of any squared distance. A candidate
whose partial distance far exceeds that fraction of the search radius is very unlikely to lie within the radius.
"""

from collections.abc import Sequence

import numpy as np

from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.vectors import MAX_CHUNK_ELEMENTS

# Below this fraction of unpruned pairs, per-pair lookups are cheaper than a matrix product over the tile.
_SPARSE_THRESHOLD = 0.05
# Exceeds the float32 rounding error of a squared distance between unit vectors.
_ROUNDING_TOLERANCE = 1e-5


def random_rotation(dimension: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    rotation, upper_triangular = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((dimension, dimension))
    )
    return rotation * np.sign(np.diag(upper_triangular))


def compute_pruning_thresholds(
    block_widths: Sequence[int], caution: float
) -> np.ndarray:
    """Return each block's pruning threshold on the partial squared distance, as a fraction of the squared radius.

    The false rejection probability decays exponentially with the square of ``caution``, and is zero at a threshold of 1.
    """
    cumulative_dims = np.cumsum(block_widths)
    return np.minimum(
        cumulative_dims
        / cumulative_dims[-1]
        * (1 + caution / np.sqrt(cumulative_dims)) ** 2,
        1,
    ).astype(np.float32)


class DimensionScan:
    """Scans the column blocks of one inverted list's rotated vectors for a batch of queries.

    Candidates are processed in tiles that double in size, and the search radii shrink between tiles. Candidates that
    pass every block's pruning test go to the top-k accumulator, which rescores them using the original vectors.
    """

    def __init__(
        self,
        queries: Sequence[np.ndarray],
        candidates: Sequence[np.ndarray],
        caution: float,
    ):
        self.queries = queries
        self.candidates = candidates
        self.shares = compute_pruning_thresholds(
            [block.shape[1] for block in candidates], caution
        )
        self.n_survivors = np.zeros(len(candidates), int)

    def run(self, top_k: TopKAccumulator, scales: np.ndarray) -> None:
        """Populate ``top_k``. ``scales`` normalises each query's scores to inner products of unit vectors."""
        start = 0
        tile_size = 2 * top_k.k
        max_tile_size = max(1, MAX_CHUNK_ELEMENTS // 4 // len(scales))
        while start < len(self.candidates[0]):
            tile_size = min(tile_size, max_tile_size)
            squared_radii = (
                2 - 2 * top_k.floors / scales + _ROUNDING_TOLERANCE
            ).astype(np.float32)
            query_idx, candidate_idx = self._survivors(
                slice(start, start + tile_size), squared_radii
            )
            top_k.offer(query_idx, start + candidate_idx)
            start = start + tile_size
            tile_size = 2 * tile_size

    def _survivors(
        self, tile: slice, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and tile-relative candidate indices of the pairs that are not pruned."""
        steps = enumerate(
            zip(self.queries, (block[tile] for block in self.candidates), self.shares)
        )
        partial_sq_dist, active = 0, True
        for step, (queries, candidates, threshold) in steps:
            partial_sq_dist += (
                (queries**2).sum(axis=1)[:, None]
                + (candidates**2).sum(axis=1)
                - 2 * queries @ candidates.T
            )
            active &= partial_sq_dist <= threshold * squared_radii[:, None]
            n_active = np.count_nonzero(active)
            self.n_survivors[step] += n_active
            if n_active < _SPARSE_THRESHOLD * active.size:
                break
        rows, columns = np.nonzero(active)
        partial_sq_dist = partial_sq_dist[rows, columns]
        for step, (queries, candidates, threshold) in steps:
            partial_sq_dist += ((queries[rows] - candidates[columns]) ** 2).sum(axis=1)
            active = partial_sq_dist <= threshold * squared_radii[rows]
            rows = rows[active]
            columns = columns[active]
            partial_sq_dist = partial_sq_dist[active]
            self.n_survivors[step] += len(rows)
        return rows, columns
