"""Accumulate the running top-k results for a batch of queries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.batches import sizes_to_offsets, concat_ranges
from tabloom.llm.search.vectors import to_matrix, row_chunks


class TopKAccumulator:
    """Tracks the top ``k`` rows per query among the candidate entries submitted from one shard.

    An entry is a distinct vector with the sorted ids of its rows. ``floors`` holds each query's minimum score for
    entering the top k. It is initialised from other shards' results and then updated to the k-th best local score.
    """

    def __init__(
        self,
        queries: pa.Table,
        entries: pa.Table,
        dimension: int,
        k: int,
        exclude_own: bool,
    ):
        self.queries = to_matrix(queries["vector"], dimension)
        self.vectors = to_matrix(entries["vector"], dimension)
        self.floors = queries["floor"].fill_null(-np.inf).to_numpy().copy()
        self.k = k
        self._keys = queries.select(["query", "query_id"])
        self._own_ids = queries["query_id"].to_numpy() if exclude_own else None
        self._entry_ids = pc.list_flatten(entries["ids"]).to_numpy()
        self._n_copies = pc.list_value_length(entries["ids"]).to_numpy()
        self._first_copy = sizes_to_offsets(self._n_copies)
        self._counts = np.zeros(len(queries), int)
        self._ids = np.zeros((len(queries), k), np.int64)
        self._scores = np.zeros(
            (len(queries), k), np.result_type(self.queries, self.vectors)
        )

    def offer(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> None:
        """Compute exact scores for the given (query, entry) index pairs and merge them into the top k."""
        if len(query_idx):
            for chunk in row_chunks(len(query_idx), max(self.vectors.shape[1], self.k)):
                self._offer_chunk(query_idx[chunk], entry_idx[chunk])

    def found(self) -> pa.Table:
        """Return the current top-k rows as ``query``, ``query_id``, ``id`` and ``score``."""
        query_idx, ranks = np.nonzero(np.arange(self.k) < self._counts[:, None])
        results = self._keys.take(query_idx).append_column(
            "id", [self._ids[query_idx, ranks]]
        )
        return results.append_column("score", [self._scores[query_idx, ranks]])

    def _offer_chunk(self, query_idx: np.ndarray, entry_idx: np.ndarray) -> None:
        # Duplicate vectors tie, so only their k smallest ids can qualify. Take k + 1 in case one is the query's own id.
        n_ids = np.minimum(self._n_copies[entry_idx], self.k + 1)
        scores = np.repeat(
            _inner_products(self.queries[query_idx], self.vectors[entry_idx]), n_ids
        )
        query_idx = np.repeat(query_idx, n_ids)
        ids = self._entry_ids[concat_ranges(self._first_copy[entry_idx], n_ids)]
        eligible = scores >= self.floors[query_idx]
        if self._own_ids is not None:
            eligible &= ids != self._own_ids[query_idx]
        self._merge(query_idx[eligible], ids[eligible], scores[eligible])

    def _merge(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_queries, n_new = np.unique(query_idx, return_counts=True)
        rows, ranks = np.nonzero(
            np.arange(self.k) < self._counts[updated_queries, None]
        )
        query_idx = np.concatenate([query_idx, updated_queries[rows]])
        ids = np.concatenate([ids, self._ids[updated_queries[rows], ranks]])
        scores = np.concatenate([scores, self._scores[updated_queries[rows], ranks]])

        totals = self._counts[updated_queries] + n_new
        self._counts[updated_queries] = counts = np.minimum(totals, self.k)
        top_idx = np.lexsort((ids, -scores, query_idx))[
            concat_ranges(sizes_to_offsets(totals)[:-1], counts)
        ]
        ranks = concat_ranges(np.zeros_like(counts), counts)
        (
            self._ids[query_idx[top_idx], ranks],
            self._scores[query_idx[top_idx], ranks],
        ) = (ids[top_idx], scores[top_idx])
        filled_queries = updated_queries[counts == self.k]
        self.floors[filled_queries] = self._scores[filled_queries, -1]


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products.

    Unlike a matrix product, this sums in a fixed order, so identical vectors get identical scores.
    """
    scores = (left * right).sum(axis=1)
    if (
        scores.dtype.kind == "i"
        and np.abs(np.einsum("ij,ij->i", left, right, dtype=float)).max() >= 2**63
    ):
        raise OverflowError(
            "An inner product does not fit a 64-bit integer: search these vectors as doubles"
        )
    return scores
