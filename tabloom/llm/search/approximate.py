"""Approximate top-k inner product search using an inverted file (IVF) index with early abandoning.

Each vector is assigned to the inverted list of its nearest k-means centroid. Lists store rotated vectors, with one
table column per block of dimensions. A query probes the lists of its nearest centroids. The number of probes is
calibrated on a sample to reach the target recall: clustered data needs few lists, while unclustered data needs most.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, exists, lit, zeroifnull

from tabloom.llm.search.dimension_scan import DimensionScan, random_rotation
from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.shards import BLOCK_QUERIES, SHARD_ROWS, ShardedIndex
from tabloom.llm.search.vectors import (
    VectorSummary,
    to_list_array,
    to_matrix,
    augment_to_unit_sphere,
    find_nearest_centroid,
    safe_norms,
    row_chunks,
    filter_valid_vectors,
)
from tabloom.operators.splits import SEED

_SAMPLE_ROWS_PER_LIST = 32
_K_MEANS_STEPS = 10
_CALIBRATION_QUERIES = 256


@dataclass(frozen=True)
class IvfSettings:
    """Settings that control the IVF index's trade-off between search cost and recall.

    The centroids and the number of probes are fitted on at most ``sample_rows`` rows, which also caps the number of
    lists at ``sample_rows / 32``. The probed lists contain a ``target_recall`` fraction of the true neighbours in that
    sample. Candidates are pruned after each block of about ``block_width`` dimensions, and ``caution`` is the pruning
    test's safety margin in standard units.
    """

    target_recall: float = 0.97
    block_width: int = 16
    caution: float = 2.1
    shard_rows: int = SHARD_ROWS
    sample_rows: int = 32_768
    seed: int = SEED


def _fit_centroids(vectors: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first ``n_lists`` rows."""
    unit_vectors = vectors / safe_norms(vectors)[:, None]
    centroids = np.unique(unit_vectors[:n_lists], axis=0)
    for _ in range(_K_MEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroid(unit_vectors, centroids), unit_vectors)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), sums / safe_norms(sums)[:, None], centroids
        )
    return centroids


def _estimate_n_probes(
    queries: np.ndarray,
    vectors: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
) -> int:
    """Estimate how many of the nearest lists must be probed to reach the given top-k ``recall``."""
    list_ids = find_nearest_centroid(vectors, centroids)
    k = min(k, len(vectors))
    probe_ranks = []
    for chunk in row_chunks(len(queries), len(vectors)):
        neighbours = np.argpartition(queries[chunk] @ vectors.T, -k, axis=1)[:, -k:]
        list_ranks = (-queries[chunk] @ centroids.T).argsort(axis=1).argsort(axis=1)
        probe_ranks.append(np.take_along_axis(list_ranks, list_ids[neighbours], axis=1))
    return int(np.quantile(np.concatenate(probe_ranks), recall, method="higher")) + 1


@dataclass(frozen=True)
class _IvfSearchMethod:
    """Routes vectors and queries to inverted lists, and builds and scans each shard's column blocks."""

    centres: np.ndarray
    n_probes: int
    rotation: np.ndarray
    settings: IvfSettings

    @property
    def dimension(self) -> int:
        return self.centres.shape[1]

    @property
    def n_regions(self) -> int:
        return len(self.centres)

    @property
    def entry_schema(self) -> str:
        return ", ".join(f"{name} array<float>" for name in self._block_names)

    @property
    def _block_names(self) -> list[str]:
        return [
            f"rotated_{i}"
            for i in range(math.ceil(self.dimension / self.settings.block_width))
        ]

    def _column_blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        return [
            block.astype(np.float32)
            for block in np.array_split(rotated, len(self._block_names), axis=1)
        ]

    def region_of(self, vectors: np.ndarray) -> np.ndarray:
        return find_nearest_centroid(vectors, self.centres)

    home_of = region_of

    def worth_visiting(
        self, queries: np.ndarray, score_thresholds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the nearest lists to probe for each query.

        A query with fewer than k results from its own list probes all lists, so its result is never short.
        """
        similarities = queries @ self.centres.T
        probe_cutoffs = np.partition(similarities, -self.n_probes, axis=1)[
            :, -self.n_probes
        ]
        return (similarities >= probe_cutoffs[:, None]) | np.isinf(score_thresholds)[
            :, None
        ]

    def arrange(self, region: int, entries: pa.Table) -> pa.Table:
        vectors = to_matrix(entries["vector"], self.dimension)
        rotated = (
            augment_to_unit_sphere(vectors, safe_norms(vectors).max()) @ self.rotation
        )
        for name, block in zip(self._block_names, self._column_blocks(rotated)):
            entries = entries.append_column(name, to_list_array(block))
        return entries

    def scan(self, entries: pa.Table, top_k: TopKAccumulator) -> None:
        query_norms = safe_norms(top_k.queries)
        query_blocks = self._column_blocks(
            top_k.queries / query_norms[:, None] @ self.rotation[:-1]
        )
        candidate_blocks = [
            pc.list_flatten(entries[name]).to_numpy().reshape(len(entries), -1)
            for name in self._block_names
        ]
        DimensionScan(query_blocks, candidate_blocks, self.settings.caution).run(
            top_k, query_norms * safe_norms(top_k.vectors).max()
        )


def build_ivf_index(
    vectors: DataFrame, k: int, settings: IvfSettings = IvfSettings()
) -> ShardedIndex:
    """Build an IVF index on the output of :func:`filter_valid_vectors`, calibrated to the target recall at ``k``."""
    summary = VectorSummary.of(vectors, settings.sample_rows, settings.seed)
    calibration, training = np.split(
        summary.sample, [min(_CALIBRATION_QUERIES, len(summary.sample) // 5)]
    )
    n_lists = min(
        math.isqrt(summary.n_rows) // 2, len(training) // _SAMPLE_ROWS_PER_LIST
    )
    centroids = np.zeros((1, summary.dimension))
    n_probes = 1
    if n_lists > 1:
        centroids = _fit_centroids(training, n_lists)
        # Duplicates match each other in the first list, so keeping them would underestimate the probes needed.
        deduplicated = np.unique(calibration, axis=0), np.unique(training, axis=0)
        n_probes = _estimate_n_probes(
            *deduplicated, centroids, k, settings.target_recall
        )
    method = _IvfSearchMethod(
        centroids,
        n_probes,
        random_rotation(summary.dimension + 1, settings.seed),
        settings,
    )
    return ShardedIndex.build(vectors, summary, method, settings.shard_rows)


def approximate_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own: bool = True,
    settings: IvfSettings = IvfSettings(),
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the approximate top ``k`` rows per query as ``query_id``, ``rank``, the id column and ``score``.

    The search may miss neighbours, but scores are always double-precision inner products of the original vectors.
    Ties are broken by ascending id, and a query with fewer than ``k`` candidates returns all of them. If
    ``exclude_own`` is set, rows with the same id as the query are excluded from its results.

    Rows and queries are dropped if the id is null, the vector is null, empty or zero, or any component is null, NaN or
    infinite. Short vectors are zero-padded. Rows are deduplicated, but duplicate queries each get their own results.
    Other columns are ignored, and empty input returns an empty result.
    """
    valid_rows, valid_queries = (
        filter_valid_vectors(df, id_column, vector_column).filter(
            exists("vector", lambda x: x != 0)
        )
        for df in (rows, queries)
    )
    index = build_ivf_index(valid_rows, k, settings)
    results = index.search(
        valid_queries, k, exclude_own=exclude_own, block_queries=block_queries
    )
    return results.withColumn("score", col("score").cast("double")).withColumnRenamed(
        "id", id_column
    )


def compute_recall(
    results: DataFrame, ground_truth: DataFrame, id_column: str = "vec_id"
) -> float | None:
    """Return the fraction of true neighbours present in ``results``, or ``None`` if ``ground_truth`` is empty."""
    hits = results.select("query_id", id_column, lit(1).alias("hit")).distinct()
    return (
        ground_truth.join(hits, ["query_id", id_column], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )
