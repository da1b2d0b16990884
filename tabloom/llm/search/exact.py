"""Exact top-k inner product search using a distributed M-tree.

The root page holds one routing point and covering radius per region and is sent to every task. Below it, each shard
is a separate M-tree, stored as a table with one row per page entry.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.m_tree import LEAF, DISTANCE_TOLERANCE, BestFirstSearch, MTree
from tabloom.llm.search.shards import BLOCK_QUERIES, SHARD_ROWS, ShardedIndex
from tabloom.llm.search.vectors import (
    VectorSummary,
    to_matrix,
    cosine_to_euclidean,
    augment_to_unit_sphere,
    find_nearest_centroid,
    safe_norms,
    filter_valid_vectors,
)
from tabloom.operators.splits import SEED

# Sample rows needed to estimate a region's size.
_SAMPLE_ROWS_PER_REGION = 16


@dataclass(frozen=True)
class MTreeSettings:
    """M-tree layout settings, which affect performance but never the results.

    The regions' routing points are sampled from at most ``sample_rows`` rows, with at most one per 16 sampled rows.
    """

    page_size: int = 128
    shard_rows: int = SHARD_ROWS
    sample_rows: int = 32_768
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.page_size < 2:
            raise ValueError(
                f"A page must hold at least 2 entries, not {self.page_size}"
            )


@dataclass(frozen=True)
class _MTreeSearchMethod:
    """Routes vectors and queries to regions, and builds and searches each shard's M-tree."""

    routing_points: np.ndarray
    covering_radii: np.ndarray
    max_norm: float
    settings: MTreeSettings

    entry_schema = "page bigint, child bigint, radius double, parent_distance double, region_distance double"

    @property
    def dimension(self) -> int:
        return self.routing_points.shape[1] - 1

    @property
    def n_regions(self) -> int:
        return len(self.routing_points)

    def region_of(self, vectors: np.ndarray) -> np.ndarray:
        return find_nearest_centroid(
            augment_to_unit_sphere(vectors, self.max_norm), self.routing_points
        )

    def home_of(self, queries: np.ndarray) -> np.ndarray:
        return find_nearest_centroid(queries, self.routing_points[:, :-1])

    def worth_visiting(
        self, queries: np.ndarray, score_thresholds: np.ndarray
    ) -> np.ndarray:
        query_norms = safe_norms(queries)[:, None]
        distances = cosine_to_euclidean(
            queries / query_norms @ self.routing_points[:, :-1].T
        )
        return (
            distances - self.covering_radii
            <= cosine_to_euclidean(
                score_thresholds[:, None] / (query_norms * self.max_norm)
            )
            + DISTANCE_TOLERANCE
        )

    def arrange(self, region: int, entries: pa.Table) -> pa.Table:
        points = augment_to_unit_sphere(
            to_matrix(entries["vector"], self.dimension), self.max_norm
        )
        tree, point_idx = MTree.bulk_load(
            points, self.settings.page_size, np.random.default_rng(self.settings.seed)
        )
        entries = entries.take(point_idx)
        ids = pc.if_else(
            tree.child == LEAF, entries["ids"], pa.scalar([], entries["ids"].type)
        )
        distances = cosine_to_euclidean(points[point_idx] @ self.routing_points[region])
        return pa.table(
            {
                "vector": entries["vector"],
                "ids": ids,
                **tree._asdict(),
                "region_distance": distances,
            }
        )

    def scan(self, entries: pa.Table, top_k: TopKAccumulator) -> None:
        tree = MTree(*(entries[name].to_numpy() for name in MTree._fields))
        BestFirstSearch(tree, top_k, self.max_norm).run()


def build_m_tree(
    vectors: DataFrame, settings: MTreeSettings = MTreeSettings()
) -> ShardedIndex:
    """Build an M-tree index for exact search on the output of :func:`filter_valid_vectors`."""
    summary = VectorSummary.of(vectors, settings.sample_rows, settings.seed)
    target_regions = min(
        2 * summary.n_rows / settings.shard_rows,
        len(summary.sample) / _SAMPLE_ROWS_PER_REGION,
    )
    routing_vectors = (
        np.unique(summary.sample[: math.ceil(target_regions)], axis=0)
        if target_regions
        else np.zeros((1, summary.dimension))
    )
    method = _MTreeSearchMethod(
        augment_to_unit_sphere(routing_vectors, summary.max_norm),
        np.full(len(routing_vectors), np.inf),
        summary.max_norm,
        settings,
    )
    index = ShardedIndex.build(vectors, summary, method, settings.shard_rows)

    radius_by_region = dict(
        index.entries.groupBy("region").agg(F.max("region_distance")).collect()
    )
    covering_radii = np.array(
        [radius_by_region.get(region, 0.0) for region in range(method.n_regions)]
    )
    return replace(index, method=replace(method, covering_radii=covering_radii))


def exact_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own: bool = True,
    settings: MTreeSettings = MTreeSettings(),
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the top ``k`` rows by inner product per query as ``query_id``, ``rank``, the id column and ``score``.

    Scores are exact 64-bit integers for integer vectors and doubles otherwise. Ties are broken by ascending id, and a
    query with fewer than ``k`` candidates returns all of them. If ``exclude_own`` is set, rows with the same id as the
    query are excluded from its results.

    Rows and queries are dropped if the id or vector is null, or any component is null, NaN or infinite. Short and empty
    vectors are zero-padded. Rows are deduplicated, but duplicate queries each get their own results. Other columns are
    ignored, and empty input returns an empty result.
    """
    index = build_m_tree(filter_valid_vectors(rows, id_column, vector_column), settings)
    valid_queries = filter_valid_vectors(queries, id_column, vector_column)
    results = index.search(
        valid_queries, k, exclude_own=exclude_own, block_queries=block_queries
    )
    return results.withColumnRenamed("id", id_column)
