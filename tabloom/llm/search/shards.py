"""Distributed sharded index shared by both vector search methods.

Vectors are spatially partitioned into a bounded number of regions. Each region is hash-partitioned by id into shards
of bounded size, so a skewed region just has more shards. A query first searches its home region, then uses the k-th
score found there as a lower bound when searching the other candidate regions. Queries are never broadcast: those
routed to a region are split into blocks, and each call searches one shard for one block.
"""

import json
import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, IntegralType

from tabloom.functions.literals import json_literal
from tabloom.llm.batches import sizes_to_offsets
from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.vectors import VectorSummary, to_matrix, row_chunks
from tabloom.sources.storage import scratch_tables, stage

SHARD_ROWS = 8192
BLOCK_QUERIES = 2048

_CELL_KEY_COLUMNS = ["region", "shard", "block"]


class SearchMethod(Protocol):
    """Indexing and search strategy. Its state is sent to every task, so it must not grow with the table."""

    dimension: int
    n_regions: int
    entry_schema: str

    def region_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the region that stores each vector."""

    def home_of(self, queries: np.ndarray) -> np.ndarray:
        """Return each query's home region, which is searched first."""

    def worth_visiting(self, queries: np.ndarray, min_scores: np.ndarray) -> np.ndarray:
        """Return a query-by-region mask of where to search for scores at or above each query's minimum."""

    def arrange(self, region: int, entries: pa.Table) -> pa.Table:
        """Index the ``vector`` and ``ids`` of one shard, adding the columns of ``entry_schema``."""

    def scan(self, entries: pa.Table, accumulator: TopKAccumulator) -> None:
        """Scan one shard and pass its top-k candidates to the accumulator."""


def _lookup_region_count(counts: Iterable[int]) -> Column:
    return json_literal(
        json.dumps([max(1, count) for count in counts]), ArrayType(IntegerType())
    )[col("region")]


def _hash_bucket(key: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(key), n_buckets).cast("int")


def _explode_buckets(n_buckets: Column) -> Column:
    return explode(sequence(lit(0), n_buckets - 1))


def _deduplicate_vectors(rows: pa.Table, dimension: int) -> pa.Table:
    """Return one row per distinct vector in a shard, with its sorted distinct ids."""
    _, first_indices, entry_indices = np.unique(
        to_matrix(rows["vector"], dimension),
        axis=0,
        return_index=True,
        return_inverse=True,
    )
    entry_indices, ids = np.unique(
        np.stack([entry_indices, rows["id"].to_numpy()]), axis=1
    )
    id_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(entry_indices)), ids
    )
    return pa.table({"vector": rows["vector"].take(first_indices), "ids": id_lists})


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top k rows per query with their ``rank``. Each task applies the limit locally before the shuffle."""
    window = Window.partitionBy("query").orderBy(desc("score"), "id")
    return candidates.withColumn("rank", row_number().over(window)).filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class ShardedIndex:
    """A materialized table of index entries and the method that built them, reusable across searches."""

    method: SearchMethod
    entries: DataFrame
    shards_per_region: list[int]

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        summary: VectorSummary,
        method: SearchMethod,
        shard_rows: int,
    ) -> Self:
        """Index every row in one shuffle. The sample is only used to estimate the shard count per region."""
        fractions = np.bincount(
            method.region_of(summary.sample), minlength=method.n_regions
        ) / max(len(summary.sample), 1)
        n_shards = [
            math.ceil(fraction * summary.n_rows / shard_rows)
            for fraction in fractions.clip(min=0.25 / len(fractions))
        ]

        @arrow_udf("int")
        def assign_region(batch: pa.Array) -> pa.Array:
            return pa.array(
                method.region_of(to_matrix(batch, method.dimension)), pa.int32()
            )

        def index_shard(key: tuple, rows: pa.Table) -> pa.Table:
            entries = method.arrange(
                key[0].as_py(), _deduplicate_vectors(rows, method.dimension)
            )
            for name, value in zip(["region", "shard"], key):
                entries = entries.append_column(name, pa.repeat(value, len(entries)))
            return entries.append_column(
                "position", [np.arange(len(entries), dtype=np.int32)]
            )

        with_region = vectors.withColumn("region", assign_region("vector"))
        shards = with_region.withColumn(
            "shard", _hash_bucket("id", _lookup_region_count(n_shards))
        ).groupBy("region", "shard")
        schema = f"""vector {dict(vectors.dtypes)["vector"]}, ids array<bigint>, {method.entry_schema},
            region int, shard int, position int"""
        return cls(method, stage(shards.applyInArrow(index_shard, schema)), n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        exclude_own: bool = True,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return the top k matches (``query_id``, ``rank``, ``id``, ``score``) for each query (``id``, ``vector``)."""
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        method = self.method

        @arrow_udf("int")
        def assign_home_region(batch: pa.Array) -> pa.Array:
            return pa.array(
                method.home_of(to_matrix(batch, method.dimension)), pa.int32()
            )

        @arrow_udf("array<int>")
        def find_candidate_regions(
            batch: pa.Array, min_score_batch: pa.Array
        ) -> pa.Array:
            vectors = to_matrix(batch, method.dimension)
            min_scores = min_score_batch.fill_null(-np.inf).to_numpy()
            region_lists = []
            for chunk in row_chunks(len(vectors), method.n_regions):
                is_candidate = method.worth_visiting(vectors[chunk], min_scores[chunk])
                region_lists.append(
                    pa.ListArray.from_arrays(
                        sizes_to_offsets(is_candidate.sum(axis=1)),
                        np.nonzero(is_candidate)[1],
                    )
                )
            return pa.concat_arrays(region_lists)

        def search_regions(routes: DataFrame) -> DataFrame:
            return self._visit(routes, k, exclude_own, block_queries)

        with scratch_tables(queries.sparkSession) as stage_temp:
            keyed_queries = queries.withColumnRenamed("id", "query_id").withColumn(
                "query", monotonically_increasing_id()
            )
            home_columns = {
                "regions": array(assign_home_region("vector")),
                "floor": lit(None).cast("double"),
            }
            home_routes = stage_temp(keyed_queries.withColumns(home_columns))
            home_matches = stage_temp(_select_top_k(search_regions(home_routes), k))

            min_scores = home_matches.filter(col("rank") == k).select(
                "query", col("score").cast("double").alias("floor")
            )
            with_min_score = home_routes.drop("floor").join(min_scores, "query", "left")
            other_regions = array_except(
                find_candidate_regions("vector", "floor"), "regions"
            )
            other_matches = search_regions(
                stage_temp(with_min_score.withColumn("regions", other_regions))
            )
            top_k = _select_top_k(
                home_matches.drop("rank").unionByName(other_matches), k
            )
            return stage(top_k.select("query_id", "rank", "id", "score"))

    def _visit(
        self, routes: DataFrame, k: int, exclude_own: bool, block_queries: int
    ) -> DataFrame:
        """Return up to k matches from every shard in each query's ``regions``."""
        method = self.method
        probes = routes.select(
            "query", "query_id", "vector", "floor", explode("regions").alias("region")
        )
        probe_counts = dict(probes.groupBy("region").count().collect())
        n_blocks = [
            math.ceil(probe_counts.get(region, 0) / block_queries)
            for region in range(method.n_regions)
        ]

        probes = probes.withColumn(
            "block", _hash_bucket("query", _lookup_region_count(n_blocks))
        )
        probes = probes.withColumn(
            "shard", _explode_buckets(_lookup_region_count(self.shards_per_region))
        )
        entries = self.entries.filter(col("region").isin(list(probe_counts)))
        entries = entries.withColumn(
            "block", _explode_buckets(_lookup_region_count(n_blocks))
        )

        def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("position")
            accumulator = TopKAccumulator(
                block, shard, method.dimension, k, exclude_own
            )
            if len(block) and len(shard):
                method.scan(shard, accumulator)
            return accumulator.found()

        is_integral = all(
            isinstance(df.schema["vector"].dataType.elementType, IntegralType)
            for df in (probes, entries)
        )
        schema = f"query bigint, query_id bigint, id bigint, score {'bigint' if is_integral else 'double'}"
        return (
            probes.groupBy(*_CELL_KEY_COLUMNS)
            .cogroup(entries.groupBy(*_CELL_KEY_COLUMNS))
            .applyInArrow(search_cell, schema)
        )
