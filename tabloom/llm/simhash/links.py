"""Link fingerprints within a Hamming radius of each other, without an all-pairs comparison.

The 64 bits are split into blocks. Fingerprints that differ in at most r bits differ in at most r blocks, so they are
equal under one of a few bit masks (Manku, Jain and Das Sarma, 2007). For each mask, fingerprints are hashed into
buckets by masked value. Oversized buckets, such as those caused by large near-duplicate clusters, are sharded.

Each shard builds BK-trees and probes them with its own fingerprints. In a split bucket, the other shards must also
probe those trees. The trees are broadcast if their measured size allows, and otherwise replicated by a shuffle.
"""

import math
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tabloom.llm.batches import repartition_by_workload
from tabloom.llm.simhash.bk_tree import BKForest
from tabloom.operators.joins import broadcast_if_small
from tabloom.sources.storage import Stager

SHARD_FINGERPRINTS = 8192

# Masks are widened, which also increases their number, until the average tree has at most this many nodes.
_MEAN_TREE_NODES = 64
_MAX_KEY_BLOCKS = 3
_NODE_BYTES = 16


def build_block_masks(radius: int, n_fingerprints: int) -> list[int]:
    """Return signed 64-bit masks such that any two fingerprints within ``radius`` are equal under at least one."""
    for n_key_blocks in range(1, _MAX_KEY_BLOCKS + 1):
        n_blocks = radius + n_key_blocks
        if n_fingerprints <= _MEAN_TREE_NODES * 2 ** (64 * n_key_blocks // n_blocks):
            break
    blocks = [
        2**end - 2**start
        for start, end in pairwise(64 * i // n_blocks for i in range(n_blocks + 1))
    ]
    return (
        np.array(
            [sum(key_blocks) for key_blocks in combinations(blocks, n_key_blocks)],
            np.uint64,
        )
        .view(np.int64)
        .tolist()
    )


def _shard_fingerprints(
    fingerprints: DataFrame, radius: int, shard_size: int, stage_temp: Stager
) -> DataFrame:
    """Group distinct fingerprints by ``mask``, ``bucket`` and ``shard``, including each bucket's ``n_shards``."""
    n_fingerprints = fingerprints.count()
    masks = array(
        *[
            lit(mask).cast("bigint")
            for mask in build_block_masks(radius, n_fingerprints)
        ]
    )
    n_buckets = math.ceil(16 * (n_fingerprints + 1) / shard_size)
    bucket = pmod(xxhash64(col("fingerprint").bitwiseAND(col("mask"))), lit(n_buckets))
    entries = fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn("bucket", bucket)

    shard_counts = entries.groupBy("mask", "bucket").agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    split_buckets = broadcast_if_small(
        stage_temp(shard_counts.filter(col("n_shards") > 1))
    )
    entries = entries.join(split_buckets, ["mask", "bucket"], "left").fillna(
        {"n_shards": 1}
    )
    shards = entries.groupBy(
        "mask",
        "bucket",
        "n_shards",
        pmod(xxhash64("fingerprint"), "n_shards").alias("shard"),
    )
    return shards.agg(collect_list("fingerprint").alias("fingerprints"))


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    stage_temp: Stager,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return edges with the same connected components as the graph of all pairs within ``radius``.

    The input must be a materialized table of distinct ``fingerprint`` values.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"The radius must lie between 0 and 31 bits, not {radius}")

    @arrow_udf("struct<values: array<bigint>, edges: array<bigint>>")
    def build_forests(shards: pa.Array, masks: pa.Array) -> pa.Array:
        forests = [
            BKForest.grow(shard.values.to_numpy(), mask.as_py())
            for shard, mask in zip(shards, masks)
        ]
        return pa.array(
            [{"values": forest.values, "edges": forest.edges} for forest in forests]
        )

    @arrow_udf("struct<a: array<bigint>, b: array<bigint>>")
    def search_forests(trees: pa.Array, masks: pa.Array, shards: pa.Array) -> pa.Array:
        links = []
        for tree, mask, shard in zip(trees, masks, shards):
            forest = BKForest(
                mask.as_py(),
                tree["values"].values.to_numpy(),
                tree["edges"].values.to_numpy(),
            )
            links.append(dict(zip("ab", forest.links(shard.values.to_numpy(), radius))))
        return pa.array(links)

    shards = _shard_fingerprints(fingerprints, radius, shard_size, stage_temp)
    forests = stage_temp(
        shards.withColumn("trees", build_forests("fingerprints", "mask")).drop(
            "fingerprints"
        )
    )
    probes = col("trees.values").alias("probes")
    shard_pairs = forests.select("trees", "mask", probes)

    split_forests = forests.filter(col("n_shards") > 1)
    n_nodes, n_cross_shard_pairs = split_forests.agg(
        F.sum(size("trees.values")), F.sum("shard")
    ).first()
    if n_cross_shard_pairs:
        probe_side = split_forests.withColumn(
            "host", explode(sequence(lit(0), "shard"))
        ).filter("host < shard")
        probe_side = repartition_by_workload(
            probe_side.select("mask", "bucket", "host", probes), n_cross_shard_pairs
        )
        build_side = broadcast_if_small(
            split_forests.withColumnRenamed("shard", "host"), _NODE_BYTES * n_nodes
        )
        shard_pairs = shard_pairs.union(
            probe_side.join(build_side, ["mask", "bucket", "host"]).select(
                *shard_pairs.columns
            )
        )

    links = shard_pairs.select(search_forests("trees", "mask", "probes").alias("links"))
    return links.select(inline(arrays_zip("links.a", "links.b")))
