"""Pack chunks into as few sequences as possible using an island-model genetic algorithm.

Chunks shorter than a full sequence are hash-partitioned into pools of bounded size. Each pool is evolved on several
islands, with one Spark group per island. Each epoch is a stage, and the shuffle between epochs migrates a copy of each
island's elite to the next island in its ring. The search uses only lengths and bin ids. All randomness is seeded by
pool, island and epoch, so a retried task produces the same packings.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    raise_error,
    row_number,
    sequence,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
)

from tabloom.functions.keys import seeded_hash
from tabloom.llm.batches import repartition_by_workload
from tabloom.llm.packing.genetic import Island
from tabloom.operators.splits import SEED
from tabloom.sources.storage import stage


@dataclass(frozen=True)
class PackingSettings:
    """Search parameters. Each pool may leave one sequence partly empty, so larger pools waste less but take longer."""

    pool_pieces: int = 16_384
    n_islands: int = 3
    n_epochs: int = 3
    population: int = 4
    children_per_epoch: int = 30
    seed: int = SEED


def _run_epoch(
    packings: DataFrame,
    epoch: int,
    n_pools: int,
    capacity: int,
    settings: PackingSettings,
) -> DataFrame:
    """Evolve every island and return one row per packing. Only elite rows have ``n_bins`` and ``lengths`` set."""

    def evolve_island(key: tuple, group: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [settings.seed, epoch, *(value.as_py() for value in key)]
        )
        island = Island(
            group["lengths"].drop_null()[0].values.to_numpy(), capacity, rng
        )
        parents = [
            bins.values.to_numpy() for bins in group["bins"].drop_null()
        ] or island.founders(settings.population)
        # Row order is nondeterministic, so sort to break ties between equally fit packings consistently.
        parents.sort(key=np.ndarray.tobytes)
        elite, *others = island.evolve(
            parents, settings.population, settings.children_per_epoch
        )
        nulls = [None] * len(others)
        key_columns = {
            name: pa.repeat(value, 1 + len(others))
            for name, value in zip(["pool", "island"], key)
        }
        elite_columns = {
            "lengths": [island.lengths, *nulls],
            "n_bins": [int(elite.max()) + 1, *nulls],
        }
        return pa.table({**key_columns, "bins": [elite, *others], **elite_columns})

    islands = repartition_by_workload(
        packings, n_pools * settings.n_islands, "pool", "island"
    ).groupBy("pool", "island")
    return islands.applyInArrow(
        evolve_island,
        "pool bigint, island int, bins array<int>, lengths array<int>, n_bins bigint",
    )


def _migrate_elites(packings: DataFrame, n_islands: int) -> DataFrame:
    """Copy each elite to the next island."""
    current_island = col("island")
    next_island = (col("island") + 1) % n_islands
    destinations = when(
        col("n_bins").isNotNull(), array(current_island, next_island)
    ).otherwise(array(current_island))
    return packings.withColumn("island", explode(destinations))


def _optimise_bin_assignments(
    items: DataFrame, n_pools: int, capacity: int, settings: PackingSettings
) -> DataFrame:
    """Return the ``bin`` for each ``pool`` and ``slot``, where a slot is an item's index in its pool, sorted by length."""
    pools = items.groupBy("pool").agg(
        sort_array(collect_list("length")).alias("lengths")
    )
    packings = pools.withColumn(
        "island", explode(sequence(lit(0), lit(settings.n_islands - 1)))
    )
    packings = _run_epoch(
        packings.withColumn("bins", lit(None).cast("array<int>")),
        0,
        n_pools,
        capacity,
        settings,
    )
    for epoch in range(1, settings.n_epochs):
        packings = _run_epoch(
            _migrate_elites(packings, settings.n_islands),
            epoch,
            n_pools,
            capacity,
            settings,
        )
    elites = packings.filter(col("n_bins").isNotNull())
    best_packings = elites.groupBy("pool").agg(
        min_by("bins", struct("n_bins", "island")).alias("bins")
    )
    return best_packings.select("pool", posexplode("bins").alias("slot", "bin"))


def pack_sequences(
    chunks: DataFrame, capacity: int, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset``, contiguous from 0 in its sequence.

    No sequence exceeds ``capacity``, and a longer chunk fails the job. A null or negative length is treated as 0.
    Every row is packed, including duplicates. Input columns are preserved, except that existing columns with the output
    names are overwritten. Empty input produces empty output. The result is deterministic for the same input partitions
    and settings.
    """
    length_error = raise_error(
        lit(f"A piece is longer than the capacity of {capacity}")
    )
    length = (
        when(col("length") > capacity, length_error)
        .otherwise(greatest("length", lit(0)))
        .cast("int")
    )
    columns = {
        "piece": struct("*"),
        "length": length,
        "row": monotonically_increasing_id(),
    }
    staged = stage(
        chunks.drop("sequence_id", "offset").select(
            [value.alias(name) for name, value in columns.items()]
        )
    )
    full_chunks = staged.filter(col("length") == capacity)
    items = staged.filter(col("length") < capacity)

    n_pools = max(1, math.ceil(items.count() / settings.pool_pieces))
    items = items.withColumn(
        "pool", pmod(seeded_hash(settings.seed, "row"), lit(n_pools))
    )
    ranked = items.withColumn(
        "slot",
        row_number().over(Window.partitionBy("pool").orderBy("length", "row")) - 1,
    )
    binned = ranked.join(
        _optimise_bin_assignments(items, n_pools, capacity, settings), ["pool", "slot"]
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("pool", "bin").orderBy(desc("slot"))
    )

    # Bin-packed sequences get even ids, and sequences of a single full-length chunk get odd ids.
    packed_partial = binned.select(
        "piece", 2 * (shiftleft("pool", 32) + col("bin")), end_offset - col("length")
    )
    packed_full = full_chunks.select("piece", 2 * col("row") + 1, lit(0))
    return (
        packed_partial.union(packed_full)
        .toDF("piece", "sequence_id", "offset")
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence, with concatenated ``token_ids`` and each document's span."""
    chunks = sort_array(collect_list(struct("offset", "length", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate(
            "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("token_ids"),
        transform("pieces", lambda chunk: chunk.dropFields("token_ids")).alias(
            "documents"
        ),
    )
