"""Training data for tree models: binned once, cached in blocks, and scanned to aggregate statistics by key."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, floor, lit, pmod

from tabloom.models.blocks import (
    BLOCK_ROWS,
    Block,
    Fit,
    InMemoryBlocks,
    PackedBlock,
    advanced,
    freeze_gc,
    enable_memory_reuse,
    narrow_totals,
    pack_blocks,
)
from tabloom.models.forests import compute_bin_edges, get_bin_dtype, to_bins
from tabloom.operators.columns import named
from tabloom.operators.partitioning import DUPLICATE_COUNT_COLUMN
from tabloom.operators.splits import ROLE, TRAIN, is_train
from tabloom.sources.storage import CachedCheckpoint

BinEdges = Sequence[Sequence[float]]
BlockFunction = Callable[[Block, Fit], Iterator[tuple]]

# Approximate sample size for computing quantile bin edges, as in MLlib. Binning and training still use every row.
EDGE_SAMPLE_ROWS = 10_000
# An extra shuffle stage pays off only if it saves the driver from merging more than this many per-tree partial sums.
MAX_UNSHUFFLED_TREES = 160
# A checkpoint costs two jobs. After executor loss, blocks are recomputed by replaying trees since the last checkpoint.
PASSES_PER_CHECKPOINT = 8


def fit_bin_edges(
    train: DataFrame,
    encode: Callable[[DataFrame], DataFrame],
    n_rows: int,
    n_features: int,
    max_bins: int,
) -> list[list[float]]:
    """Compute bin edges for each feature in ``_features`` from rows sampled by ``_hash``, weighted by duplicate count.

    ``encode`` adds the ``_features`` column. It is expensive, so it is applied only to the sampled rows.
    """
    fraction = min(1.0, max(EDGE_SAMPLE_ROWS, max_bins**2) / max(n_rows, 1))
    weight = floor(count("*") * fraction + pmod("_hash", lit(2**40)) / 2**40).alias(
        "_weight"
    )
    sampled_hashes_df = train.groupBy("_hash").agg(weight).filter("_weight > 0")
    encoded_df = encode(train.join(broadcast(sampled_hashes_df), "_hash"))
    sample = encoded_df.select("_hash", "_weight", "_features").distinct().toArrow()
    values = (
        sample["_features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), n_features)
    )
    return [
        compute_bin_edges(column, sample["_weight"].to_numpy(), max_bins)
        for column in values.T
    ]


def count_bin_patterns(edges: BinEdges) -> int:
    """Return the number of possible bin combinations across all features."""
    return math.prod(len(feature_edges) + 1 for feature_edges in edges)


def _bin_and_count_rows(
    rows: DataFrame, labels: Sequence[str], edges: BinEdges
) -> DataFrame:
    """Return role, bins as bytes, labels and duplicate count, pre-aggregated within each batch before any shuffle."""
    label_columns = [f"_label{i}" for i in range(len(labels))]
    columns = [ROLE, "_bins", *label_columns, DUPLICATE_COUNT_COLUMN]

    def bin_and_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            role, features, *label_arrays = batch.columns
            bins = to_bins(
                features.flatten().to_numpy().reshape(len(batch), len(edges)), edges
            )
            row_type = pa.binary(len(edges) * bins.itemsize)
            buffer = pa.py_buffer(bins.T.tobytes())
            packed_bins = pa.Array.from_buffers(
                row_type, len(batch), [None, buffer]
            ).cast(pa.binary())
            groups = pa.table(
                [role, packed_bins, *label_arrays], columns[:-1]
            ).group_by(columns[:-1], use_threads=False)
            yield from groups.aggregate([([], "count_all")]).rename_columns(
                columns
            ).to_batches()

    schema = ", ".join(
        [
            f"{ROLE} string, _bins binary",
            *(f"{name} double" for name in label_columns),
            f"{DUPLICATE_COUNT_COLUMN} bigint",
        ]
    )
    return rows.select(
        ROLE, "_features", *[named(label).cast("double") for label in labels]
    ).mapInArrow(bin_and_count, schema)


class BinnedRows:
    """Rows with ``_features``, binned into blocks with a deterministic layout that depends only on their values.

    Rows are deduplicated on role, bins and labels, and stored with a count. Training rows sort first in each partition,
    so their blocks, and therefore each tree's bagging sample, are independent of the other rows.
    """

    def __init__(
        self, rows: DataFrame, labels: Sequence[str], edges: BinEdges, n_tasks: int
    ):
        counts_df = _bin_and_count_rows(rows, labels, edges)
        keys = counts_df.columns[:-1]
        deduplicated_df = (
            counts_df.repartition(n_tasks, *keys)
            .groupBy(*keys)
            .agg(F.sum(DUPLICATE_COUNT_COLUMN))
        )
        pack = partial(
            pack_blocks,
            labels=list(labels),
            bin_type=get_bin_dtype(edges),
            block_rows=BLOCK_ROWS,
        )
        sorted_df = deduplicated_df.sortWithinPartitions(~is_train(), *keys)
        blocks = sorted_df.mapInArrow(
            pack, "role string, size bigint, content binary"
        ).rdd
        self._saved = CachedCheckpoint(blocks.map(lambda packed: (*packed, {})))
        self._blocks = self._saved.items
        self._outdated = []
        self._n_passes = 0
        blocks.cleanShuffleDependencies()
        # Code is pickled by value. Cache it, as reserialising would take a significant part of each short job.
        self._pickled = lru_cache(maxsize=8)(
            lambda func: cloudpickle.dumps((Block, func))
        )

    def scan(
        self, func: BlockFunction, fits: Sequence[Fit], *, training: bool | None
    ) -> RDD:
        """Apply ``func`` to each block and fit. ``training`` selects training (True), other (False) or all (None) rows."""
        train_role = TRAIN
        pickled_code = self._pickled(func)

        def scan_partition(partition: Iterator[PackedBlock]) -> Iterator[tuple]:
            freeze_gc()
            enable_memory_reuse()
            block_cls, block_func = pickle.loads(pickled_code)
            for block in (
                block_cls.of(packed)
                for packed in partition
                if training in (None, packed[0] == train_role)
            ):
                for fit in fits:
                    yield from block_func(block, fit)

        return self._blocks.mapPartitions(scan_partition)

    def totals(
        self, func: BlockFunction, fits: Sequence[Fit], *, training: bool | None
    ) -> dict[tuple, np.ndarray]:
        """Sum the output of :meth:`scan` by key. The result size depends on the trees, not the row count."""
        partial_sums = self.scan(func, fits, training=training).mapPartitions(
            narrow_totals
        )
        n_tasks = partial_sums.getNumPartitions()
        add = partial(np.add, dtype=float)
        if (n_tasks - 1) * sum(len(fit.trees) for fit in fits) <= MAX_UNSHUFFLED_TREES:
            totals = partial_sums.reduceByKeyLocally(add)
        else:
            totals = collect_and_clean_shuffle(
                partial_sums.reduceByKey(add, math.isqrt(n_tasks)).mapPartitions(
                    narrow_totals
                )
            )
        self._drop_outdated()
        return {key: np.asarray(total, float) for key, total in totals.items()}

    def in_own_tasks(
        self, func: Callable[[int, InMemoryBlocks], object], n_tasks: int
    ) -> dict[int, object]:
        """Run ``func`` for each task index on its own replica of the blocks, which must be in a single partition."""
        train_role = TRAIN

        def run_task(replica: tuple[int, Iterable[PackedBlock]]) -> tuple[int, object]:
            freeze_gc()
            task_idx, partition = replica
            return task_idx, func(task_idx, InMemoryBlocks(partition, train_role))

        replicas = self._blocks.flatMap(lambda packed: enumerate([packed] * n_tasks))
        return collect_and_clean_shuffle(replicas.groupByKey(n_tasks).map(run_task))

    def advance(self, fits: Sequence[Fit]) -> None:
        """Update the margins with the new trees. Evaluated lazily by the next scan, unless a checkpoint is due."""
        pickled_code = self._pickled(advanced)

        def update_margins(partition: Iterator[PackedBlock]) -> Iterator[PackedBlock]:
            freeze_gc()
            enable_memory_reuse()
            block_cls, block_func = pickle.loads(pickled_code)
            return (
                (*packed[:-1], block_func(block_cls.of(packed), fits).margins)
                for packed in partition
            )

        self._outdated.append(self._blocks)
        self._blocks, self._n_passes = (
            self._blocks.mapPartitions(update_margins),
            self._n_passes + 1,
        )
        if self._n_passes % PASSES_PER_CHECKPOINT:
            self._blocks.persist(StorageLevel.MEMORY_AND_DISK)
        else:
            previous, self._saved = self._saved, CachedCheckpoint(self._blocks)
            previous.release()

    def _drop_outdated(self) -> None:
        while self._outdated:
            self._outdated.pop().unpersist()

    def release(self) -> None:
        """Unpersist the cached blocks and release the checkpoint."""
        self._drop_outdated()
        self._blocks.unpersist()
        self._saved.release()


def collect_and_clean_shuffle(pair_rdd: RDD) -> dict:
    """Collect a small pair RDD and delete its shuffle files, which would accumulate over thousands of short jobs."""
    results = pair_rdd.collectAsMap()
    pair_rdd.cleanShuffleDependencies()
    return results
