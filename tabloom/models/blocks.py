"""Blocks of binned rows, and the per-block partial sums that Spark reduces by key."""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle

from tabloom.models import forests, objectives
from tabloom.models.forests import (
    Tree,
    compute_histogram_indices,
    forest_histograms,
    assign_leaves,
    assign_leaf_slots,
    tree_histograms,
)
from tabloom.models.objectives import OBJECTIVES

# Pickle these modules by value, so executors need NumPy and PyArrow installed but not this package.
for _module in (forests, objectives, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)

BLOCK_ROWS = 2**17 - 1
# Bounded gradients are quantised to multiples of 2 ** -17. A block's row count and gradient sum then pack losslessly
# into the two halves of one double, so a single histogram gives both.
_UNITS, _HALF = 2.0**17, 2.0**18
# Below this row count, summing per tree is faster than finding the rows that trees have in common.
MIN_SHARED_ROWS = 2000
# A task creates fewer objects than this, while a worker's imported libraries hold several times as many.
MAX_TRACKED_OBJECTS = 50_000
# Just below the maximum of glibc's dynamic mmap threshold, which also controls how much freed memory it retains.
_ALLOCATOR_WARMUP_BYTES = 31 * 2**20

KeyedArrays = Iterator[tuple[tuple, np.ndarray]]
# (role, uncompressed size, compressed content, margins). Only the margins change between passes.
PackedBlock = tuple[str, int, bytes, Mapping[int, np.ndarray]]


@dataclass(frozen=True)
class Fit:
    """The state of one booster that is sent to tasks for the current pass.

    ``columns`` holds its feature indices into a block's bins. ``following`` is the next pass's state before any split.
    """

    number: int
    label: str
    columns: Sequence[int]
    objective: str
    start: float
    bagging_fraction: float
    seed: Sequence[int]
    trees: Sequence[Tree] = ()
    wanted: Mapping[int, Sequence[int]] = field(default_factory=dict)
    steps: Sequence[Sequence[float]] = ()
    following: "Fit | None" = None


@dataclass(frozen=True)
class Block:
    """Deduplicated rows of one role, with their duplicate counts and each booster's current margins."""

    role: str
    place: tuple[int, int]
    bins: np.ndarray
    copies: np.ndarray
    labels: Mapping[str, np.ndarray]
    margins: Mapping[int, np.ndarray] = field(default_factory=dict)

    def packed(self) -> PackedBlock:
        """Serialise and compress the block for caching in Spark."""
        content = pickle.dumps(
            (self.place, self.bins, self.copies, self.labels), pickle.HIGHEST_PROTOCOL
        )
        return (
            self.role,
            len(content),
            pa.compress(content, "lz4", asbytes=True),
            self.margins,
        )

    @classmethod
    def of(cls, packed: PackedBlock) -> Self:
        """Deserialise a block produced by :meth:`packed`."""
        role, size, content, margins = packed
        return cls(
            role,
            *pickle.loads(pa.decompress(content, size, "lz4", asbytes=True)),
            margins,
        )

    def seen_by(
        self, fit: Fit
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
        """Return one booster's bins, labels, margins and duplicate counts. Unlabelled rows get a count of zero."""
        label = self.labels[fit.label]
        is_missing = np.isnan(label)
        margin = self.margins.get(fit.number, np.broadcast_to(fit.start, len(label)))
        bins = [self.bins[column] for column in fit.columns]
        return (
            bins,
            np.where(is_missing, 0.0, label),
            margin,
            np.where(is_missing, 0.0, self.copies),
        )


def freeze_gc() -> None:
    """Exclude a Python worker's imported libraries from garbage collection.

    Workers run GC after every task, and traversing the library objects often takes longer than the block scan itself.
    """
    if len(gc.get_objects(generation=2)) > MAX_TRACKED_OBJECTS:
        gc.collect()
        gc.freeze()


def enable_memory_reuse() -> None:
    """Make a Python worker reuse memory across blocks instead of mapping new pages for each one.

    The allocator retains up to twice the largest allocation ever freed. This buffer is never touched, so it is cheap.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= n_rows:
            yield table[:n_rows]
            table = table[n_rows:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def pack_blocks(
    batches: Iterable[pa.RecordBatch],
    *,
    labels: Sequence[str],
    bin_type: np.dtype,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Split a partition of (role, bins as bytes, labels, duplicate count) rows into packed blocks without margins."""
    for chunk_idx, chunk in enumerate(_rebatch(batches, block_rows)):
        position = TaskContext.get().partitionId(), chunk_idx
        for role in pc.unique(chunk[0]).to_pylist():
            _, bins, *label_arrays, raw_counts = chunk.filter(
                pc.equal(chunk[0], role)
            ).columns
            matrix = np.frombuffer(b"".join(bins.to_numpy()), bin_type).reshape(
                len(raw_counts), -1
            )
            values_by_label = {
                label: array.to_numpy()
                for label, array in zip(labels, label_arrays, strict=True)
            }
            counts = raw_counts.to_numpy().astype(
                np.min_scalar_type(pc.max(raw_counts).as_py())
            )
            *packed, _ = Block(
                role, position, matrix.T.copy(), counts, values_by_label
            ).packed()
            yield pa.record_batch(
                [[value] for value in packed], ["role", "size", "content"]
            )


def _draw_sample_mask(
    rng: np.random.Generator, n_rows: int, fraction: float
) -> np.ndarray:
    """Return a Bernoulli sample mask. Compares 24 raw random bits per row, skipping the conversion to float."""
    bits = (
        rng.bit_generator.random_raw((n_rows + 1) // 2)
        .astype("<u8", copy=False)
        .view("<u4")[:n_rows]
    )
    return bits <= math.ceil(np.float32(fraction) * 2**24) * 2**8 - 1


def _pack_histogram_weights(
    gradient: np.ndarray, n_rows: float, *, bounded: bool
) -> np.ndarray:
    """Return per-row count and gradient weights, packed into one double if both sums over ``n_rows`` rows fit."""
    if bounded:
        gradient = np.rint(gradient * _UNITS) / _UNITS
    return np.array(
        [gradient + _HALF]
        if bounded and n_rows < _HALF / 2
        else [np.ones(len(gradient)), gradient]
    )


def _unpack_histograms(sums: np.ndarray) -> np.ndarray:
    """Split histograms built from :func:`_pack_histogram_weights` into row counts and gradient sums."""
    if sums.shape[1] == 2:
        return sums
    n_rows = np.rint(sums / _HALF)
    return np.hstack([n_rows, sums - n_rows * _HALF])


def _sum_by_key(sums: KeyedArrays) -> dict[tuple, np.ndarray]:
    totals = {}
    for key, values in sums:
        totals[key] = totals[key] + values if key in totals else values
    return totals


def narrow_totals(sums: KeyedArrays) -> KeyedArrays:
    """Sum by key, downcasting totals to float32 to halve their size where that is lossless (e.g. counts)."""
    totals = _sum_by_key(sums)
    for key in list(totals):
        total = totals.pop(key)
        with np.errstate(over="ignore"):
            downcast = total.astype(np.float32)
        yield key, downcast if np.array_equal(downcast, total) else total


def histograms(block: Block, fit: Fit, *, n_bins: int) -> KeyedArrays:
    """Yield sampled row counts and gradient sums by feature and bin for each tree's requested leaves.

    Unique rows are aggregated for several trees at once. Duplicated rows have a different weight in each tree, so they
    are aggregated per tree.
    """
    objective = OBJECTIVES[fit.objective]
    bins, label, margin, counts = block.seen_by(fit)
    gradient = objective.direction(label, margin)
    is_shared = counts == 1
    is_shared &= np.count_nonzero(is_shared) >= MIN_SHARED_ROWS
    unshared_rows = np.flatnonzero((counts > 0) & ~is_shared)
    histogram_indices = compute_histogram_indices(
        np.array([column.take(unshared_rows) for column in bins]), n_bins
    )
    unit_weights = _pack_histogram_weights(
        gradient[unshared_rows], counts[unshared_rows].sum(), bounded=objective.bounded
    )
    duplicate_rows = np.flatnonzero(counts[unshared_rows] > 1)
    duplicate_counts = counts[counts > 1].astype(np.int64)
    sampled_slots, totals = [], []
    for tree_idx, leaves in fit.wanted.items():
        rng = np.random.default_rng([*fit.seed, tree_idx + 1, *block.place])
        slots = assign_leaf_slots(bins, fit.trees[tree_idx], leaves)
        is_sampled = _draw_sample_mask(rng, len(counts), fit.bagging_fraction)
        bag_counts = is_sampled[unshared_rows].astype(np.int64)
        bag_counts[duplicate_rows] = rng.binomial(
            duplicate_counts, fit.bagging_fraction
        )
        sums = tree_histograms(
            histogram_indices,
            slots[unshared_rows] * (bag_counts > 0),
            len(leaves),
            unit_weights * bag_counts,
            n_bins,
        )
        totals.append(_unpack_histograms(sums))
        sampled_slots.append(slots * (is_shared & is_sampled).view(np.uint8))
    if n_shared := np.count_nonzero(is_shared):
        weights = _pack_histogram_weights(gradient, n_shared, bounded=objective.bounded)
        n_slots = list(map(len, fit.wanted.values()))
        shared_histograms = forest_histograms(
            bins, sampled_slots, n_slots, weights, n_bins
        )
        totals = map(np.add, map(_unpack_histograms, shared_histograms), totals)
    for tree_idx, sums in zip(fit.wanted, totals, strict=True):
        yield (fit.number, tree_idx), sums


def leaf_sums(block: Block, fit: Fit) -> KeyedArrays:
    """Yield the sums used to compute the new trees' leaf values, over all rows regardless of bagging."""
    bins, *values = block.seen_by(fit)
    leaf_assignments = (
        (assign_leaves(bins, tree), len(tree) + 1) for tree in fit.trees
    )
    for name, sums in (
        OBJECTIVES[fit.objective].leaf_sums(*values, leaf_assignments).items()
    ):
        yield (fit.number, name), sums


def iter_staged_margins(
    bins: Sequence[np.ndarray],
    margin: np.ndarray | float,
    trees: Sequence[Tree],
    steps: Sequence[Sequence[float]],
) -> Iterator[np.ndarray]:
    """Yield the cumulative margins after each tree."""
    for tree, leaf_values in zip(trees, steps, strict=True):
        margin = margin + np.take(leaf_values, assign_leaves(bins, tree))
        yield margin


def advanced(block: Block, fits: Sequence[Fit]) -> Block:
    """Return the block with margins updated by these boosters' new trees. Other boosters' margins are dropped."""
    margins = {}
    for fit in fits:
        bins, _, margin, _ = block.seen_by(fit)
        for staged_margin in iter_staged_margins(bins, margin, fit.trees, fit.steps):
            margins[fit.number] = staged_margin
    return replace(block, margins=margins)


class InMemoryBlocks:
    """Blocks held in one task's memory for repeated scans, used when the deduplicated rows fit in one partition."""

    def __init__(self, partition: Iterable[PackedBlock], training_role: str):
        self._blocks = list(map(Block.of, partition))
        self._training_role = training_role

    def totals(
        self,
        func: Callable[[Block, Fit], KeyedArrays],
        fits: Sequence[Fit],
        *,
        training: bool,
    ) -> dict:
        """Apply ``func`` to either the training or the non-training blocks for each fit, and sum the results by key."""
        blocks = [
            block
            for block in self._blocks
            if (block.role == self._training_role) == training
        ]
        return _sum_by_key(
            sums for block in blocks for fit in fits for sums in func(block, fit)
        )

    def advance(self, fits: Sequence[Fit]) -> None:
        """Update the margins with the new trees."""
        self._blocks = [advanced(block, fits) for block in self._blocks]


def measure_sums(block: Block, fit: Fit) -> KeyedArrays:
    """Yield the sum and row count of each evaluation metric after each new tree."""
    bins, label, margin, counts = block.seen_by(fit)
    if n_rows := counts.sum():
        for tree_idx, staged_margin in enumerate(
            iter_staged_margins(bins, margin, fit.trees, fit.steps)
        ):
            for name, metric in OBJECTIVES[fit.objective].measures.items():
                total = (counts * metric(label, staged_margin)).sum()
                yield (fit.number, f"{block.role}_{name}", tree_idx), np.array(
                    [total, n_rows]
                )


def measures_and_roots(
    block: Block, fit: Fit, *, n_bins: int, training_role: str
) -> KeyedArrays:
    """Yield the next pass's root :func:`histograms` for training blocks, and :func:`measure_sums` for other blocks."""
    if block.role != training_role:
        yield from measure_sums(block, fit)
    elif fit.following.wanted:
        yield from histograms(advanced(block, [fit]), fit.following, n_bins=n_bins)


def margin_quantiles(block: Block, fit: Fit, *, n_slices: int) -> KeyedArrays:
    """Yield the row count and count-weighted margin quantiles after each new tree, for averaging across blocks."""
    bins, _, margin, _ = block.seen_by(fit)
    sample = slice(None, None, len(margin) // (100 * n_slices) + 1)
    for tree_idx, staged_margin in enumerate(
        iter_staged_margins(
            [column[sample] for column in bins], margin[sample], fit.trees, fit.steps
        )
    ):
        yield (fit.number, tree_idx), len(margin) * np.append(
            1, np.quantile(staged_margin, np.arange(1, n_slices) / n_slices)
        )


def margin_slices(
    block: Block, fit: Fit, *, edges: Mapping[tuple, np.ndarray]
) -> Iterator[tuple[tuple, tuple]]:
    """Yield the margins and duplicate counts of negative and positive rows for each new tree and margin range."""
    bins, label, margin, counts = block.seen_by(fit)
    rows_by_class = [
        np.flatnonzero((label == value) & (counts > 0)) for value in (0, 1)
    ]
    for tree_idx, staged_margin in enumerate(
        iter_staged_margins(bins, margin, fit.trees, fit.steps) if counts.any() else ()
    ):
        parts = []
        for rows in rows_by_class:
            sorted_rows = rows[staged_margin[rows].argsort()]
            split_points = np.searchsorted(
                staged_margin[sorted_rows], edges.get((fit.number, tree_idx), [])
            )
            parts += np.split(staged_margin[sorted_rows], split_points), np.split(
                block.copies[sorted_rows], split_points
            )
        for slice_idx, margin_slice in enumerate(zip(*parts)):
            yield (fit.number, f"{block.role}_auc", tree_idx, slice_idx), margin_slice


def pairs_won(pieces: Iterable[tuple]) -> tuple[float, float, float]:
    """Count the negatives, positives and concordant pairs in one margin range for AUC. Ties count as half."""
    neg_margins, neg_counts, pos_margins, pos_counts = map(np.concatenate, zip(*pieces))
    order = neg_margins.argsort(kind="stable")
    neg_margins = neg_margins[order]
    neg_cumsum = np.append(0, neg_counts[order].cumsum(dtype=float))
    n_concordant = (
        neg_cumsum[np.searchsorted(neg_margins, pos_margins, "left")]
        + neg_cumsum[np.searchsorted(neg_margins, pos_margins, "right")]
    ) / 2
    return (
        float(neg_cumsum[-1]),
        float(pos_counts.sum()),
        float((n_concordant * pos_counts).sum()),
    )
