"""Tests for boosting on binned blocks: histograms, splits and metric curves against reference implementations."""

import gc
import platform
import subprocess
import sys
import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from tabloom.models import binning, blocks, boosting
from tabloom.models.binning import BinnedRows, fit_bin_edges
from tabloom.models.blocks import BLOCK_ROWS, Block, Fit, histograms, narrow_totals
from tabloom.models.boosting import (
    BoostedTrees,
    BoostingSettings,
    BoosterState,
    TreeData,
)
from tabloom.models.forests import (
    ForestBuilder,
    find_best_splits,
    compute_bin_edges,
    assign_leaves,
    to_bins,
)
from tests.support import pairwise_auc

FULL_SAMPLE_FIT = Fit(
    0,
    "y",
    [0, 1, 2],
    "squared",
    start=0.0,
    bagging_fraction=1.0,
    seed=[1],
    trees=[[]],
    wanted={0: [0]},
)


@pytest.fixture
def rows(spark):
    label_expr = "int(id % 7 + pmod(hash(id), 9) > 7) AS y"
    role_expr = "if(id % 5 = 0, 'valid', 'train') AS fold_role"
    return spark.range(3000).selectExpr(
        "id", "id % 7 AS a", "id % 23 AS b", label_expr, role_expr
    )


def brute_force_error(bins, label, depth, min_rows):
    """Return the squared error of a greedy tree built by evaluating every split at each node."""
    splits = (
        [column > threshold for column in bins for threshold in np.unique(column)]
        if depth
        else []
    )
    splits = [split for split in splits if min(split.sum(), (~split).sum()) >= min_rows]
    if not splits:
        return label.var() * len(label)
    best_split = min(
        splits,
        key=lambda split: sum(
            label[mask].var() * mask.sum() for mask in (split, ~split)
        ),
    )
    return sum(
        brute_force_error(bins[:, mask], label[mask], depth - 1, min_rows)
        for mask in (best_split, ~best_split)
    )


def test_tree_matches_brute_force_split_search():
    rng = np.random.default_rng(0)
    bins, label = rng.integers(0, 8, (3, 300), np.uint8), rng.normal(size=300)
    block = Block("train", (0, 0), bins, rng.integers(1, 4, 300), {"y": label})
    forest = ForestBuilder(1, 4, 15, 1.0, [1])
    while forest.wanted:
        ((_, sums),) = histograms(
            block,
            replace(FULL_SAMPLE_FIT, trees=forest.trees, wanted=forest.wanted),
            n_bins=8,
        )
        forest.split(sums)
    bins, label = bins.repeat(block.copies, axis=1), label.repeat(block.copies)
    leaves = assign_leaves(bins, forest.trees[0])
    error = sum(
        label[leaves == leaf].var() * (leaves == leaf).sum()
        for leaf in np.unique(leaves)
    )
    assert error == pytest.approx(brute_force_error(bins, label, 4, 15))
    assert sum(forest.gains[0]) == pytest.approx(label.var() * len(label) - error)


@pytest.mark.parametrize("copies", [1, 1000])
@pytest.mark.parametrize("sign", [1.0, -1.0])
def test_histogram_sums_are_exact_for_full_block_in_one_bin(sign, copies):
    bins = np.zeros((3, BLOCK_ROWS), np.uint8)
    labels = {"y": np.full(BLOCK_ROWS, sign)}
    block = Block("train", (0, 0), bins, np.full(BLOCK_ROWS, copies), labels)
    ((_, sums),) = histograms(
        block, replace(FULL_SAMPLE_FIT, objective="absolute"), n_bins=1
    )
    assert sums[0, :, 0, 0].tolist() == [
        copies * BLOCK_ROWS,
        sign * copies * BLOCK_ROWS,
    ]


def trace_forest_levels(block, objective, n_trees, depth, bagging_fraction):
    """Grow a forest on one block, yielding the ``Fit`` and per-tree histograms at each level."""
    forest = ForestBuilder(n_trees, depth, 1, 0.8, [1])
    columns = range(len(block.bins))
    while forest.wanted:
        fit = Fit(
            0,
            "y",
            columns,
            objective,
            0.0,
            bagging_fraction,
            [1],
            forest.trees,
            forest.wanted,
        )
        sums = [tree_sums for _, tree_sums in histograms(block, fit, n_bins=8)]
        yield fit, sums
        forest.split(np.concatenate(sums))


@pytest.fixture
def counted(monkeypatch):
    """Record the input size of every ``np.bincount`` call."""
    sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda indices, *args: sizes.append(len(indices)) or bincount(indices, *args),
    )
    return sizes


@pytest.mark.parametrize("min_shared_rows", [1, BLOCK_ROWS])
@pytest.mark.parametrize(
    "objective, share",
    [("absolute", 0.7), ("squared", 0.896), ("squared", 1.0), ("absolute", 0)],
)
def test_histograms_use_per_tree_bagging_sample_and_leaves(
    objective, share, min_shared_rows, monkeypatch
):
    monkeypatch.setattr(blocks, "MIN_SHARED_ROWS", min_shared_rows)
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 8, (3, 3001), np.uint8)
    copies = rng.choice([1, 1, 1, 5], 3001)
    label = np.where(
        rng.random(3001) < 0.1, np.nan, rng.integers(-9, 3, 3001) + bins[0]
    )
    neg_gradient = np.nan_to_num(np.sign(label) if objective == "absolute" else label)
    has_label = ~np.isnan(label)
    for fit, sums in trace_forest_levels(
        Block("train", (0, 0), bins, copies, {"y": label}), objective, 12, 5, share
    ):
        for (tree_index, leaf_ids), actual in zip(
            fit.wanted.items(), sums, strict=True
        ):
            tree_rng = np.random.default_rng([1, tree_index + 1, 0, 0])
            has_duplicates = has_label & (copies > 1)
            sample_counts = (
                has_label & (tree_rng.random(3001, np.float32) < share)
            ).astype(int)
            sample_counts[has_duplicates] = tree_rng.binomial(
                copies[has_duplicates], share
            )
            weights = (
                assign_leaves(bins, fit.trees[tree_index])
                == np.array(leaf_ids)[:, None]
            ) * sample_counts
            operands = (
                weights,
                [np.ones(3001), neg_gradient],
                bins[:, :, None] == np.arange(8),
            )
            assert np.array_equal(
                actual, np.einsum("lr,kr,frb->lkfb", *operands, optimize=True)
            )


def test_rows_shared_across_trees_are_aggregated_once(counted):
    bins = np.random.default_rng(0).integers(0, 8, (3, 50_001), np.uint8)
    block = Block(
        "train",
        (0, 0),
        bins,
        np.array([BLOCK_ROWS, *[1] * 50_000]),
        {"y": bins[0] - 3.5},
    )
    next(trace_forest_levels(block, "absolute", 10, 1, 0.9))
    assert sum(counted) == bins.size + 10 * len(bins)


def test_frequent_value_gets_own_bin_and_remaining_bins_are_balanced():
    assert compute_bin_edges(np.arange(91), np.array([1000, *[1] * 90]), 4) == [
        0.5,
        30.5,
        60.5,
    ]


def test_rows_with_same_bins_and_label_are_deduplicated_with_counts(rows):
    data = TreeData.of(rows, ["a"], ["y"], BoostingSettings("binary"))
    binned = BinnedRows(data.rows, ["y"], data.edges, 2)
    copies = binned.scan(
        lambda block, fit: block.copies.tolist(), [None], training=True
    ).collect()
    binned.release()
    groups = rows.where("fold_role = 'train'").groupBy("a", "y").count().collect()
    assert (
        sorted(copies) == sorted(group["count"] for group in groups)
        and sum(copies) == 2400
    )


def test_auc_curves_are_exact_across_tasks_and_blocks(rows, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_TASK_ROWS", 200)
    monkeypatch.setattr(binning, "BLOCK_ROWS", 40)
    monkeypatch.setattr(binning, "MAX_UNSHUFFLED_TREES", 0)
    settings = BoostingSettings(
        "binary", num_leaves=4, max_trees=4, trees_per_pass=2, stop_on="auc"
    )
    model = BoostedTrees(["a", "b"], ["y"], replace(settings, trace_training=True)).fit(
        rows
    )
    ((_, *aucs, _),) = (
        point for point in model.boosters["y"].trace("auc") if point[-1]
    )
    folds = model.transform(rows).toPandas().groupby("fold_role")
    assert aucs == pytest.approx(
        [pairwise_auc(fold.y, fold.y_pred) for _, fold in folds], rel=1e-12
    )


def test_constant_features_predict_the_mean(rows):
    constant_df = rows.withColumns(
        {"a": lit(1), "b": lit(None).cast("double"), "fold_role": lit("train")}
    )
    scored_df = (
        BoostedTrees(["a", "b"], ["y"], BoostingSettings("squared", max_trees=2))
        .fit(constant_df)
        .transform(constant_df)
    )
    assert scored_df.agg(avg("y") - F.max("y_pred")).first()[0] == pytest.approx(
        0, abs=1e-6
    )


def test_fit_bin_edges_encodes_only_sampled_rows(spark, monkeypatch):
    monkeypatch.setattr(binning, "EDGE_SAMPLE_ROWS", 200)
    n_encoded = []

    def encode(sample_df):
        n_encoded.append(sample_df.count())
        return sample_df.selectExpr("*", "array(float(id)) AS _features")

    ((edge,),) = fit_bin_edges(
        spark.range(5000).selectExpr("id", "xxhash64(id) AS _hash"), encode, 5000, 1, 2
    )
    assert 150 < sum(n_encoded) < 250 and 2000 < edge < 3000


def test_scan_limits_gc_tracked_objects_on_worker(rows):
    data = TreeData.of(rows, ["a"], ["y"], BoostingSettings("binary"))
    binned = BinnedRows(data.rows, ["y"], data.edges, 2)
    n_tracked = binned.scan(
        lambda block, fit: [len(gc.get_objects(generation=2))], [None], training=True
    ).collect()
    binned.release()
    assert max(n_tracked) <= 50_000


def test_totals_are_downcast_to_float32_only_when_lossless(rows):
    sums = {
        "counts": [3.0, -7.0],
        "large": [2.0**24 + 1],
        "fraction": [0.1],
        "huge": [1e300],
    }
    narrowed = dict(
        narrow_totals((key, np.array(values)) for key, values in sums.items())
    )
    assert {
        key: total.tolist() for key, total in narrowed.items()
    } == sums and narrowed["counts"].nbytes == 8

    def emit_partial_counts(block, fit):
        yield "rows", np.array([2.0**24 if block.place[0] else 1.0])

    data = TreeData.of(rows, ["a", "b"], ["y"], BoostingSettings("binary"))
    binned = BinnedRows(data.rows, ["y"], data.edges, 2)
    totals = [
        binned.totals(
            emit_partial_counts,
            [replace(FULL_SAMPLE_FIT, trees=[[]] * n_trees)],
            training=True,
        )
        for n_trees in (1, 1000)
    ]
    binned.release()
    assert [total["rows"].tolist() for total in totals] == [[2**24 + 1]] * 2


def test_split_search_uses_less_memory_than_histograms_and_handles_leaves_independently():
    rng = np.random.default_rng(0)
    sums = rng.integers(0, 9, (640, 2, 33, 32)).astype(float)
    feature_mask = rng.random((640, 33)) < 0.8
    tracemalloc.start()
    splits = find_best_splits(sums, feature_mask, 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < sums.nbytes and feature_mask[np.arange(640), splits[1]].all()
    assert np.array_equal(
        splits,
        np.hstack(
            [
                find_best_splits(sums[[leaf]], feature_mask[[leaf]], 5)
                for leaf in range(640)
            ]
        ),
    )


def test_to_bins_matches_searchsorted_and_only_calls_it_for_many_edges(monkeypatch):
    edges = [[], [0.1], [-1.0, 0.0, 0.1, 2.0], np.arange(300.0).tolist()]
    column = np.array([-3e38, -1, -0.0, 0.1, 2, 2.5, 299, 3e38, np.nan], np.float32)
    expected = [np.searchsorted(bin_edges, column) for bin_edges in edges]
    call_sizes = []
    searchsorted = np.searchsorted
    monkeypatch.setattr(
        np,
        "searchsorted",
        lambda bin_edges, values: call_sizes.append(len(bin_edges))
        or searchsorted(bin_edges, values),
    )
    assert np.array_equal(
        to_bins(np.column_stack([column] * 4), edges), expected
    ) and call_sizes == [300]


def test_boosting_pass_runs_one_job_per_level_plus_one_for_leaves_and_releases_cache(
    spark, rows, monkeypatch
):
    settings = BoostingSettings(
        "squared", num_leaves=4, max_trees=19, trees_per_pass=2, trace_training=True
    )
    data = replace(TreeData.of(rows, ["a", "b"], ["y"], settings), n_tasks=2)
    sc = spark.sparkContext
    original_grow = boosting.BoosterTrainer.grow
    n_jobs = []
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def grow_and_count_jobs(*args):
        last_job_id = max(sc.statusTracker().getJobIdsForGroup())
        original_grow(*args)
        n_jobs.append(max(sc.statusTracker().getJobIdsForGroup()) - last_job_id)
        assert len(set(sc._jsc.getPersistentRDDs()) - initial_rdd_ids) == 1

    def grow_with_separate_evaluation(trainer, binned, states, *_):
        original_grow(trainer, binned, states, boosting._means)

    states = [BoosterState("y", settings), BoosterState("y", settings)]
    for state, grow_fn in zip(
        states, [grow_and_count_jobs, grow_with_separate_evaluation]
    ):
        monkeypatch.setattr(boosting.BoosterTrainer, "grow", grow_fn)
        data.grow([state])
    assert vars(states[0]) == vars(states[1]) and len(states[0].trees) == 19
    assert n_jobs[0] < 35 and set(sc._jsc.getPersistentRDDs()) <= initial_rdd_ids


def test_evicted_blocks_recover_margins_from_last_checkpoint(spark, rows):
    def sum_margins(block, fit):
        yield "margins", np.array([block.copies @ block.margins[0]])

    data = TreeData.of(rows, ["a"], ["y"], BoostingSettings("binary"))
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    binned = BinnedRows(data.rows, ["y"], data.edges, 2)
    fit = replace(FULL_SAMPLE_FIT, columns=[0], steps=[[1.0]])
    for n_passes in range(1, 11):
        binned.advance([fit])
        assert (
            binned.totals(sum_margins, [fit], training=True)["margins"]
            == 2400 * n_passes
        )
    for rdd_id, rdd in dict(spark.sparkContext._jsc.getPersistentRDDs()).items():
        if rdd_id not in initial_rdd_ids:
            rdd.unpersist(True)
    assert binned.totals(sum_margins, [fit], training=True)["margins"] == 24_000
    binned.release()


def test_new_worker_reuses_mapped_memory_across_scans(rows):
    data = TreeData.of(rows, ["a"], ["y"], BoostingSettings("binary"))
    binned = BinnedRows(data.rows, ["y"], data.edges, 1)
    fit = replace(FULL_SAMPLE_FIT, columns=range(60))
    task = binned.scan(partial(histograms, n_bins=32), [fit], training=True).func
    binned.release()
    bins = np.random.default_rng(0).integers(0, 32, (60, BLOCK_ROWS), np.uint8)
    packed = Block(
        "train", (0, 0), bins, np.ones(BLOCK_ROWS, np.uint8), {"y": bins[0] / 32}
    ).packed()

    def count_page_faults():
        import resource

        faults_before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
        list(task(0, [cloudpickle.loads(cloudpickle.dumps(packed))]))
        return resource.getrusage(resource.RUSAGE_SELF).ru_minflt - faults_before

    worker_script = "import pickle, sys; scan = pickle.load(sys.stdin.buffer); print(sum([scan() for _ in range(12)][4:]))"
    n_page_faults = int(
        subprocess.check_output(
            [sys.executable, "-c", worker_script],
            input=cloudpickle.dumps(count_page_faults),
        )
    )
    assert n_page_faults < 1000 or platform.libc_ver()[0] != "glibc"
