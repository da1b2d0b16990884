"""Tests for gradient-boosted trees on small synthetic datasets with a known signal."""

import random
from dataclasses import replace
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from tabloom.features import categories
from tabloom.models import boosting
from tabloom.models.binning import BinnedRows
from tabloom.models.boosting import (
    TREES_WITHOUT_VALIDATION,
    BoostedTrees,
    BoostingSettings,
    BoosterState,
    TreeData,
)
from tabloom.models.folds import FoldModels
from tabloom.models.tuning import ParamRange, Trial, select_best_trial, sample_settings
from tabloom.operators.splits import numbered_folds
from tests.support import assert_rows_equal, get_final_plan, pairwise_auc

SHALLOW_SETTINGS = BoostingSettings(
    "absolute", learning_rate=0.3, num_leaves=4, max_trees=4, trees_per_pass=2
)
FEATURES = ["city", "size", "constant"]


@pytest.fixture(scope="module")
def rows(table):
    """Build a dataset with 60 cities, more than a tree has bins.

    Odd-numbered cities and null sizes increase the label, and a few labels are large outliers.
    """
    rng = random.Random(4)

    def make_row(row_id):
        city = row_id % 60
        size = rng.choice([None, 1.0, 2.0])
        typical = 2.0 + 10 * (city % 2) + 20 * (size is None)
        label = 5000.0 if rng.random() < 0.02 else typical if row_id % 97 else None
        return (
            row_id,
            f"city {city}",
            size,
            1,
            typical,
            label,
            None,
            "train" if row_id < 2400 else "valid",
        )

    schema = "id int, city string, size double, constant int, typical double, y double, never double, fold_role string"
    return table(map(make_row, range(3000)), schema)


@pytest.fixture(scope="module")
def model(rows):
    return BoostedTrees(FEATURES, ["y", "never"], SHALLOW_SETTINGS).fit(rows)


def test_absolute_objective_fits_median_and_early_stops_on_raw_validation_mae(rows):
    fitted = BoostedTrees(
        FEATURES, ["y"], BoostingSettings("absolute", max_trees=100)
    ).fit(rows)
    rel_error = F.abs(col("y_pred") / col("typical") - 1)
    abs_error = F.abs(col("y_pred") - col("y"))
    valid_df = fitted.transform(rows).where("fold_role = 'valid'")
    mean_rel_error, max_rel_error, mae = valid_df.agg(
        avg(rel_error), F.max(rel_error), avg(abs_error)
    ).first()
    assert mean_rel_error < 0.05 and max_rel_error < 0.4
    assert mae == pytest.approx(
        min(fitted.boosters["y"].curves["valid_error"]), rel=1e-12
    )


@pytest.mark.parametrize(
    "stop_on, curve, best, last",
    [
        ("error", [5, 4, 4, 4, 4, 1], 2, 5),
        ("error", [5, 4, 6, 6, 4 - 1e-12], 5, 8),
        ("error", [9, 8, 7, 6, 5, 4, 3, 2], 8, 10),
        ("auc", [0.6, 0.7, 0.7, 0.5], 2, 5),
        ("auc", [None, None], 1, 4),
    ],
)
def test_training_stops_patience_rounds_after_first_best_or_at_max_trees(
    stop_on, curve, best, last
):
    settings = BoostingSettings("binary", patience=3, max_trees=10, stop_on=stop_on)
    assert BoosterState(
        "y", settings, curves={f"valid_{stop_on}": curve}
    ).best_and_last() == (best, last)


def test_tree_count_is_capped_without_validation_rows():
    assert (
        BoosterState(
            "y", BoostingSettings("squared", max_trees=100_000)
        ).best_and_last()
        == (TREES_WITHOUT_VALIDATION,) * 2
    )


def test_classifier_keeps_best_auc_iteration_and_cleans_up_checkpoints(
    spark, rows, output
):
    def list_checkpoints():
        return set(
            Path(urlparse(spark.sparkContext.getCheckpointDir()).path).glob("rdd-*")
        )

    checkpoints_before = list_checkpoints()
    noisy_df = rows.withColumn("high", expr("int(typical + pmod(hash(id), 40) > 35)"))
    settings = BoostingSettings(
        "binary", stop_on="auc", patience=12, trace_training=True
    )
    fitted = output.model(
        "trees", BoostedTrees(FEATURES, ["high"], settings).fit(noisy_df)
    )
    trace = fitted.boosters["high"].trace("auc")
    ((n_trees, *aucs, _),) = (point for point in trace if point[-1])
    assert len(trace) == n_trees + 12 and aucs[1] == max(point[2] for point in trace)
    by_role = fitted.transform(noisy_df).toPandas().groupby("fold_role")
    assert aucs == pytest.approx(
        [pairwise_auc(group.high, group.high_pred) for _, group in by_role]
    )
    assert list_checkpoints() == checkpoints_before


def test_importances_sum_to_one_over_used_features(model):
    importances = {
        feature: importance for _, feature, importance in model.importances()
    }
    assert (
        importances["constant"] == 0
        and min(importances["city"], importances["size"]) > 0.05
    )
    assert sum(importances.values()) == pytest.approx(1)


def test_reloaded_model_scores_unseen_values_and_predicts_null_for_untrained_label(
    table, model, output
):
    unseen_df = table(
        [("nowhere", 1e300, None), (None, None, None)],
        "city string, size double, constant int",
    )
    scored_df = output.model("trees", model).transform(unseen_df)
    assert scored_df.columns == [*FEATURES, "y_pred", "never_pred"]
    assert_rows_equal(scored_df, model.transform(unseen_df).collect())
    assert all(
        0 < row.y_pred < 100 and row.never_pred is None for row in scored_df.collect()
    )


def test_trees_are_independent_of_partitioning_and_validation_labels(rows, model):
    altered_df = rows.withColumn(
        "y", expr("if(fold_role = 'valid', typical, y)")
    ).repartition(5)
    refitted = BoostedTrees(FEATURES, ["y", "never"], SHALLOW_SETTINGS).fit(altered_df)
    assert_rows_equal(refitted.transform(rows), model.transform(rows).collect())


def test_duplicate_rows_count_toward_min_data_in_leaf(spark):
    df = spark.range(20_000).selectExpr(
        "id % 2 AS x", "double(id % 2) AS y", "'train' AS fold_role"
    )
    assert TreeData.of(df, ["x"], ["y"], SHALLOW_SETTINGS).rows.count() == 20_000
    settings = BoostingSettings(
        "squared", learning_rate=1.0, max_trees=1, min_data_in_leaf=257
    )
    scored_df = BoostedTrees(["x"], ["y"], settings).fit(df).transform(df)
    assert_rows_equal(scored_df.select("x", "y_pred").distinct(), [(0, 0.0), (1, 1.0)])


def test_category_with_ten_rows_affects_prediction(spark):
    df = spark.range(500).selectExpr(
        "id", "string(id % 50) AS shop", "double(id % 2) AS y", "'train' AS fold_role"
    )
    scored_df = (
        BoostedTrees(["shop"], ["y"], BoostingSettings("squared", max_trees=20))
        .fit(df)
        .transform(df)
    )
    assert scored_df.agg(F.max(F.abs(col("y_pred") - col("y")))).first()[0] < 0.2


def test_trials_are_reproducible_distinct_and_in_range():
    search_space = {
        "num_leaves": ParamRange(8, 256, "integer"),
        "learning_rate": ParamRange(1e-4, 1, "log"),
    }
    sampled = sample_settings(SHALLOW_SETTINGS, search_space, 50)
    assert (
        sampled == sample_settings(SHALLOW_SETTINGS, search_space, 50)
        and len(set(sampled)) == 50
    )
    assert all(
        trial.num_leaves in range(8, 257) and 1e-4 <= trial.learning_rate <= 1
        for trial in sampled
    )
    assert 15 < sum(trial.learning_rate < 0.01 for trial in sampled) < 35
    assert (
        select_best_trial(
            [
                Trial(number, SHALLOW_SETTINGS, score)
                for number, score in enumerate([0.5, 0.7, 0.7])
            ]
        ).number
        == 1
    )


def test_unknown_hyperparameter_is_rejected():
    with pytest.raises(ValueError, match="lambda_l1"):
        sample_settings(
            SHALLOW_SETTINGS, {"lambda_l1": ParamRange(0.01, 100, "log")}, 1
        )


def test_dropping_leaf_assignments_between_passes_does_not_change_boosters(
    rows, monkeypatch
):
    data = TreeData.of(rows, FEATURES, ["y"], SHALLOW_SETTINGS)

    def fit_leaf_steps(max_fits_sharing):
        monkeypatch.setattr(boosting, "MAX_FITS_SHARING_LEAVES", max_fits_sharing)
        states = [
            BoosterState(
                "y", replace(SHALLOW_SETTINGS, max_trees=n_trees, seed=n_trees)
            )
            for n_trees in (2, 4, 6)
        ]
        data.grow(states)
        return [state.leaf_steps for state in states]

    assert fit_leaf_steps(max_fits_sharing=1) == fit_leaf_steps(max_fits_sharing=3)


def test_scan_function_is_pickled_once_across_jobs(rows):
    pickled = []

    class CountRows:
        def __reduce__(self):
            pickled.append(self)
            return partial, (lambda block, fit: [block.copies.sum()],)

    data = TreeData.of(rows, ["size"], ["y"], SHALLOW_SETTINGS)
    binned = BinnedRows(data.rows, ["y"], data.edges, 1)
    scan_fn = CountRows()
    counts = [
        binned.scan(scan_fn, [None], training=training).sum()
        for training in (True, False)
    ]
    binned.release()
    assert counts == [2400, 600] and len(pickled) == 1


@pytest.mark.parametrize("objective", ["binary", "absolute"])
def test_boosters_on_few_distinct_rows_train_in_tasks_and_match_shared_scans(
    rows, objective, monkeypatch
):
    settings = replace(SHALLOW_SETTINGS, objective=objective)
    data = TreeData.of(
        rows.withColumn("high", expr("int(y > 15)")), ["id", "size"], ["high"], settings
    )

    def train_boosters():
        states = [
            BoosterState("high", replace(settings, max_trees=n_trees, seed=n_trees))
            for n_trees in (2, 3, 4)
        ]
        data.grow(states)
        return [vars(state) for state in states]

    def train_with_shared_scans(binned, work, n_tasks):
        work.func.__self__.grow(binned, *work.args, boosting._means)
        return {}

    with monkeypatch.context() as patch:
        patch.delattr(BinnedRows, "scan")
        in_task_states = train_boosters()
    monkeypatch.setattr(BinnedRows, "in_own_tasks", train_with_shared_scans)
    for max_fits_sharing in (2, 3):
        monkeypatch.setattr(boosting, "MAX_FITS_SHARING_LEAVES", max_fits_sharing)
        assert train_boosters() == in_task_states
    assert [len(state["trees"]) for state in in_task_states] == [2, 3, 4]


def test_batch_clamping_in_scoring_matches_per_value_clamping_in_encoding(table, model):
    sizes = [
        None,
        float("nan"),
        float("inf"),
        -float("inf"),
        1e300,
        -1e300,
        1.5,
        1.5 + 1e-12,
        2.0,
    ]
    df = table(
        [("city 1", size, 1) for size in sizes],
        "city string, size double, constant int",
    )
    assert "lambdafunction" not in get_final_plan(model.transform(df))
    encoded_score = model.boosters["y"].score(model.inputs.array("y"))
    scores, expected = zip(
        *model.inputs.transform(model.transform(df))
        .select("y_pred", encoded_score)
        .collect()
    )
    assert scores == expected and len(set(scores)) > 1


def test_fold_models_with_joined_categories_score_in_one_python_step_and_match_individual_models(
    rows, monkeypatch
):
    monkeypatch.setattr(categories, "INLINE_BYTES", 0)
    estimator = BoostedTrees(FEATURES, ["y", "never"], SHALLOW_SETTINGS)
    models = {
        fold_number: estimator.fit(rows.where(col("id") % 7 != fold_number))
        for fold_number in range(2)
    }
    scored_df = FoldModels(numbered_folds(2), models).predict(rows)
    assert scored_df.columns == [
        *rows.columns,
        "y_0",
        "never_0",
        "y_1",
        "never_1",
        "y_pred",
        "never_pred",
    ]
    for fold_number, model in models.items():
        expected = model.transform(rows).select("id", "y_pred", "never_pred").collect()
        assert sorted(
            scored_df.select("id", f"y_{fold_number}", f"never_{fold_number}").collect()
        ) == sorted(expected)
    assert get_final_plan(scored_df).count("ArrowEvalPython") == 1
