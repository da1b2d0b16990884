"""Tests that metrics match their mathematical definitions."""

import math

import numpy as np
import pandas as pd

from tabloom.operators import metrics
from tests.support import assert_rows_equal, pandas_to_rows, pairwise_auc


def test_auc_counts_ties_as_half_and_is_null_for_single_class(table):
    rows = [
        ("a", 0, 0.1),
        ("a", 0, 0.5),
        ("a", 1, 0.5),
        ("a", 1, 0.9),
        ("a", 1, None),
        ("b", 1, 0.3),
    ]
    auc_df = metrics.roc_auc(
        table(rows, "part string, y int, score double"), "y", "score", ["part"]
    )
    assert_rows_equal(auc_df, [("a", 4, 2, 0.875), ("b", 1, 1, None)])


def test_exact_and_approximate_auc_match_pairwise_auc(table, monkeypatch):
    monkeypatch.setattr(metrics, "SUMMARY_SLICE_ROWS", 100)
    rng = np.random.default_rng(3)
    y = pd.Series(rng.random(6000) < 0.4).astype(int)
    continuous = y + rng.normal(size=len(y))
    scores = {
        "smooth": continuous,
        "tied": continuous.round(),
        "crowded": np.exp(continuous * 30),
        "one_value": continuous * 0,
    }
    schema = "y int, smooth double, tied double, crowded double, one_value double"
    df = table(pandas_to_rows(pd.DataFrame({"y": y, **scores})), schema)
    expected = {name: pairwise_auc(y, values) for name, values in scores.items()}

    exact_df = metrics.compare_models(df, "y", list(scores))
    assert_rows_equal(
        exact_df, [(name, len(y), int(y.sum()), auc) for name, auc in expected.items()]
    )
    estimates = metrics.compare_models_approx(
        df, "y", list(scores), max_error=0.001
    ).collect()
    assert len(estimates) == len(scores)
    for name, n_rows, n_positive, auc in estimates:
        assert (n_rows, n_positive) == (len(y), y.sum()) and abs(
            auc - expected[name]
        ) <= 0.001


def test_model_with_all_null_scores_is_still_reported(table):
    df = table([(0, None), (1, None)], "y int, silent double")
    for compare in (metrics.compare_models, metrics.compare_models_approx):
        assert_rows_equal(compare(df, "y", ["silent"]), [("silent", 0, 0, None)])
    assert_rows_equal(
        metrics.accuracy(df, "y", ["silent"]), [("silent", 0, 0, 0, None)]
    )


def test_mcmae_weights_groups_equally_regardless_of_row_count(table):
    df = table(
        [("a", 1.0, 0.0)] * 3 + [("b", 0.0, 3.0)],
        "target string, truth double, pred double",
    )
    assert_rows_equal(
        metrics.with_mcmae(metrics.mae_by_group(df, ["target"])),
        [("a", 3, 1.0, 2.0), ("b", 1, 3.0, 2.0)],
    )


def test_importance_ties_are_broken_by_feature_name(table):
    rows = [("b", 0.25), ("b", 0.25), ("a", 0.0), ("a", 0.5), ("c", 0.75), ("c", 0.25)]
    ranking_df = metrics.importance_summary(
        table(rows, "feature string, importance double")
    )
    assert_rows_equal(
        ranking_df,
        [
            ("c", 0.5, math.sqrt(0.125), 1),
            ("a", 0.25, math.sqrt(0.125), 2),
            ("b", 0.25, 0.0, 3),
        ],
    )
