"""End-to-end tests for the price model and the stacked ensemble."""

import numpy as np
import pytest

from tabloom.plans.listings import price_model
from tabloom.plans.scores import ensemble
from tabloom.plans.scores.reports import BASE_MODELS
from tests.solvers import lasso_optimum, add_intercept
from tests.support import create_duckdb_connection, pairwise_auc, read_export

SCORE_COLUMNS = list(BASE_MODELS)


@pytest.fixture(scope="module")
def cases(awkward_tables):
    return create_duckdb_connection(awkward_tables).table("model_scores").df().dropna()


@pytest.mark.slow
def test_price_model_beats_median_baseline_and_uses_best_iteration(
    spark, small_tables, output
):
    predictions = price_model.listing_price_run(
        spark, small_tables, output.root
    ).toPandas()
    train, valid = (group for _, group in predictions.groupby("fold_role"))
    mae = (valid.price_log - valid.pred).abs().mean()
    assert (
        np.isfinite(predictions.pred).all()
        and mae <= 0.75 * (valid.price_log - train.price_log.median()).abs().mean()
    )
    assert read_export(output.path("errors.csv")).valid_mae.tolist() == [
        pytest.approx(mae)
    ]

    curve = price_model.listing_learning_curve(spark, small_tables).toPandas()
    assert curve.n_trees.tolist() == list(range(1, len(curve) + 1))
    assert (
        curve[curve.is_best].valid_mae.tolist()
        == [curve.valid_mae.min()]
        == [pytest.approx(mae)]
    )
    assert (
        mae < curve.valid_mae[0]
        and len(curve) - 1 - curve.valid_mae.idxmin() == price_model.SETTINGS.patience
    )


def test_stacker_weights_match_reference_lasso(spark, awkward_tables, cases):
    weights = ensemble.stack_lasso_weights(spark, awkward_tables).toPandas()
    assert weights.term.tolist() == ["intercept", *SCORE_COLUMNS]
    assert np.allclose(
        weights.coefficient, lasso_optimum(cases[SCORE_COLUMNS], cases.truth), atol=1e-6
    )


def test_stacked_predictions_are_out_of_sample(spark, awkward_tables, output, cases):
    predictions = (
        ensemble.ensemble_run(spark, awkward_tables, output.root)
        .toPandas()
        .merge(cases)
    )
    test, train = (group for _, group in predictions.groupby("dataset"))
    assert (
        len(predictions) == len(cases)
        and (train.truth.value_counts() - cases.truth.value_counts() / 5).abs().max()
        < 1
    )

    fold_weights = [
        lasso_optimum(
            train[train.nfold != fold][SCORE_COLUMNS], train[train.nfold != fold].truth
        )
        for fold in range(5)
    ]
    expected_oof = np.sum(
        add_intercept(train[SCORE_COLUMNS])
        * np.array(fold_weights)[train.nfold.astype(int)],
        axis=1,
    )
    assert np.allclose(train.blend_stacked, expected_oof.clip(0, 1), atol=1e-5)
    expected_test = add_intercept(test[SCORE_COLUMNS]) @ np.mean(fold_weights, axis=0)
    assert np.allclose(test.blend_stacked, expected_test.clip(0, 1), atol=1e-5)

    auc_report = (
        read_export(output.path("auc.csv")).set_index(["dataset", "model_name"]).auc
    )
    assert len(auc_report) == 12
    assert auc_report["test", "blend_stacked"] == pytest.approx(
        pairwise_auc(test.truth, test.blend_stacked)
    )
