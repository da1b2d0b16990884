"""End-to-end tests for the credit and survival classifiers, evaluated on held-out rows."""

import json
from pathlib import Path

import numpy as np
import pytest

from tabloom.features.base import DataclassModel
from tabloom.plans.survival import classifiers as survival
from tabloom.plans.survival import sql
from tabloom.plans.survival.features import MODEL_INPUTS
from tests.solvers import logistic_optimum, add_intercept
from tests.support import (
    assert_rows_equal,
    create_duckdb_connection,
    pandas_to_rows,
    pairwise_auc,
    read_export,
)

pytestmark = pytest.mark.slow


def get_train_test_rows(result_df):
    pdf = result_df.toPandas()
    assert pdf.pred.between(0, 1).all()
    return pdf[pdf.dataset == "train"], pdf[pdf.dataset == "test"]


def test_resumed_survival_run_matches_uninterrupted_run(spark, small_tables, output):
    uninterrupted_df = survival.survival_resumable_run(spark, small_tables)
    survival.survival_resumable_run(spark, small_tables, output.root, folds=[0, 1])
    saved_paths = sorted(Path(output.path("models/fold0")).rglob("*"))
    assert_rows_equal(
        survival.survival_resumable_run(spark, small_tables, output.root),
        uninterrupted_df.collect(),
    )
    assert sorted(Path(output.path("models/fold0")).rglob("*")) == saved_paths

    train_pdf, test_pdf = get_train_test_rows(uninterrupted_df)
    assert pairwise_auc(train_pdf.survived, train_pdf.pred) >= 0.78
    submission_pdf = read_export(output.path("submission.csv"))
    assert_rows_equal(
        pandas_to_rows(submission_pdf),
        pandas_to_rows(test_pdf[["passenger_id", "pred_label"]]),
    )


def test_best_trial_is_exported_and_tuned_run_reproduces_its_accuracy(
    spark, small_tables, output
):
    trials_pdf = survival.survival_tuning_run(
        spark, small_tables, output.root, n_trials=3
    ).toPandas()
    (best_trial,) = trials_pdf[trials_pdf.is_best].itertuples()
    assert (
        trials_pdf.trial.tolist() == [0, 1, 2]
        and best_trial.accuracy == trials_pdf.accuracy.max() >= 0.66
    )
    best_settings = json.loads(Path(output.path("best_settings.json")).read_text())
    assert (best_settings["num_leaves"], best_settings["learning_rate"]) == (
        best_trial.num_leaves,
        0.02,
    )

    train_pdf, _ = get_train_test_rows(
        survival.survival_tuned_run(spark, small_tables, output.root)
    )
    assert (train_pdf.pred_label == train_pdf.survived).groupby(
        train_pdf.nfold
    ).mean().mean() == pytest.approx(best_trial.accuracy)
    assert (
        set(train_pdf.trial) == {best_trial.trial}
        and pairwise_auc(train_pdf.survived, train_pdf.pred) >= 0.7
    )
    booster = DataclassModel.load(output.path("models/fold0")).boosters["survived"]
    assert (
        len(booster.curves["valid_error"]) - best_settings["patience"]
        == len(booster.leaf_steps)
        > 20
    )


@pytest.mark.parametrize(
    ("job", "least_auc"),
    [
        (survival.survival_logistic, 0.68),
        (survival.survival_svm, 0.63),
        (survival.survival_network, 0.68),
        (survival.survival_embedding_network, 0.63),
    ],
)
def test_holdout_models_reach_minimum_validation_auc(
    spark, small_tables, output, job, least_auc
):
    scored_pdf = job(spark, small_tables, output.root).toPandas()
    assert_rows_equal(
        survival.stratified_holdout(spark, small_tables),
        pandas_to_rows(scored_pdf.iloc[:, :3]),
    )
    assert (
        scored_pdf.pred.between(0, 1).all()
        and (scored_pdf.pred_label == (scored_pdf.pred >= 0.5)).all()
    )
    joined_pdf = (
        create_duckdb_connection(small_tables)
        .table("passenger_train")
        .df()
        .merge(scored_pdf)
    )
    assert (
        joined_pdf.groupby(["pclass", "age", "embarked", "cabin"], dropna=False)
        .pred.nunique()
        .max()
        == 1
    )
    valid_pdf = scored_pdf[scored_pdf.fold_role == "valid"]
    assert pairwise_auc(valid_pdf.survived, valid_pdf.pred) >= least_auc
    assert np.allclose(
        read_export(output.path("accuracy.csv")).accuracy,
        (valid_pdf.pred_label == valid_pdf.survived).mean(),
    )


def test_logistic_test_scores_match_reference_solution(spark, awkward_tables):
    query = f"""SELECT inputs.*, survived FROM ({sql.SURVIVAL_MODEL_INPUTS}) inputs
        LEFT JOIN passenger_train USING (passenger_id) ORDER BY passenger_id"""
    test_pdf, train_pdf = (
        group
        for _, group in create_duckdb_connection(awkward_tables)
        .sql(query)
        .df()
        .groupby("dataset")
    )
    weights = logistic_optimum(
        train_pdf[list(MODEL_INPUTS)], train_pdf.survived.astype(int)
    )
    scored_pdf = (
        survival.survival_logistic_test_scores(spark, awkward_tables)
        .toPandas()
        .sort_values("passenger_id")
    )
    assert np.allclose(
        scored_pdf.pred,
        1 / (1 + np.exp(-add_intercept(test_pdf[list(MODEL_INPUTS)]) @ weights)),
        rtol=1e-6,
    )
