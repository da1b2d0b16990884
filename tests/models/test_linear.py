"""Tests for the linear and kernel estimators against reference solutions computed with NumPy."""

import numpy as np
import pandas as pd
import pytest

from tabloom.models.linear import Lasso, Logistic
from tabloom.models.svm import KernelSvm
from tests.solvers import lasso_optimum, logistic_optimum
from tests.support import pandas_to_rows, pairwise_auc

SCHEMA = "a double, b double, y int, fold_role string"


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(5)
    a = rng.normal(size=400).round()
    b = rng.integers(0, 3, 400) * 10.0
    y = (a + rng.normal(size=400) > 0).astype(int)
    return pd.DataFrame(
        {"a": a, "b": b, "y": y, "fold_role": ["train"] * 300 + ["valid"] * 100}
    )


@pytest.mark.parametrize(
    ("learner", "solve"),
    [
        (Logistic(["a", "b"], "y"), logistic_optimum),
        (Lasso(["a", "b"], "y", penalty=0.01), lasso_optimum),
    ],
    ids=["logistic", "lasso"],
)
def test_fit_converges_to_training_set_optimum(table, frame, learner, solve):
    model = learner.fit(table(pandas_to_rows(frame), SCHEMA))
    assert [model.intercept, *model.weights] == pytest.approx(
        solve(frame[["a", "b"]][:300], frame.y[:300]), abs=1e-6
    )


@pytest.mark.parametrize(
    "learner",
    [Logistic(["a"], "y"), KernelSvm(["a"], "y"), Lasso(["a"], "y", 0.01)],
    ids=repr,
)
def test_single_class_predicts_constant_and_empty_training_set_predicts_null(
    table, learner
):
    df = table([(1.0, 0.0, 1, "train"), (2.0, 0.0, 1, "train")], SCHEMA)
    assert {row.y_pred for row in learner.fit(df).transform(df).collect()} == {1.0}
    assert {row.y_pred for row in learner.fit(df.limit(0)).transform(df).collect()} == {
        None
    }


def test_kernel_svm_learns_circular_decision_boundary(table, output):
    points = np.random.default_rng(6).uniform(-1, 1, (500, 2))
    dataset = [
        (a, b, int(a * a + b * b < 0.5), "train" if i % 4 else "valid")
        for i, (a, b) in enumerate(points)
    ]
    dataset = table(dataset, SCHEMA)
    model = output.model("svm", KernelSvm(["a", "b"], "y").fit(dataset))
    assert (
        model.converged
        and not KernelSvm(["a", "b"], "y", max_iterations=2).fit(dataset).converged
    )
    train_pdf, valid_pdf = (
        group for _, group in model.transform(dataset).toPandas().groupby("fold_role")
    )
    assert pairwise_auc(valid_pdf.y, valid_pdf.y_pred) > 0.98
    assert train_pdf.y_pred.mean() == pytest.approx(train_pdf.y.mean(), abs=1e-3)
