"""Tests for per-fold fitting, resuming and scoring, using a stub estimator that is easy to verify by hand."""

import time
from dataclasses import dataclass, field
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabloom.features.base import DataclassEstimator
from tabloom.models import folds
from tabloom.models.folds import fit_folds
from tabloom.models.linear import LinearModel
from tabloom.models.store import ModelStore
from tabloom.operators.splits import select_folds, is_valid, numbered_folds
from tabloom.sources.storage import stage
from tests.support import assert_rows_equal

FOLDS = numbered_folds(3)


@dataclass(eq=False)
class AddFoldNumber(DataclassEstimator):
    """Stub estimator that predicts ``slope * x`` plus the validation fold number and raises at fold ``stop_at``."""

    slope: float = 1.0
    stop_at: int | None = field(default=None, repr=False)
    fitted: list = field(default_factory=list, repr=False)

    def _fit(self, dataset):
        fold_number = dataset.filter(is_valid()).agg(F.max("nfold")).first()[0]
        if fold_number == self.stop_at:
            raise InterruptedError
        self.fitted.append(fold_number)
        return LinearModel(
            ["x"], ["y"], float(fold_number), [self.slope], logistic=False
        )


@pytest.fixture
def rows(table):
    records = [(0, 0.1, 0), (0, 0.2, 1), (1, 0.4, 0), (1, 0.3, 1), (2, 0.5, 1)]
    return table(records, "nfold int, x double, y int")


def fitted_folds(estimator, df, output, mode):
    fit_folds(estimator, df, FOLDS, ModelStore(output, mode), parallelism=1)
    return estimator.fitted


def test_resume_fits_only_missing_folds(rows, output):
    with pytest.raises(InterruptedError):
        fitted_folds(AddFoldNumber(stop_at=2), rows, output, "resume")
    with pytest.raises(FileNotFoundError, match="fold2"):
        fitted_folds(AddFoldNumber(), rows, output, "load")
    assert fitted_folds(AddFoldNumber(), rows, output, "resume") == [2]
    assert fitted_folds(AddFoldNumber(), rows, output, "load") == []
    assert fitted_folds(AddFoldNumber(), rows, output, "train") == [0, 1, 2]


def test_changed_settings_invalidate_saved_models(rows, output):
    fitted_folds(AddFoldNumber(), rows, output, "train")
    assert fitted_folds(AddFoldNumber(slope=2.0), rows, output, "resume") == [0, 1, 2]


def test_averaging_and_validation_use_only_selected_folds(rows, output):
    models = fit_folds(
        AddFoldNumber(), rows, select_folds(FOLDS, [0, 2]), ModelStore(output)
    )
    expected = [(1.1, 0.1), (1.2, 0.2), (1.4, None), (1.3, None), (1.5, 2.5)]
    assert_rows_equal(
        models.predict(rows).select("y_pred", models.held_out("y")), expected
    )
    assert_rows_equal(
        models.validate(rows).select("nfold", "y_pred"), [(0, 0.1), (0, 0.2), (2, 2.5)]
    )


def test_auc_report_has_separate_train_and_validation_stddev(rows, output):
    models = fit_folds(AddFoldNumber(), rows, FOLDS, ModelStore(output))
    overall = (2 / 3, (1 / 18) ** 0.5, 0.5, 0.5, 4 / 6)
    expected = [
        (0, 3, 2, 0.5, 1.0, *overall),
        (1, 3, 2, 1.0, 0.0, *overall),
        (2, 4, 1, 0.5, None, *overall),
    ]
    assert_rows_equal(models.auc_report(models.predict(rows), "y"), expected)


def test_folds_that_saturate_the_cluster_are_fitted_sequentially(
    rows, output, monkeypatch
):
    monkeypatch.setattr(folds, "BUSY_ROWS_PER_CORE", 0.01)
    original_fit = AddFoldNumber._fit
    saved_model_counts = []

    def spy_fit(estimator, dataset):
        saved_model_counts.append(
            len(list(Path(output.root).glob("models/*/recipe.txt")))
        )
        return original_fit(estimator, dataset)

    monkeypatch.setattr(AddFoldNumber, "_fit", spy_fit)
    fit_folds(AddFoldNumber(), rows, FOLDS, ModelStore(output))
    assert saved_model_counts == [0, 1, 2]


def test_fit_folds_cleans_up_upstream_shuffle_files(spark, rows, output):
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in Path(local_dir).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    staged_df = stage(rows.repartition(3))
    upstream_files = list_shuffle_files() - files_before
    fit_folds(AddFoldNumber(), staged_df, FOLDS, ModelStore(output))
    deadline = time.monotonic() + 10
    while upstream_files & list_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not upstream_files & list_shuffle_files()
