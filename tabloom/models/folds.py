"""Cross-validation: fit one model per fold concurrently, validate the models, and average their predictions."""

import math
import statistics
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, when

from tabloom.concurrency import run_concurrently
from tabloom.features.base import DataclassEstimator, DataclassModel
from tabloom.functions.rowwise import row_mean
from tabloom.models import get_prediction_column_name
from tabloom.models.boosting import BoostedTreesModel, predict_with_models
from tabloom.models.store import ModelStore
from tabloom.operators.columns import union_by_name
from tabloom.operators.metrics import roc_auc
from tabloom.operators.reshape import fields
from tabloom.operators.splits import FOLD, ROLE, TRAIN, VALID, Fold, select_fold_rows
from tabloom.sources.storage import clean_unused_shuffles
from tabloom.sources.tables import small_table

# A DataFrame, or a factory that builds it on demand.
Rows = DataFrame | Callable[[], DataFrame]

# One fit with this many rows per core saturates the cluster. More concurrent fits would only add scratch files.
BUSY_ROWS_PER_CORE = 2_000_000

_POOLED = -1


def built(rows: Rows) -> DataFrame:
    """Return the DataFrame, building it first if ``rows`` is a factory."""
    return rows if isinstance(rows, DataFrame) else rows()


@dataclass(frozen=True)
class FoldModels:
    """Folds and their fitted models, keyed by fold number."""

    folds: Mapping[int, Fold]
    models: Mapping[int, DataclassModel]

    @property
    def labels(self) -> Sequence[str]:
        """The label columns that the models predict."""
        return next(iter(self.models.values())).labels

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``LABEL_K``, the prediction of fold K's model, and ``LABEL_pred``, their mean, in one pass."""
        if all(isinstance(model, BoostedTreesModel) for model in self.models.values()):
            rows = predict_with_models(
                rows, self.models, lambda label, fold_id: f"{label}_{fold_id}"
            )
        else:
            for fold_id, model in self.models.items():
                renames = {
                    get_prediction_column_name(label): f"{label}_{fold_id}"
                    for label in self.labels
                }
                rows = model.transform(rows).withColumnsRenamed(renames)
        fold_scores = {
            label: [col(f"{label}_{fold_id}") for fold_id in self.models]
            for label in self.labels
        }
        return rows.withColumns(
            {
                get_prediction_column_name(label): row_mean(scores)
                for label, scores in fold_scores.items()
            }
        )

    def held_out(self, label: str) -> Column:
        """Return the out-of-fold score from :meth:`predict` output; null if the row is in no validation set."""
        scores = [
            when(fold.validates(), col(f"{label}_{fold_id}"))
            for fold_id, fold in self.folds.items()
        ]
        return coalesce(*scores)

    def validate(self, rows: DataFrame) -> DataFrame:
        """Return each fold's validation rows, with ``nfold`` and that fold's ``LABEL_pred``."""
        return union_by_name(
            self.models[fold_id]
            .transform(rows.filter(fold.validates()))
            .withColumn(FOLD, lit(fold_id))
            for fold_id, fold in self.folds.items()
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the feature importances of every tree model, with the model's ``nfold`` and ``target``."""
        records = [
            (fold_id, *entry)
            for fold_id, model in self.models.items()
            for entry in model.importances()
        ]
        return small_table(
            spark,
            records,
            f"{FOLD} int, target string, feature string, importance double",
        )

    def auc_report(self, predictions_df: DataFrame, label: str) -> DataFrame:
        """Report fold sizes and AUCs, the AUC mean and standard deviation, and pooled AUC for scored training rows."""
        scores = [
            (fold_id, fold.role(), col(f"{label}_{fold_id}"))
            for fold_id, fold in self.folds.items()
        ]
        scores.append((_POOLED, lit(VALID), self.held_out(label)))
        score_structs = array(
            *[
                fields({FOLD: lit(fold_id), ROLE: role, "score": score})
                for fold_id, role, score in scores
            ]
        )
        auc_rows = roc_auc(
            predictions_df.select(label, inline(score_structs)),
            label,
            "score",
            [FOLD, ROLE],
        ).collect()
        sizes = {(row[FOLD], row[ROLE]): row.n_rows for row in auc_rows}
        aucs = {
            (row[FOLD], row[ROLE]): row.auc for row in auc_rows if row.auc is not None
        }

        def compute_mean_std(role: str) -> tuple[float | None, float | None]:
            values = [
                aucs[fold_id, role] for fold_id in self.folds if (fold_id, role) in aucs
            ]
            return (
                (statistics.fmean(values), statistics.pstdev(values))
                if values
                else (None, None)
            )

        summary = (
            *compute_mean_std(TRAIN),
            *compute_mean_std(VALID),
            aucs.get((_POOLED, VALID)),
        )
        report = []
        for fold_id in self.folds:
            keys = (fold_id, TRAIN), (fold_id, VALID)
            report.append(
                (
                    fold_id,
                    *(sizes.get(key, 0) for key in keys),
                    *map(aucs.get, keys),
                    *summary,
                )
            )
        schema = f"""{FOLD} int, n_train bigint, n_valid bigint, auc_train double, auc_valid double,
            train_mean double, train_std double, valid_mean double, valid_std double, auc_pooled double"""
        return small_table(predictions_df.sparkSession, report, schema)


def fit_folds(
    estimator: DataclassEstimator,
    rows: Rows,
    folds: Mapping[int, Fold],
    store: ModelStore,
    *,
    parallelism: int = 5,
) -> FoldModels:
    """Fit or load one model per fold of the materialised ``rows``, saving each model as soon as it is fitted.

    If ``rows`` is a factory, it is called only when a model needs fitting. Larger inputs reduce the number of
    concurrent fits, which does not affect the models. Shuffle files left by building the input and by earlier folds
    are cleaned up before a fit writes its own.
    """
    signatures = {
        fold_id: f"{estimator!r} on {fold!r}" for fold_id, fold in folds.items()
    }
    folds_to_fit = [
        fold_id
        for fold_id in folds
        if store.must_fit(f"fold{fold_id}", signatures[fold_id])
    ]
    df = built(rows) if folds_to_fit else None
    if len(folds_to_fit) > 1:
        saturation_rows = (
            BUSY_ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        parallelism = min(parallelism, math.ceil(saturation_rows / max(df.count(), 1)))

    def load_or_fit(fold_id: int) -> DataclassModel:
        if fold_id not in folds_to_fit:
            return store.load(f"fold{fold_id}")
        if fold_id == folds_to_fit[0] or fold_id in folds_to_fit[parallelism:]:
            clean_unused_shuffles(df.sparkSession)
        return store.save(
            f"fold{fold_id}",
            signatures[fold_id],
            estimator.fit(select_fold_rows(df, folds[fold_id])),
        )

    return FoldModels(folds, run_concurrently(load_or_fit, folds, parallelism))
