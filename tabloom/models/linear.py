"""Logistic regression and Lasso, fitted with MLlib on unscaled features and scored with column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from tabloom.features.base import DataclassEstimator, DataclassModel
from tabloom.models import get_prediction_column_name
from tabloom.operators.partitioning import DUPLICATE_COUNT_COLUMN, count_duplicates
from tabloom.operators.splits import is_train
from tabloom.sources.storage import stage

_SOLVER_PARAMS = {"standardization": False, "tol": 1e-12, "maxIter": 1000}


@dataclass(eq=False)
class LinearModel(DataclassModel):
    """An intercept and one weight per feature. With no training rows, all are None and predictions are null."""

    features: Sequence[str]
    labels: Sequence[str]
    intercept: float | None
    weights: Sequence[float | None]
    logistic: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            col(name) * weight
            for name, weight in zip(self.features, self.weights, strict=True)
        )
        margin = sum(terms, lit(self.intercept).cast("double"))
        return dataset.withColumn(
            get_prediction_column_name(self.labels[0]),
            1 / (1 + exp(-margin)) if self.logistic else margin,
        )


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(
        array(*[col(name).cast("double") for name in features])
    ).alias("features")


def build_weighted_examples(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Deduplicate training rows and weight them by count, giving the same loss with far less data per iteration."""
    return stage(count_duplicates(df.filter(is_train()).select(*features, label)))


def fit_logistic(
    train_df: DataFrame, features: Sequence[str], label: str, cost: float
) -> LinearModel:
    """Minimise ``cost`` times the summed log loss of weighted examples, plus half the sum of squared coefficients."""
    n_rows, min_label, max_label = train_df.agg(
        F.sum(DUPLICATE_COUNT_COLUMN), F.min(label), F.max(label)
    ).first()
    if min_label == max_label:
        return LinearModel(
            features, [label], min_label, [0.0] * len(features), logistic=False
        )
    estimator = LogisticRegression(
        labelCol=label,
        weightCol=DUPLICATE_COUNT_COLUMN,
        regParam=1 / (cost * n_rows),
        **_SOLVER_PARAMS
    )
    model = estimator.fit(
        train_df.select(label, DUPLICATE_COUNT_COLUMN, _assemble_features(features))
    )
    return LinearModel(
        features,
        [label],
        model.intercept,
        model.coefficients.toArray().tolist(),
        logistic=True,
    )


@dataclass(eq=False)
class Logistic(DataclassEstimator):
    """L2 logistic regression with an unpenalised intercept. If trained on a single class, it predicts that class."""

    features: Sequence[str]
    label: str
    cost: float = 1.0

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return fit_logistic(
            build_weighted_examples(dataset, self.features, self.label),
            self.features,
            self.label,
            self.cost,
        )


@dataclass(eq=False)
class Lasso(DataclassEstimator):
    """Minimises half the mean squared error plus ``penalty`` times the L1 norm of the weights, in one data pass."""

    features: Sequence[str]
    label: str
    penalty: float

    def _fit(self, dataset: DataFrame) -> LinearModel:
        train_df = dataset.filter(is_train()).select(
            self.label, _assemble_features(self.features)
        )
        if train_df.isEmpty():
            return LinearModel(
                self.features,
                [self.label],
                None,
                [None] * len(self.features),
                logistic=False,
            )
        model = LinearRegression(
            labelCol=self.label,
            regParam=self.penalty,
            elasticNetParam=1.0,
            solver="normal",
            **_SOLVER_PARAMS
        ).fit(train_df)
        weights = model.coefficients.toArray().tolist()
        return LinearModel(
            self.features, [self.label], model.intercept, weights, logistic=False
        )
