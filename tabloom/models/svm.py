"""An RBF-kernel support vector classifier that scales linearly with the number of rows.

The kernel is approximated with random Fourier features (Rahimi and Recht, 2007), which reduces training to a linear
problem for MLlib. Platt scaling then converts margins to probabilities (Platt, 1999).
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    cos,
    count_distinct,
    explode,
    lit,
    transform,
)
from pyspark.sql.types import DataType

from tabloom.features.base import DataclassEstimator, DataclassModel
from tabloom.functions.literals import json_literal
from tabloom.models.linear import LinearModel, fit_logistic, build_weighted_examples
from tabloom.operators.partitioning import DUPLICATE_COUNT_COLUMN
from tabloom.operators.splits import SEED

# Very weak regularization that still keeps the slope finite when the margins separate the classes perfectly.
_CALIBRATION_COST = 100.0

_FOURIER_TERMS_SCHEMA = (
    "array<struct<frequency: array<double>, phase: double, amplitude: double>>"
)

log = logging.getLogger(__name__)


def _compute_fourier_features(features: Sequence[str], terms: Sequence[dict]) -> Column:
    """Return an array column with ``amplitude * cos(frequency . x + phase)`` for each Fourier term."""

    def evaluate_term(term: Column) -> Column:
        angle = sum(
            (term["frequency"][i] * col(name) for i, name in enumerate(features)),
            term["phase"],
        )
        return term["amplitude"] * cos(angle)

    return transform(
        json_literal(json.dumps(terms), DataType.fromDDL(_FOURIER_TERMS_SCHEMA)),
        evaluate_term,
    )


def _margin(features: Sequence[str], terms: Sequence[dict]) -> Column:
    return aggregate(
        _compute_fourier_features(features, terms), lit(0.0), lambda acc, x: acc + x
    )


@dataclass(eq=False)
class KernelSvmModel(DataclassModel):
    """A fitted kernel SVM that sums Fourier terms (``waves``) into a margin and calibrates it to a probability."""

    features: Sequence[str]
    labels: Sequence[str]
    waves: Sequence[dict]
    calibration: LinearModel
    converged: bool

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins_df = dataset.withColumn("_margin", _margin(self.features, self.waves))
        return self.calibration.transform(margins_df).drop("_margin")


@dataclass(eq=False)
class KernelSvm(DataclassEstimator):
    """An SVM estimator with the RBF kernel ``exp(-gamma * distance ** 2)``.

    ``gamma`` defaults to 1 / (number of features x variance of all feature values). The solver runs until the relative
    change in its objective is below ``tolerance``. If it reaches ``max_iterations`` first, a warning is logged and the
    model's ``converged`` flag is false.
    """

    features: Sequence[str]
    label: str
    cost: float = 1.0
    gamma: float | None = None
    n_waves: int = 128
    tolerance: float = 1e-4
    max_iterations: int = 10_000
    seed: int = SEED

    def _fit(self, dataset: DataFrame) -> KernelSvmModel:
        examples_df = build_weighted_examples(dataset, self.features, self.label)
        terms, converged = self._fit_waves(examples_df)
        if not converged:
            log.warning(
                "The support-vector solver has not converged after %d iterations",
                self.max_iterations,
            )
        margins_df = examples_df.withColumn("_margin", _margin(self.features, terms))
        calibration = fit_logistic(
            margins_df, ["_margin"], self.label, _CALIBRATION_COST
        )
        return KernelSvmModel(
            self.features, [self.label], terms, calibration, converged
        )

    def _fit_waves(self, examples_df: DataFrame) -> tuple[list[dict], bool]:
        exploded_df = examples_df.withColumn("_x", explode(array(*self.features)))
        weight = col(DUPLICATE_COUNT_COLUMN)
        x = col("_x")
        n_classes, n_values, total, sum_squares = exploded_df.agg(
            count_distinct(self.label),
            F.sum(weight),
            F.sum(weight * x),
            F.sum(weight * x * x),
        ).first()
        if n_classes < 2:
            return [], True
        variance = sum_squares / n_values - (total / n_values) ** 2
        terms = self._draw_waves(
            self.gamma or (1 / (len(self.features) * variance) if variance > 0 else 1.0)
        )

        reg_param = len(self.features) / (self.cost * n_values)
        svc = LinearSVC(
            labelCol=self.label,
            weightCol=DUPLICATE_COUNT_COLUMN,
            regParam=reg_param,
            standardization=False,
        )
        svc.setTol(self.tolerance).setMaxIter(self.max_iterations)
        svc_model = svc.fit(
            examples_df.withColumn(
                "features",
                array_to_vector(_compute_fourier_features(self.features, terms)),
            )
        )
        coefficients = svc_model.coefficients.toArray().tolist()
        weighted_terms = [
            term | {"amplitude": term["amplitude"] * coef}
            for term, coef in zip(terms, coefficients)
        ]
        return weighted_terms, svc_model.summary().totalIterations < self.max_iterations

    def _draw_waves(self, gamma: float) -> list[dict]:
        rng = np.random.default_rng(self.seed)
        return [
            {
                "frequency": rng.normal(
                    scale=math.sqrt(2 * gamma), size=len(self.features)
                ).tolist(),
                "phase": rng.uniform(0, 2 * math.pi),
                "amplitude": math.sqrt(2 / self.n_waves),
            }
            for _ in range(self.n_waves)
        ]
