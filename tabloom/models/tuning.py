"""Random search over boosted-tree hyperparameters (Bergstra and Bengio, 2012). All trials can run in parallel."""

import math
import random
import statistics
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Literal

from pyspark.sql import DataFrame

from tabloom.concurrency import run_concurrently
from tabloom.models.boosting import BoostingSettings, BoosterState, TreeData
from tabloom.operators.splits import Fold, select_fold_rows


@dataclass(frozen=True)
class ParamRange:
    """The search range of a hyperparameter, with inclusive bounds."""

    low: float
    high: float
    scale: Literal["integer", "uniform", "log"] = "uniform"

    def draw(self, rng: random.Random) -> float:
        """Sample a random value from the range."""
        if self.scale == "integer":
            return rng.randint(int(self.low), int(self.high))
        if self.scale == "log":
            return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
        return rng.uniform(self.low, self.high)


@dataclass(frozen=True)
class Trial:
    """An evaluated set of hyperparameters and its unweighted mean validation accuracy across folds."""

    number: int
    settings: BoostingSettings
    accuracy: float


def sample_settings(
    base: BoostingSettings, space: Mapping[str, ParamRange], n_trials: int
) -> list[BoostingSettings]:
    """Return ``n_trials`` copies of ``base`` with values sampled from the search space, seeded by ``base.seed``."""
    if unknown_params := sorted(set(space) - {field.name for field in fields(base)}):
        raise ValueError(f"The boosted trees have no setting for {unknown_params}")
    rng = random.Random(base.seed)
    return [
        replace(
            base, **{name: param_range.draw(rng) for name, param_range in space.items()}
        )
        for _ in range(n_trials)
    ]


def run_trials(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    folds: Mapping[int, Fold],
    candidates: Sequence[BoostingSettings],
) -> list[Trial]:
    """Cross-validate every candidate classifier. Each fold is encoded once, and candidates share the passes over it."""

    def evaluate_fold(fold_id: int) -> list[float]:
        data = TreeData.of(
            select_fold_rows(df, folds[fold_id]), features, [label], candidates[0]
        )
        has_train_and_valid = data.n_train[label] and data.n_valid[label]
        boosters = [
            BoosterState(label, settings, keeps_trees=False)
            for settings in candidates
            if has_train_and_valid
        ]
        data.grow(boosters)
        return [
            booster.curves["valid_accuracy"][booster.best_and_last()[0] - 1]
            for booster in boosters
        ]

    fold_accuracies = list(
        filter(None, run_concurrently(evaluate_fold, folds).values())
    )
    if not fold_accuracies:
        raise ValueError("No fold has both training and validation rows")
    mean_accuracies = map(statistics.fmean, zip(*fold_accuracies))
    return [
        Trial(number, *trial)
        for number, trial in enumerate(zip(candidates, mean_accuracies, strict=True))
    ]


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest accuracy, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.accuracy, -trial.number))
