"""Histogram-based gradient boosting for tables with missing values, high-cardinality categories and multiple labels.

MLlib's GBT has no warm start or early stopping patience, gives its first tree full weight regardless of the learning
rate, and converts and bins all rows again on every fit. Here rows are binned once. Each pass grows a forest on the
current gradient, with one Spark job per level to aggregate rows by leaf, feature and bin. It then sets each leaf value
to the optimal step for the loss times the learning rate (Friedman, 2001), and evaluates the validation rows after every
tree. The evaluation scan also computes the root histograms for the next pass.

When deduplication leaves few enough rows for a single task, job overhead would dominate. Each booster then runs the
same passes inside its own task.
"""

import sys
from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from itertools import groupby, islice
from typing import Literal, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    exp,
    expr,
    lit,
    struct,
    when,
)

from tabloom.features.base import DataclassEstimator, Saved, DataclassModel
from tabloom.features.tree_inputs import (
    TreeFeatureEncoderModel,
    clamp_batch,
    fit_encoding,
)
from tabloom.functions.keys import seeded_hash
from tabloom.models import get_prediction_column_name
from tabloom.models.binning import (
    BinnedRows,
    BinEdges,
    collect_and_clean_shuffle,
    fit_bin_edges,
    count_bin_patterns,
)
from tabloom.models.blocks import (
    Fit,
    InMemoryBlocks,
    histograms,
    leaf_sums,
    margin_quantiles,
    margin_slices,
    iter_staged_margins,
    measure_sums,
    measures_and_roots,
    pairs_won,
)
from tabloom.models.forests import ForestBuilder, Tree, to_bins
from tabloom.models.objectives import OBJECTIVES
from tabloom.operators.columns import columns_except, named
from tabloom.operators.partitioning import shard_count
from tabloom.operators.splits import ROLE, SEED, TRAIN, VALID, is_train, is_valid

# Lets tasks train a booster without this package installed, provided BoosterTrainer references no class needing Spark.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Every level of a forest is a Spark job, so tasks must be large enough to justify the scheduling overhead.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000
# Maximum number of boosters whose leaves are aggregated in the same scans, which bounds histogram memory.
MAX_FITS_SHARING_LEAVES = 15
# Number of trees to grow when there are no validation rows for early stopping.
TREES_WITHOUT_VALIDATION = 100
# Role for training rows encoded as at inference time, with category encodings fitted on all training rows.
RESCORED = "rescored"

# Always quote this alias in annotations so that it is not pickled and sent to executors.
Rows = BinnedRows | InMemoryBlocks


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Trees grow level-wise to the maximum depth that ``num_leaves`` allows. The ``trees_per_pass`` trees share one
    gradient and differ in their row and feature samples; 1 gives classic boosting at the cost of many more scans.

    Training stops after ``patience`` trees with no improvement, however small, in the validation metric ``stop_on``.
    Trees up to the best iteration are kept. ``trace_training`` also records metrics on the training rows.
    """

    objective: Literal["binary", "absolute", "squared"]
    learning_rate: float = 0.05
    num_leaves: int = 32
    max_trees: int = 1000
    min_data_in_leaf: int = 20
    bagging_fraction: float = 0.6
    feature_fraction: float = 0.8
    max_bins: int = 32
    trees_per_pass: int = 10
    patience: int = 15
    stop_on: Literal["error", "auc"] = "error"
    trace_training: bool = False
    seed: int = SEED

    def new_forest(self, n_grown: int) -> ForestBuilder:
        """Create the forest builder for the pass that starts after ``n_grown`` trees."""
        n_trees = min(self.trees_per_pass, self.max_trees - n_grown)
        depth = self.num_leaves.bit_length() - 1
        return ForestBuilder(
            n_trees,
            depth,
            self.min_data_in_leaf,
            self.feature_fraction,
            self.seed_after(n_grown),
        )

    def seed_after(self, n_grown: int) -> tuple[int, int]:
        """Return the seed for the pass that starts after ``n_grown`` trees."""
        return self.seed % 2**64, n_grown


@dataclass(eq=False)
class Booster(Saved):
    """A fitted tree ensemble with its leaf values and per-iteration metrics.

    ``shares`` holds the feature importances. ``curves`` has keys such as ``valid_error`` and ``rescored_auc``, and
    includes iterations beyond the trees that were kept.
    """

    objective: str
    start: float
    edges: BinEdges
    trees: Sequence[Tree]
    leaf_steps: Sequence[Sequence[float]]
    shares: Sequence[float]
    curves: Mapping[str, Sequence[float | None]]

    def score(self, *features: Column) -> Column:
        """Predict the positive-class probability or regression value from feature arrays, clamped or not."""
        # Capture plain values in the closure so that executors do not need the Booster class installed.
        base_margin = self.start
        edges = self.edges
        trees = self.trees
        leaf_values = self.leaf_steps

        @arrow_udf("double")
        def margin(*arrays: pa.Array) -> pa.Array:
            bins = to_bins(
                np.hstack(
                    [clamp_batch(array).reshape(len(array), -1) for array in arrays]
                ),
                edges,
            )
            return pa.array(
                deque(
                    iter_staged_margins(bins, base_margin, trees, leaf_values), maxlen=1
                ).pop()
            )

        return (
            1 / (1 + exp(-margin(*features)))
            if self.objective == "binary"
            else margin(*features)
        )

    def trace(self, metric: str) -> list[tuple[int, float | None, float | None, bool]]:
        """Return (tree count, training metric, validation metric, is best iteration) for each iteration."""
        train = self.curves[f"{RESCORED}_{metric}"]
        valid = self.curves.get(f"{VALID}_{metric}", [None] * len(train))
        return [
            (n, *values, n == len(self.leaf_steps))
            for n, values in enumerate(zip(train, valid), start=1)
        ]


@dataclass(eq=False)
class BoosterState:
    """Mutable training state of a booster. ``gains`` holds the error reduction of every split in its trees."""

    label: str
    settings: BoostingSettings
    keeps_trees: bool = True
    start: float = 0.0
    trees: list[Tree] = field(default_factory=list)
    gains: list[list[float]] = field(default_factory=list)
    leaf_steps: list[list[float]] = field(default_factory=list)
    curves: dict[str, list[float | None]] = field(default_factory=dict)

    def best_and_last(self) -> tuple[int, int]:
        """Return the best iteration so far and the iteration at which training stops without further improvement."""
        settings = self.settings
        valid_curve = self.curves.get(f"{VALID}_{settings.stop_on}")
        if valid_curve is None:
            return (min(TREES_WITHOUT_VALIDATION, settings.max_trees),) * 2
        errors = (
            [-(auc or 0.0) for auc in valid_curve]
            if settings.stop_on == "auc"
            else valid_curve
        )
        best_iter = 1
        for n_trees, error in enumerate(errors, start=1):
            if (
                n_trees <= best_iter + settings.patience
                and error < errors[best_iter - 1]
            ):
                best_iter = n_trees
        return best_iter, min(best_iter + settings.patience, settings.max_trees)

    def is_growing(self) -> bool:
        """Return whether the booster needs more trees."""
        return len(self.leaf_steps) < self.best_and_last()[1]


def _finalise_booster(state: BoosterState, edges: BinEdges) -> Booster:
    """Build a booster truncated at the best iteration. Feature importances weight all trees with a split equally."""
    best_iter, last_iter = state.best_and_last()
    importances = np.zeros(len(edges))
    for tree, gains in zip(state.trees[:best_iter], state.gains):
        for (_, feature, _), gain_fraction in zip(tree, np.divide(gains, sum(gains))):
            importances[feature] += gain_fraction
    importances = (importances / (importances.sum() or 1)).tolist()
    curves = {name: values[:last_iter] for name, values in state.curves.items()}
    trees = state.trees[:best_iter]
    leaf_values = state.leaf_steps[:best_iter]
    return Booster(
        state.settings.objective,
        state.start,
        edges,
        trees,
        leaf_values,
        importances,
        curves,
    )


@dataclass(frozen=True)
class BoosterTrainer:
    """Runs the boosting passes. ``places`` maps each label to the indices of its features in a binned row."""

    places: Mapping[str, Sequence[int]]
    label_means: Mapping[str, float]
    n_bins: int

    @cached_property
    def _histograms(self) -> Callable:
        return partial(histograms, n_bins=self.n_bins)

    @cached_property
    def _measures_and_roots(self) -> Callable:
        return partial(measures_and_roots, n_bins=self.n_bins, training_role=TRAIN)

    def grow(
        self,
        rows: "Rows",
        states: Sequence[BoosterState],
        eval_fn: Callable[..., Mapping] | None = None,
    ) -> None:
        """Train boosters with the same objective until each one stops, sharing scans between them.

        Without ``eval_fn``, the objective's default metrics are computed in the scan that starts the next pass.
        """
        self._start(rows, states)
        root_hists = {}
        while active := [
            (booster_id, state)
            for booster_id, state in enumerate(states)
            if state.is_growing()
        ]:
            fits = []
            for offset in range(0, len(active), MAX_FITS_SHARING_LEAVES):
                fits += self._add_forests(
                    rows,
                    dict(active[offset : offset + MAX_FITS_SHARING_LEAVES]),
                    root_hists,
                )
            metrics, root_hists = (
                (eval_fn(rows, fits), {})
                if eval_fn
                else self._means_and_roots(rows, states, fits)
            )
            for (booster_id, curve, _), value in sorted(metrics.items()):
                states[booster_id].curves.setdefault(curve, []).append(value)
            if active_fits := [fit for fit in fits if states[fit.number].is_growing()]:
                rows.advance(active_fits)

    def grow_one(
        self, states: Sequence[BoosterState], booster_id: int, rows: InMemoryBlocks
    ) -> dict[str, object]:
        """Train one booster inside a task and return its updated state as plain values."""
        self.grow(rows, [states[booster_id]], _means)
        return {
            name: value
            for name, value in vars(states[booster_id]).items()
            if name != "settings"
        }

    def _fit(self, booster_id: int, state: BoosterState, trees: Sequence[Tree]) -> Fit:
        settings = state.settings
        columns = self.places[state.label]
        sampling = settings.bagging_fraction, settings.seed_after(len(state.leaf_steps))
        return Fit(
            booster_id,
            state.label,
            columns,
            settings.objective,
            state.start,
            *sampling,
            trees,
        )

    def _start(self, rows: "Rows", states: Sequence[BoosterState]) -> None:
        """Set each base margin to the optimal constant: the mean, median or log odds of the training labels."""
        objective = states[0].settings.objective
        base_margins = np.array([self.label_means[state.label] for state in states])
        if objective == "binary":
            base_margins = np.log(
                base_margins.clip(min=1e-15) / (1 - base_margins).clip(min=1e-15)
            )
        elif objective == "absolute":
            root_only_fits = [
                self._fit(booster_id, state, [[]])
                for booster_id, state in enumerate(states)
            ]
            base_margins = [
                median for (median,) in _compute_leaf_values(rows, root_only_fits)
            ]
        for state, base_margin in zip(
            states, map(_round_for_reproducibility, base_margins), strict=True
        ):
            state.start = base_margin

    def _means_and_roots(
        self, rows: "BinnedRows", states: Sequence[BoosterState], fits: Sequence[Fit]
    ) -> tuple[dict, dict]:
        """Compute the new trees' metrics (see :func:`_means`) and the next pass's root histograms in one scan."""
        lookahead_fits = []
        for fit in fits:
            state = states[fit.number]
            forest = state.settings.new_forest(len(state.leaf_steps))
            next_fit = replace(
                self._fit(fit.number, state, forest.trees), wanted=forest.wanted
            )
            lookahead_fits.append(replace(fit, following=next_fit))
        totals = rows.totals(self._measures_and_roots, lookahead_fits, training=None)
        root_hists = {
            (fit.number, tree): totals.pop((fit.number, tree))
            for fit in lookahead_fits
            for tree in fit.following.wanted
        }
        return _sums_to_means(totals), root_hists

    def _add_forests(
        self,
        rows: "Rows",
        states: Mapping[int, BoosterState],
        root_hists: dict[tuple, np.ndarray],
    ) -> list[Fit]:
        """Grow each booster's next forest and return the new trees with their leaf values.

        The first level pops its histograms from ``root_hists`` if they were precomputed.
        """
        forests = {
            booster_id: state.settings.new_forest(len(state.leaf_steps))
            for booster_id, state in states.items()
        }
        fits = [
            self._fit(booster_id, states[booster_id], forest.trees)
            for booster_id, forest in forests.items()
        ]
        while level_fits := [
            replace(fit, wanted=wanted)
            for fit in fits
            if (wanted := forests[fit.number].wanted)
        ]:
            totals = (
                root_hists
                if (level_fits[0].number, 0) in root_hists
                else rows.totals(self._histograms, level_fits, training=True)
            )
            for fit in level_fits:
                forests[fit.number].split(
                    np.concatenate(
                        [totals.pop((fit.number, tree)) for tree in fit.wanted]
                    )
                )

        completed_fits = []
        for fit, raw_leaf_values in zip(fits, _compute_leaf_values(rows, fits)):
            state = states[fit.number]
            leaf_values = map(
                _round_for_reproducibility,
                state.settings.learning_rate * raw_leaf_values,
            )
            completed_fits.append(
                replace(
                    fit,
                    steps=[
                        list(islice(leaf_values, len(tree) + 1)) for tree in fit.trees
                    ],
                )
            )
            state.leaf_steps += completed_fits[-1].steps
            if state.keeps_trees:
                state.trees += fit.trees
                state.gains += forests[fit.number].gains
        return completed_fits


@dataclass(frozen=True)
class TreeData:
    """One fold's encoded rows, with the features for all labels in ``_features``, and each feature's bin edges."""

    inputs: TreeFeatureEncoderModel
    rows: DataFrame
    edges: BinEdges
    n_tasks: int
    n_train: Mapping[str, int]
    n_valid: Mapping[str, int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        labels: Sequence[str],
        settings: BoostingSettings,
    ) -> Self:
        """Fit the feature encoder and bin edges on the training rows, then encode all rows."""

        def count_labelled(condition: Column) -> Column:
            return struct(
                *[count(when(condition, col(label))).alias(label) for label in labels]
            )

        counts = (
            count("*"),
            count_if(is_train()),
            count_labelled(is_train()),
            count_labelled(is_valid()),
        )
        n_rows, n_train_rows, n_train, n_valid = rows.agg(*counts).first()
        robust = settings.objective == "absolute"
        encoder, encode = fit_encoding(
            rows, features, labels, settings.seed, robust=robust
        )
        features_col = concat(*encoder.columns).alias("_features")
        sampling_hash = seeded_hash(
            settings.seed + 1, *map(named, columns_except(rows, [ROLE]))
        ).alias("_hash")
        train_df = rows.filter(is_train()).select("*", sampling_hash)
        encoded_df = encode(rows)

        def add_features(sample_df: DataFrame) -> DataFrame:
            return encode(sample_df).select("*", features_col)

        edges = fit_bin_edges(
            train_df, add_features, n_train_rows, encoder.width, settings.max_bins
        )
        if settings.trace_training:
            encoded_df = encoded_df.unionByName(
                encoder.transform(rows.filter(is_train())).withColumn(
                    ROLE, lit(RESCORED)
                )
            )
        if settings.objective == "binary":
            # Rows are deduplicated and a label can only be 0, 1 or null, which bounds the row count.
            n_rows = min(n_rows, count_bin_patterns(edges) * 3 ** len(labels))
        n_tasks = shard_count(n_rows, min_rows=MIN_TASK_ROWS, max_rows=MAX_TASK_ROWS)
        return cls(
            encoder,
            encoded_df.select(ROLE, *labels, features_col),
            edges,
            n_tasks,
            n_train.asDict(),
            n_valid.asDict(),
        )

    def edges_of(self, label: str) -> BinEdges:
        """Return the bin edges in the feature order used by the booster for ``label``."""
        return [self.edges[index] for index in self.inputs.places(label)]

    def grow(self, states: Sequence[BoosterState]) -> None:
        """Train boosters with the same objective until each one stops."""
        if not states:
            return
        feature_indices = {label: self.inputs.places(label) for label in self.n_train}
        trainer = BoosterTrainer(
            feature_indices, self.inputs.label_means, max(map(len, self.edges)) + 1
        )
        rows = BinnedRows(self.rows, list(self.n_train), self.edges, self.n_tasks)
        try:
            if states[0].settings.stop_on == "auc":
                trainer.grow(rows, states, self._areas)
            elif self.n_tasks > 1:
                trainer.grow(rows, states)
            else:
                for booster_id, updates in rows.in_own_tasks(
                    partial(trainer.grow_one, states), len(states)
                ).items():
                    vars(states[booster_id]).update(updates)
        finally:
            rows.release()

    def _areas(
        self, rows: BinnedRows, fits: Sequence[Fit]
    ) -> dict[tuple, float | None]:
        """Compute the exact ROC AUC after each new tree by ranking margin ranges in parallel and merging the counts."""
        edges, aucs = {}, {}
        if self.n_tasks > 1:
            quantiles = rows.totals(
                partial(margin_quantiles, n_slices=self.n_tasks), fits, training=False
            )
            edges = {key: sums[1:] / sums[0] for key, sums in quantiles.items()}
        slices = rows.scan(
            partial(margin_slices, edges=edges), fits, training=False
        ).groupByKey(self.n_tasks)
        for metric_key, ranges in groupby(
            sorted(collect_and_clean_shuffle(slices.mapValues(pairs_won)).items()),
            lambda item: item[0][:3],
        ):
            n_neg, n_pos, concordant = np.transpose([counts for _, counts in ranges])
            n_pairs = n_neg.sum() * n_pos.sum()
            n_concordant = (concordant + n_pos * (n_neg.cumsum() - n_neg)).sum()
            aucs[metric_key] = float(n_concordant / n_pairs) if n_pairs else None
        return aucs


def _compute_leaf_values(rows: "Rows", fits: Sequence[Fit]) -> list[np.ndarray]:
    """Return the optimal leaf values for each fit, concatenated in tree order."""
    sums = {fit.number: {} for fit in fits}
    for (booster_id, name), values in rows.totals(
        leaf_sums, fits, training=True
    ).items():
        sums[booster_id][name] = values
    return [OBJECTIVES[fit.objective].best_step(sums[fit.number]) for fit in fits]


def _means(rows: "Rows", fits: Sequence[Fit]) -> dict[tuple, float]:
    """Compute the objective's metrics after each new tree."""
    return _sums_to_means(rows.totals(measure_sums, fits, training=False))


def _sums_to_means(sums: Mapping[tuple, np.ndarray]) -> dict[tuple, float]:
    return {metric_key: float(total / n) for metric_key, (total, n) in sums.items()}


def _round_for_reproducibility(value: float) -> float:
    """Round to seven significant digits so that floating-point noise in distributed sums does not change the fit."""
    return float(f"{value:.7g}")


@dataclass(eq=False)
class BoostedTreesModel(DataclassModel):
    """A feature encoder and one booster per label. A label that had no training rows is predicted as null."""

    labels: Sequence[str]
    inputs: TreeFeatureEncoderModel
    boosters: Mapping[str, Booster]

    def importances(self) -> list[tuple[str, str, float]]:
        """Return (label, feature, importance) rows, where importance is the feature's normalised split gain."""
        return [
            (label, feature, float(importance))
            for label, booster in self.boosters.items()
            for feature, importance in zip(
                self.inputs.features, booster.shares, strict=True
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict_with_models(
            dataset, {0: self}, lambda label, _: get_prediction_column_name(label)
        )


def predict_with_models(
    rows: DataFrame,
    models: Mapping[int, BoostedTreesModel],
    get_output_name: Callable[[str, int], str],
) -> DataFrame:
    """Add a prediction column for each model and label, named ``get_output_name(label, model_id)``.

    All category lookups are joined first. With no join between the models, a task scores them all in a single
    Python worker, which receives their shared numeric features only once.
    """
    predictions, temp_cols = {}, []
    for index, (model_id, model) in enumerate(models.items()):
        rows, (numeric_expr, *category_exprs), lookup_cols = model.inputs.looked_up(
            rows, prefix=f"_means{index}_"
        )
        temp_cols += lookup_cols
        predictions |= {
            get_output_name(label, model_id): lit(None).cast("double")
            for label in model.labels
        }
        expr_by_label = dict(zip(model.inputs.label_means, category_exprs, strict=True))
        for label, booster in model.boosters.items():
            predictions[get_output_name(label, model_id)] = booster.score(
                expr(numeric_expr), expr(expr_by_label[label])
            )
    return rows.withColumns(predictions).drop(*temp_cols)


@dataclass(eq=False)
class BoostedTrees(DataclassEstimator):
    """Fits one booster per label, training them together. A row with a null label is excluded for that label only."""

    features: Sequence[str]
    labels: Sequence[str]
    settings: BoostingSettings
    # Format version. It is part of a saved model's signature, so models in an older format are treated as missing.
    layout: int = field(default=2, init=False)

    def _fit(self, dataset: DataFrame) -> BoostedTreesModel:
        data = TreeData.of(dataset, self.features, self.labels, self.settings)
        states = [
            BoosterState(label, self.settings)
            for label in self.labels
            if data.n_train[label]
        ]
        data.grow(states)
        boosters = {
            state.label: _finalise_booster(state, data.edges_of(state.label))
            for state in states
        }
        return BoostedTreesModel(self.labels, data.inputs, boosters)
