"""Survival classifiers: cross-validated boosted trees, hyperparameter tuning and four holdout-validated models.

The holdout jobs write ``model`` and ``accuracy.csv``, and return a predicted probability and label per passenger.
"""

from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabloom.features.base import DataclassEstimator
from tabloom.features.encode import CategoryEncoder
from tabloom.features.impute import Fill
from tabloom.functions.numeric import threshold_label
from tabloom.models import get_prediction_column_name
from tabloom.models.boosting import BoostingSettings
from tabloom.models.classification import cross_validate
from tabloom.models.linear import Logistic
from tabloom.models.network import Network, NetworkSettings
from tabloom.models.prepared import Prepared
from tabloom.models.store import Mode
from tabloom.models.svm import KernelSvm
from tabloom.models.tuning import (
    ParamRange,
    select_best_trial,
    sample_settings,
    run_trials,
)
from tabloom.operators.columns import ColumnRoles
from tabloom.operators.metrics import accuracy
from tabloom.operators.splits import (
    ROLE,
    TRAIN,
    assign_stratified_folds,
    assign_stratified_holdout,
    is_valid,
    numbered_folds,
)
from tabloom.plans import job
from tabloom.plans.survival.features import (
    ID,
    LABEL,
    MODEL_INPUTS,
    MODEL_PREPROCESSING,
    NUMERIC_PREPROCESSING,
    SCALED_INPUTS,
    UNKNOWN_CABIN,
    read_passengers,
)
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import exists, read_json, stage
from tabloom.sources.tables import read_table, small_table

TREE_ROLES = ColumnRoles([ID], ["pclass", "sex", "age", "fare"], [LABEL])
TREE_SETTINGS = BoostingSettings(
    "binary", learning_rate=0.05, num_leaves=32, max_trees=1000
)

TUNING_FEATURES = ("pclass", "fare")
TUNING_BASE_SETTINGS = BoostingSettings(
    "binary", learning_rate=0.02, max_trees=100_000, trees_per_pass=40
)
TUNING_SPACE = {
    "num_leaves": ParamRange(8, 256, "integer"),
    "min_data_in_leaf": ParamRange(5, 200, "integer"),
    "feature_fraction": ParamRange(0.5, 1.0),
    "bagging_fraction": ParamRange(0.5, 1.0),
}
# Hyperparameters of second-order boosters that this implementation does not support. They are null in the trial table.
UNSUPPORTED_SETTINGS = ("min_sum_hessian", "lambda_l1", "lambda_l2")

NETWORK_SETTINGS = NetworkSettings(
    "binary", hidden_units=(10, 10, 5), max_epochs=10_000
)
CABIN_PREPROCESSING = [
    Fill.constant({"berth": "cabin"}, "None"),
    CategoryEncoder(index=["berth"], reserved=UNKNOWN_CABIN),
]

LOGISTIC = Prepared(MODEL_PREPROCESSING, Logistic(MODEL_INPUTS, LABEL, cost=1.0))
KERNEL_SVM = Prepared(MODEL_PREPROCESSING, KernelSvm(MODEL_INPUTS, LABEL, cost=1.0))
NETWORK = Prepared(
    MODEL_PREPROCESSING, Network(MODEL_INPUTS, [], [LABEL], NETWORK_SETTINGS)
)
EMBEDDING_NETWORK = Prepared(
    [*NUMERIC_PREPROCESSING, *CABIN_PREPROCESSING],
    Network(
        tuple(SCALED_INPUTS),
        ["berth_index"],
        [LABEL],
        replace(NETWORK_SETTINGS, hidden_units=(50, 20)),
    ),
)


def _run_holdout(
    estimator: DataclassEstimator,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    passengers = read_passengers(spark, input_dir).select(
        ID, LABEL, "pclass", "age", "embarked", "cabin"
    )
    split_df = stage(assign_stratified_holdout(passengers, LABEL, ID))
    pred = col(get_prediction_column_name(LABEL))
    scored = output.model("model", estimator.fit(split_df)).transform(split_df)
    scored = stage(
        scored.select(
            ID,
            LABEL,
            ROLE,
            pred.alias("pred"),
            threshold_label(pred).alias("pred_label"),
        )
    )
    output.csv("accuracy", accuracy(scored.filter(is_valid()), LABEL, ["pred"]))
    return scored


@job
def stratified_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign a random 20% holdout stratified by survival, accurate to within one passenger per class."""
    return assign_stratified_holdout(
        read_passengers(spark, input_dir).select(ID, LABEL), LABEL, ID
    )


@job
def survival_resumable_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "resume",
    folds: Iterable[int] | None = None,
) -> DataFrame:
    """Cross-validate boosted trees, fitting only the folds without a saved model, and export 0/1 test labels.

    ``mode="load"`` skips training altogether. Writes ``models``, ``held_out_predictions``, ``fold_auc.csv``,
    ``importances.csv`` and ``submission.csv``.
    """
    output = OutputFolder(spark, output_dir)
    run = cross_validate(
        read_passengers(spark, input_dir),
        TREE_ROLES,
        TREE_SETTINGS,
        output,
        mode=mode,
        folds=folds,
    )
    predictions = run.report_and_score(
        read_table(spark, input_dir, "passenger_test"), as_labels=True
    )
    return predictions.withColumn("pred_label", threshold_label(col("pred")))


@job
def survival_tuning_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    n_trials: int = 30,
) -> DataFrame:
    """Search tree settings for the best five-fold accuracy; return all trials and write ``best_settings.json``."""
    passengers = read_passengers(spark, input_dir).select(ID, LABEL, *TUNING_FEATURES)
    folds_df = stage(assign_stratified_folds(passengers, LABEL, ID))
    candidates = sample_settings(TUNING_BASE_SETTINGS, TUNING_SPACE, n_trials)
    trials = run_trials(folds_df, TUNING_FEATURES, LABEL, numbered_folds(), candidates)
    best_trial = select_best_trial(trials)
    OutputFolder(spark, output_dir).json(
        "best_settings", {"trial": best_trial.number, **asdict(best_trial.settings)}
    )

    trial_rows = [
        (
            trial.number,
            *(getattr(trial.settings, name) for name in TUNING_SPACE),
            trial.accuracy,
            trial is best_trial,
        )
        for trial in trials
    ]
    schema = """trial int, num_leaves int, min_data_in_leaf int, feature_fraction double, bagging_fraction double,
        accuracy double, is_best boolean"""
    unsupported = [
        lit(None).cast("double").alias(name) for name in UNSUPPORTED_SETTINGS
    ]
    return small_table(spark, trial_rows, schema).select(
        "trial", *TUNING_SPACE, *unsupported, "accuracy", "is_best"
    )


@job
def survival_tuned_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "resume",
) -> DataFrame:
    """Cross-validate with the ``best_settings.json`` of the output folder, and export 0/1 test labels.

    The search runs first only if that file is missing. Writes what the resumable run writes, and returns the held-out
    and test predictions with the winning trial and its settings.
    """
    output = OutputFolder(spark, output_dir)
    if not exists(spark, output.path("best_settings.json")):
        survival_tuning_run(spark, input_dir, output.root)
    best_settings = read_json(spark, output.path("best_settings.json"))
    best_trial_columns = {
        name: lit(best_settings[name]) for name in ("trial", *TUNING_SPACE)
    }
    settings = BoostingSettings(
        **{name: value for name, value in best_settings.items() if name != "trial"}
    )

    roles = ColumnRoles([ID], TUNING_FEATURES, [LABEL])
    run = cross_validate(
        read_passengers(spark, input_dir), roles, settings, output, mode=mode
    )
    predictions = run.report_and_score(
        read_table(spark, input_dir, "passenger_test"), as_labels=True
    )
    return predictions.withColumns(
        {"pred_label": threshold_label(col("pred")), **best_trial_columns}
    )


@job
def survival_logistic(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an L2-regularised logistic regression on class, age and port, and validate it on a 20% holdout."""
    return _run_holdout(LOGISTIC, spark, input_dir, output_dir)


@job
def survival_logistic_test_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the logistic regression to convergence on the full training set, and score the test set."""
    model = LOGISTIC.fit(read_passengers(spark, input_dir).withColumn(ROLE, lit(TRAIN)))
    scored = model.transform(read_table(spark, input_dir, "passenger_test"))
    return scored.select(ID, col(get_prediction_column_name(LABEL)).alias("pred"))


@job
def survival_svm(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and validate an RBF-kernel SVM classifier with calibrated probabilities."""
    return _run_holdout(KERNEL_SVM, spark, input_dir, output_dir)


@job
def survival_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and validate a neural network with hidden layers of 10, 10 and 5 units on class, age and port."""
    return _run_holdout(NETWORK, spark, input_dir, output_dir)


@job
def survival_embedding_network(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and validate a neural network on class, age and a learned cabin embedding."""
    return _run_holdout(EMBEDDING_NETWORK, spark, input_dir, output_dir)
