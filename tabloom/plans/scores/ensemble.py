"""Ensembles of the base models: simple averaging, weighted averaging and Lasso stacking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabloom.functions.numeric import clip
from tabloom.functions.rowwise import all_not_null, blend_mean, blend_weighted, row_mean
from tabloom.models import get_prediction_column_name
from tabloom.models.folds import fit_folds
from tabloom.models.linear import Lasso
from tabloom.models.store import Mode, ModelStore
from tabloom.operators.columns import stack_datasets
from tabloom.operators.metrics import MODEL_COLUMN, compare_models, roc_auc
from tabloom.operators.reshape import melt
from tabloom.operators.splits import (
    FOLD,
    ROLE,
    TRAIN,
    assign_stratified_folds,
    assign_stratified_holdout,
    is_train,
    is_valid,
    numbered_folds,
)
from tabloom.plans import job
from tabloom.plans.scores.reports import BASE_MODELS, ID, LABEL, read_scores
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import small_table

WEIGHTS = (0.3, 0.3, 0.4)
BLENDS = ("blend_mean", "blend_weighted")

STACKER = Lasso(BASE_MODELS, LABEL, penalty=0.01)
TEST_SHARE = 0.8


def add_blends(scores: DataFrame) -> DataFrame:
    """Add the simple and weighted means of the base model scores. Both are null if any score is null."""
    columns = [col(name) for name in BASE_MODELS]
    return scores.withColumns(
        {
            "blend_mean": blend_mean(columns),
            "blend_weighted": blend_weighted(columns, WEIGHTS),
        }
    )


def _read_complete_cases(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_scores(spark, input_dir).filter(all_not_null(BASE_MODELS))


@job
def blend_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Blend each row's scores by simple mean, weighted mean, and the mean of its non-null scores."""
    non_null_mean = row_mean([col(name) for name in BASE_MODELS]).alias(
        "blend_available"
    )
    return add_blends(read_scores(spark, input_dir)).select(ID, *BLENDS, non_null_mean)


@job
def compare_models_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each base model and both mean blends, on rows with no missing scores."""
    return compare_models(
        add_blends(_read_complete_cases(spark, input_dir)),
        LABEL,
        [*BASE_MODELS, *BLENDS],
    )


@job
def stack_lasso_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit the Lasso stacker on all complete cases, and report its intercept and the weight of each base model."""
    model = STACKER.fit(
        _read_complete_cases(spark, input_dir).withColumn(ROLE, lit(TRAIN))
    )
    coefficients = [("intercept", model.intercept), *zip(BASE_MODELS, model.weights)]
    return small_table(spark, coefficients, "term string, coefficient double")


@job
def ensemble_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    mode: Mode = "train"
) -> DataFrame:
    """Cross-validate the stacker on 20% of the complete cases, and compare all three blends on the remaining 80%.

    Writes ``models`` (one stacker per fold) and ``auc.csv``, the train and test AUC of every model and blend.
    """
    output = OutputFolder(spark, output_dir)
    split_df = stage(
        assign_stratified_holdout(
            _read_complete_cases(spark, input_dir), LABEL, ID, valid_share=TEST_SHARE
        )
    )
    train_df = stage(assign_stratified_folds(split_df.filter(is_train()), LABEL, ID))
    models = fit_folds(STACKER, train_df, numbered_folds(), ModelStore(output, mode))

    stacked_score = when(
        col(FOLD).isNull(), col(get_prediction_column_name(LABEL))
    ).otherwise(models.held_out(LABEL))
    blended = add_blends(
        models.predict(stack_datasets(train=train_df, test=split_df.filter(is_valid())))
    )
    blended = blended.withColumn("blend_stacked", clip(stacked_score, 0.0, 1.0))

    scores = melt(
        blended,
        ["dataset", LABEL],
        [*BASE_MODELS, *BLENDS, "blend_stacked"],
        MODEL_COLUMN,
        "score",
    )
    output.csv("auc", roc_auc(scores, LABEL, "score", ["dataset", MODEL_COLUMN]))
    return blended.select(ID, LABEL, "dataset", FOLD, *BLENDS, "blend_stacked")
