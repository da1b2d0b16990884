"""Scale, evaluate, rank and export the base model scores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc_nulls_last

from tabloom.features.scale import MaxScaler
from tabloom.operators.metrics import accuracy, compare_models_approx
from tabloom.operators.ranking import top_k, with_file_position
from tabloom.plans import job
from tabloom.sources.files import scan
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.tables import read_table

ID, LABEL = "score_id", "truth"
BASE_MODELS = ("pred1", "pred2", "pred3")


def read_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labels and the scores of the three base models."""
    return read_table(spark, input_dir, "model_scores")


def _order_by_score_desc(score_col: str) -> list[Column]:
    return [desc_nulls_last(score_col), asc(ID)]


@job
def score_max_scale(spark: SparkSession, input_dir: str) -> DataFrame:
    """Scale each model's scores to [0, 1] by dividing by their maximum and clipping."""
    scores = read_scores(spark, input_dir)
    scaled_columns = {f"{name}_scaled": name for name in BASE_MODELS}
    return (
        MaxScaler(scaled_columns)
        .fit(scores)
        .transform(scores)
        .select(ID, *scaled_columns)
    )


@job
def approx_models_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.001, without ranking the scores."""
    auc_df = compare_models_approx(
        read_scores(spark, input_dir), LABEL, BASE_MODELS, max_error=0.001
    )
    return auc_df.withColumnRenamed("auc", "approx_auc")


@job
def threshold_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's classification accuracy at a threshold of 0.5."""
    return accuracy(read_scores(spark, input_dir), LABEL, BASE_MODELS)


@job
def top_scored_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 rows by the first model's score."""
    return top_k(
        read_scores(spark, input_dir).select(ID, LABEL, "pred1"),
        _order_by_score_desc("pred1"),
        20,
    )


@job
def export_sorted_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rows to ``sorted_scores.csv`` by descending ``pred3``, and return each row's position in the export."""
    sorted_df = (
        read_scores(spark, input_dir)
        .select(ID, "pred3")
        .orderBy(*_order_by_score_desc("pred3"))
    )
    exported_df = scan(
        spark,
        OutputFolder(spark, output_dir).csv("sorted_scores", sorted_df),
        sorted_df.schema,
    )
    return with_file_position(exported_df, "row_position").select(
        ID, "row_position", "pred3"
    )
