"""Gradient-boosted trees that predict log price, validated on a random 20% holdout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.models import get_prediction_column_name
from tabloom.models.boosting import BoostedTrees, BoostedTreesModel, BoostingSettings
from tabloom.operators.profile import drop_empty_columns
from tabloom.operators.splits import ROLE, assign_random_holdout
from tabloom.plans import job
from tabloom.plans.listings.cleaning import ID, LABEL, listing_clean
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import read_table, small_table

SETTINGS = BoostingSettings(
    "squared", learning_rate=0.1, num_leaves=32, max_trees=1000, trace_training=True
)

_LEARNING_CURVE_SCHEMA = (
    "n_trees int, train_mae double, valid_mae double, is_best boolean"
)


def _fit(
    spark: SparkSession, input_dir: str
) -> tuple[DataFrame, BoostedTreesModel, DataFrame]:
    """Return the train/validation data, the fitted model truncated to its best iteration, and the full learning curve."""
    split_df = stage(
        assign_random_holdout(
            listing_clean(spark, input_dir).dropna(subset=[LABEL]), ID
        )
    )
    model = BoostedTrees(
        drop_empty_columns(split_df.drop(ID, LABEL, ROLE)).columns, [LABEL], SETTINGS
    ).fit(split_df)
    curve_points = [
        point for booster in model.boosters.values() for point in booster.trace("error")
    ]
    return split_df, model, small_table(spark, curve_points, _LEARNING_CURVE_SCHEMA)


@job
def random_holdout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each listing to the holdout set with probability 0.2."""
    return assign_random_holdout(
        read_table(spark, input_dir, "listings").select(ID), ID
    )


@job
def listing_price_run(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the price model and score every labelled listing. Writes ``model`` and ``errors.csv``."""
    output = OutputFolder(spark, output_dir)
    split_df, model, learning_curve = _fit(spark, input_dir)
    output.csv("errors", learning_curve.filter("is_best").drop("is_best"))
    predictions = output.model("model", model).transform(split_df)
    return predictions.select(
        ID, ROLE, LABEL, col(get_prediction_column_name(LABEL)).alias("pred")
    )


@job
def listing_learning_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the price model's training and validation MAE per boosting iteration, and flag the best iteration."""
    *_, learning_curve = _fit(spark, input_dir)
    return learning_curve
