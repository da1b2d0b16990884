"""Error, accuracy and ranking metrics, and their summaries across folds."""

import json
import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    percentile_approx,
    row_number,
    stddev_samp,
    try_divide,
)
from pyspark.sql.types import DataType

from tabloom.functions.literals import json_literal
from tabloom.functions.numeric import threshold_label
from tabloom.operators.aggregate import group_stats
from tabloom.operators.profile import aggregate_per_column
from tabloom.operators.reshape import melt
from tabloom.operators.series import SUMMARY_SLICE_ROWS, SlicedSeries
from tabloom.sources.storage import Stager, stage
from tabloom.sources.tables import small_table

MODEL_COLUMN = "model_name"


def mean_absolute_error(truth: str, prediction: str) -> Column:
    """Return an aggregate expression for the mean absolute error, ignoring rows where either value is null."""
    return avg(F.abs(col(truth) - col(prediction)))


def mae_by_group(predictions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the labelled row count (``n_valid``) and the MAE of ``pred`` against ``truth`` (``mae``) per key."""
    return group_stats(
        predictions_df,
        keys,
        {"n_valid": count("truth"), "mae": mean_absolute_error("truth", "pred")},
    )


def with_mcmae(errors: DataFrame) -> DataFrame:
    """Add the mean column-wise MAE, the unweighted mean of ``mae``, to the small output of :func:`mae_by_group`."""
    return errors.withColumn("mcmae", avg("mae").over(Window.partitionBy()))


def accuracy(
    rows: DataFrame, label: str, scores: Sequence[str], threshold: float = 0.5
) -> DataFrame:
    """Return one row per score column with its binary accuracy at ``threshold``. Null scores are ignored."""

    def build_aggregations(name: str) -> dict[str, Column]:
        predicted = threshold_label(col(name), threshold)
        n_correct = count_if(predicted == col(label))
        return {
            "n_rows": count(name),
            "n_predicted_one": count_if(predicted == 1),
            "n_correct": n_correct,
            "accuracy": try_divide(n_correct, count(name)),
        }

    return aggregate_per_column(rows, scores, build_aggregations, MODEL_COLUMN)


def _class_counts(rows: DataFrame, label: str, keys: Sequence[str]) -> DataFrame:
    aggregations = {
        "ones": count_if(col(label) == 1),
        "zeros": count_if(col(label) == 0),
    }
    return group_stats(rows, keys, aggregations)


def _auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute AUC via the Mann-Whitney U statistic, from class counts per score and the cumulative negative count."""
    u_statistic = F.sum(col("ones") * (col("zeros_through") - col("zeros") / 2))
    return counts.groupBy(*keys).agg(
        (F.sum("ones") + F.sum("zeros")).alias("n_rows"),
        F.sum("ones").alias("n_positive"),
        try_divide(u_statistic, F.sum("ones").cast("double") * F.sum("zeros")).alias(
            "auc"
        ),
    )


def roc_auc(
    rows: DataFrame,
    label: str,
    score: str,
    keys: Sequence[str] = (),
    keep: Stager = stage,
) -> DataFrame:
    """Compute the exact area under the ROC curve per key. Ties count as 0.5, and single-class groups get null."""
    counts = keep(_class_counts(rows, label, [*keys, score]))
    series = SlicedSeries.of(counts, [score], keys, min_slice_rows=SUMMARY_SLICE_ROWS)
    return _auc_from_counts(
        series.running_sum(col("zeros"), "zeros_through").to_frame(), keys
    )


def _include_missing_models(auc_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    models_df = small_table(
        auc_df.sparkSession, [(name,) for name in scores], f"{MODEL_COLUMN} string"
    )
    return models_df.join(auc_df, MODEL_COLUMN, "left").fillna(
        0, ["n_rows", "n_positive"]
    )


def compare_models(rows: DataFrame, label: str, scores: Sequence[str]) -> DataFrame:
    """Return one row per score column with its exact :func:`roc_auc`."""
    return _include_missing_models(
        roc_auc(
            melt(rows, [label], scores, MODEL_COLUMN, "score"),
            label,
            "score",
            [MODEL_COLUMN],
        ),
        scores,
    )


def compare_models_approx(
    rows: DataFrame, label: str, scores: Sequence[str], max_error: float = 0.001
) -> DataFrame:
    """Approximate :func:`compare_models` to within ``max_error``, using two scans that shuffle only bin counts.

    Bin edges are quantiles of the positive class, and a score equal to an edge gets its own bin. Only pairs that
    share a bin between two edges are miscounted, by 0.5 each, and such a bin holds less than ``2 * max_error`` of
    the positives.
    """
    n_bins = math.ceil(1 / max_error)
    levels = json_literal(
        json.dumps([step / n_bins for step in range(1, n_bins)]),
        DataType.fromDDL("array<double>"),
    )
    raw_cols = {name: f"_raw_{name}" for name in scores}
    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    rows = rows.select(
        label, *[(col(name) + 0.0).alias(raw_cols[name]) for name in scores]
    )
    positives_df = rows.filter(col(label) == 1)
    edges = positives_df.agg(
        *[
            percentile_approx(raw_cols[name], levels, 10 * n_bins).alias(name)
            for name in scores
        ]
    ).first()

    def build_splits(name: str) -> list[float]:
        score_edges = edges[name] or [0.0]
        return sorted(
            {
                -math.inf,
                *score_edges,
                *(math.nextafter(edge, math.inf) for edge in score_edges),
                math.inf,
            }
        )

    bucketizer = Bucketizer(
        splitsArray=list(map(build_splits, scores)),
        inputCols=list(raw_cols.values()),
        outputCols=list(scores),
    )
    counts = _class_counts(
        melt(bucketizer.transform(rows), [label], scores, MODEL_COLUMN, "bin"),
        label,
        [MODEL_COLUMN, "bin"],
    )
    window = Window.partitionBy(MODEL_COLUMN).orderBy("bin")
    return _include_missing_models(
        _auc_from_counts(
            counts.withColumn("zeros_through", F.sum("zeros").over(window)),
            [MODEL_COLUMN],
        ),
        scores,
    )


def importance_summary(importances_df: DataFrame) -> DataFrame:
    """Rank features by mean ``importance`` across models, and include the sample standard deviation."""
    summary_df = importances_df.groupBy("feature").agg(
        avg("importance").alias("imp_mean"), stddev_samp("importance").alias("imp_std")
    )
    rank = row_number().over(Window.orderBy(desc("imp_mean"), "feature"))
    return summary_df.withColumn("imp_rank", rank).orderBy("imp_rank")
