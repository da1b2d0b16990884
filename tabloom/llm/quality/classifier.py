"""Train a document quality classifier and use it to score or filter a corpus. Features come from the text only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, struct

from tabloom.functions.keys import seeded_hash
from tabloom.functions.numeric import threshold_label
from tabloom.llm.quality.rules import RuleEnsemble, RuleSettings, fit_rule_ensemble
from tabloom.llm.quality.statistics import text_statistics
from tabloom.operators.joins import broadcast_if_small
from tabloom.sources.storage import scratch_tables

# Small enough to broadcast the labels, which avoids shuffling the text.
SAMPLE_LABELS = 1_000_000


def _compute_text_features(
    df: DataFrame, passthrough_column: Column | str
) -> DataFrame:
    """Return ``passthrough_column`` followed by one feature column per statistic of ``text``."""
    stats_df = df.select(
        passthrough_column, text_statistics(col("text")).alias("statistics")
    )
    return stats_df.select(stats_df.columns[0], "statistics.*")


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    sample_labels: int = SAMPLE_LABELS,
    settings: RuleSettings = RuleSettings(),
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose ``doc_id`` has a label of 0 or 1.

    If there are more than ``sample_labels`` labels, they are downsampled to about that many by hashing the id.

    Null ids and other label values are ignored. Labels are deduplicated but documents are not, and a document with
    both labels is used for both classes. With no valid labels, every document scores 0.5 and passes the filter.
    """
    valid_labels = (
        labels.filter(col(label).isin(0, 1))
        .select("doc_id", col(label).alias("label"))
        .distinct()
    )
    with scratch_tables(docs.sparkSession) as materialize:
        valid_labels = materialize(valid_labels)
        sampled_df = valid_labels.filter(
            pmod(seeded_hash(settings.seed, "doc_id"), lit(valid_labels.count() or 1))
            < sample_labels
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast_if_small(sampled_df), "doc_id"
        )
        return fit_rule_ensemble(
            _compute_text_features(labelled_docs, "label"), settings
        )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5) without a shuffle.

    Text is never truncated, and null text is scored as empty. All rows and columns are preserved, except that existing
    ``score`` and ``predicted`` columns are replaced. Empty input returns an empty result.
    """
    features_df = _compute_text_features(
        docs.drop("score", "predicted"), struct("*").alias("row")
    )
    scored_df = features_df.select("row.*", model.score().alias("score"))
    return scored_df.withColumn("predicted", threshold_label(col("score")))


def filter_by_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the unmodified input rows for which :func:`score_quality` predicts 1."""
    return (
        _compute_text_features(docs, struct("*").alias("row"))
        .filter(threshold_label(model.score()) == 1)
        .select("row.*")
    )
