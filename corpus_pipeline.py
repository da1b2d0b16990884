"""Corpus pipeline: quality filtering, near-duplicate removal, secret redaction and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the input columns. Every stage accepts null text, duplicate rows, extra columns and empty tables; see the
underlying operators for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tabloom.cli import main
from tabloom.llm.jobs import build_packing_plan, train_quality_model, read_corpus
from tabloom.llm.quality.classifier import filter_by_quality
from tabloom.llm.secrets.scan import redact_secrets
from tabloom.llm.simhash.duplicates import drop_near_duplicates
from tabloom.sources.storage import scratch_tables, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, linking SimHashes within Hamming distance 2."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped."""
    return redact_secrets(docs)


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Tokenise the documents and pack their chunks into 2,048-token sequences, returning one row per chunk."""
    return build_packing_plan(docs, output_dir=output_dir)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("secret_scan", redact),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Filter, deduplicate, redact and pack the ``documents`` table, and return the packing plan.

    Each stage's output is materialised to shared storage before the next stage reads it. If ``output_dir`` is set, the
    token ids of the training sequences are written there as ``sequences``.
    """
    docs = read_corpus(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    options = {"output_dir": output_dir} if output_dir else {}
    with scratch_tables(spark) as materialize:
        for _, stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir, **options))


if __name__ == "__main__":
    main(jobs={"run": run})
