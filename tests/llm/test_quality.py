"""Tests for text statistics, rule ensembles, and classifier accuracy on held-out documents."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm import jobs
from tabloom.llm.quality.classifier import (
    fit_quality_classifier,
    filter_by_quality,
    score_quality,
)
from tabloom.llm.quality.rules import Condition, RuleEnsemble, fit_rule_ensemble
from tabloom.llm.quality.statistics import text_statistics
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_rows_equal, get_final_plan

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"
MIN_LENGTH_ENSEMBLE = RuleEnsemble(
    -1.0,
    [((Condition("n_words", True, 1.5), Condition("digit_share", False, 1e-9)), 3.0)],
)


def test_text_statistics_match_hand_computed_values(table):
    docs = table([("Ab ab ab 12 #.\nsame\n\nsame",), (None,)], "text string")
    text_stats, null_stats = (
        docs.select(text_statistics(col("text")).alias("s")).select("s.*").collect()
    )
    assert text_stats[:5] == pytest.approx((7, 18 / 7, 5 / 7, 5 / 7, 2 / 27))
    assert text_stats[5:-1] == pytest.approx(
        (14 / 18, 1 / 14, 2 / 18, 1 / 18, 1 / 18, 7 / 3, 2 / 8, 1 / 3)
    )
    assert set(null_stats) == {0}


def test_rule_ensemble_learns_feature_interaction(table):
    points = np.random.default_rng(0).random((1500, 2))
    train_df = table(
        [(int((x > 0.3) != (y > 0.7)), x, y) for x, y in points.tolist()],
        "label int, x double, y double",
    )
    model = fit_rule_ensemble(train_df)
    assert train_df.filter((model.score() >= 0.5) != (col("label") == 1)).count() < 30
    assert len(model.weighted_rules) < 40 and len(model.weighted_rules[0][0]) >= 2
    assert RuleEnsemble.from_json(json.loads(json.dumps(model.to_json()))) == model


def test_score_and_filter_handle_edge_case_texts_and_column_collisions(table):
    rows = [(text, "kept", "old") for text in EDGE_CASE_TEXTS * 2]
    docs = table(rows, "text string, n_words string, score string")
    rule_matches = [
        len((text or "").split()) > 1 and not any(map(str.isdigit, text))
        for text, _, _ in rows
    ]
    expected = [
        (*row[:2], 1 / (1 + math.exp(1 - 3 * matched)), int(matched))
        for row, matched in zip(rows, rule_matches)
    ]
    assert_rows_equal(score_quality(docs, MIN_LENGTH_ENSEMBLE), expected)
    assert_rows_equal(
        filter_by_quality(docs, MIN_LENGTH_ENSEMBLE),
        [row for row, matched in zip(rows, rule_matches) if matched],
    )
    assert filter_by_quality(docs.limit(0), MIN_LENGTH_ENSEMBLE).collect() == []


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 0.5),
        ([(1, None), (None, 1), (2, 7)], 0.5),
        ([(1, 1), (1, 1), (2, 1)], 0.75),
        ([(1, 0), (2, 1)], 0.5),
    ],
)
def test_uninformative_labels_produce_constant_score(table, labels, score):
    docs = table([(1, "same"), (2, "same"), (None, None)], DOCS)
    scores = score_quality(
        docs, fit_quality_classifier(docs, table(labels, LABELS))
    ).select("score", "predicted")
    assert_rows_equal(scores, [(score, 1)] * 3)


def test_label_sampling_respects_sample_size(spark):
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "'same' AS text", "1 AS quality"
    )
    # With only positive labels, the fitted odds equal the number of training examples plus one.
    n_sampled = [
        math.exp(fit_quality_classifier(docs, docs, sample_labels=size).intercept) - 1
        for size in (200, 2000)
    ]
    assert n_sampled == [pytest.approx(200, rel=0.25), pytest.approx(2000)]


def test_quality_job_classifies_held_out_documents_accurately_in_one_pass(
    spark, small_tables, tmp_path
):
    scores = jobs.quality_scores(spark, small_tables, output_dir=str(tmp_path))
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_sample_rows(small_tables, "labels")
    }
    results = [
        (labels[row.doc_id], row.predicted)
        for row in scores.collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [predicted == label for actual, predicted in results if actual == label]
            )
            >= min_recall
        )
    plan = get_final_plan(scores)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert RuleEnsemble.from_json(
        json.loads((tmp_path / "quality_rules.json").read_text())
    ).weighted_rules


def test_held_out_labels_are_excluded_from_training(spark, table, tmp_path):
    docs = table([(doc_id, "text") for doc_id in range(30)], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = docs.filter("crc32(string(doc_id)) % 3 = 1").selectExpr(
        "doc_id", "0 AS quality"
    )
    held_out.write.parquet(str(tmp_path / "labels.parquet"))
    assert held_out.count() and jobs.train_quality_model(
        spark, str(tmp_path)
    ) == RuleEnsemble(0.0)
