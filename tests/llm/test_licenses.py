"""Tests for license detection. The documents and the names in them are synthetic."""

import textwrap

import pytest

from tabloom.llm import jobs
from tabloom.llm.licenses.scan import (
    CATALOGUES,
    select_prefilter_words,
    scan_licenses,
    template_bigrams,
)
from tabloom.llm.licenses.templates import ISC, LICENSE_NOTICES, LICENSE_TEXTS, MIT
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_rows_equal, get_final_plan

SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


@pytest.fixture
def scanned(table):
    return lambda texts: scan_licenses(
        table([(text,) for text in texts], "text string")
    ).collect()


def test_detects_every_template_embedded_in_text(scanned):
    templates = [*LICENSE_NOTICES, *LICENSE_TEXTS]
    results = scanned(
        f"Some words come first. {template.text}\nOthers follow."
        for template in templates
    )
    assert [(row.license, row.dice) for row in results] == [
        (template.license, 1.0) for template in templates
    ]
    assert all(len(row.licenses) == 1 for row in results)


def test_dice_score_of_edited_text_matches_brute_force(scanned):
    def perturb_text(text: str) -> str:
        words = text.split()
        return " ".join(
            "zebra" if i in (9, len(words) - 9) else word
            for i, word in enumerate(words)
        )

    def find_best_match(text: str) -> tuple[float, str]:
        candidates = [
            (template_bigrams(text), template_bigrams(template.text), template.license)
            for template in LICENSE_TEXTS
        ]
        return max(
            (2 * len(left & right) / (len(left) + len(right)), name)
            for left, right, name in candidates
        )

    texts = [
        perturb_text(template.text)
        for template in LICENSE_TEXTS
        if len(template.text) > 600
    ]
    longest_matches = [
        max(row.licenses, key=lambda match: match.n_bigrams) for row in scanned(texts)
    ]
    assert_rows_equal(
        [(match.dice, match.license) for match in longest_matches],
        map(find_best_match, texts),
    )


def test_detection_is_robust_to_formatting_spelling_and_surrounding_text(scanned):
    header = textwrap.indent(textwrap.fill(" ".join(MIT.split()), 50), " * ")
    cases = {
        f"/* Copyright 2020 A. Person\n{header} */\nint main() {{}}\n{ISC.upper()}": {
            "MIT",
            "ISC",
        },
        "All rights reserved. This is distributed under the MIT licence": {
            "MIT",
            "LicenseRef-All-Rights-Reserved",
        },
        "filler " * 100_000 + "released under GPLv3": {"GPL-3.0"},
        "Licensed under the Frobnicator License. A driving license is not available under 16.": set(),
        "Licensed under the GNU General Public License.": {"GPL"},
        MIT[:200]: set(),
    }
    assert [
        {match.license for match in row.licenses} for row in scanned(cases)
    ] == list(cases.values())


@pytest.mark.parametrize("min_dice", [0.5, 0.85, 1.0])
def test_prefilter_has_no_false_negatives(min_dice):
    for catalogue in CATALOGUES:
        prefilter_words = select_prefilter_words(catalogue.templates, min_dice)
        for bigrams in (
            template_bigrams(template.text) for template in catalogue.templates
        ):
            n_uncovered = sum(map(prefilter_words.isdisjoint, bigrams))
            assert 2 * n_uncovered / (n_uncovered + len(bigrams)) < min_dice


def test_edge_case_texts_have_no_matches_and_preserve_other_columns(table):
    docs_df = table(
        [(text, "kept", "old") for text in EDGE_CASE_TEXTS * 2],
        "text string, bigrams string, license string",
    )
    assert_rows_equal(
        scan_licenses(docs_df),
        [(text, "kept", None, [], None) for text in EDGE_CASE_TEXTS * 2],
    )
    assert scan_licenses(docs_df.limit(0)).collect() == []


def test_job_detects_all_notices_without_python_udfs_or_shuffles(spark, small_tables):
    report_df = jobs.document_licenses(spark, small_tables)
    licenses_by_doc = {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in report_df.collect()
    }
    for row in read_sample_rows(small_tables, "documents"):
        assert {
            name for notice, name in SAMPLE_NOTICES.items() if notice in row["text"]
        } <= licenses_by_doc[row["doc_id"]]
        assert not licenses_by_doc[row["doc_id"]] or any(
            word in row["text"].lower() for word in ("licens", "reserved")
        )
    assert set().union(*licenses_by_doc.values()) == set(SAMPLE_NOTICES.values())
    assert not any(node in get_final_plan(report_df) for node in ("Python", "Exchange"))
