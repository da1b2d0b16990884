"""Tests for byte-pair encoding and decoding against the tokenizers library."""

import hashlib
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, decoders

from tabloom.llm import batches, jobs
from tabloom.llm.tokens.bpe import decode, encode
from tabloom.llm.tokens.rank_array import SHORT_WORD_BYTES, MergeTable
from tabloom.llm.tokens.vocabulary import Vocabulary
from tabloom.llm.tokens.words import FAST_PATH_RANGES
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_rows_equal, get_final_plan

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@cache
def both(file: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.load(file), Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], file)
    )


def assert_matches_reference_tokenizer(file: str, texts: list[str]) -> None:
    vocabulary, reference = both(file)
    expected = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == expected
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    merges = MergeTable({(1, 2): 10, (0, 1): 11, (0, 0): 12, (0, 10): 13})
    tokens, counts = merges.merge_words(
        np.array([0, 1, 2, 0, 0, 0, 5]), np.array([3, 3, 1])
    )
    assert (tokens.tolist(), counts.tolist()) == ([13, 12, 0, 5], [1, 2, 1])


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_words_around_heap_length_threshold_match_reference(file):
    rng = np.random.default_rng(0)
    lengths = [*range(1, SHORT_WORD_BYTES + 20), 5000]
    assert_matches_reference_tokenizer(
        file, ["".join(rng.choice(list("theinra"), length)) for length in lengths]
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_all_fast_path_characters_match_reference(file):
    characters = [
        chr(code_point)
        for first, last in FAST_PATH_RANGES
        for code_point in range(first, last + 1)
    ]
    assert_matches_reference_tokenizer(
        file,
        [f"A{char}\u0323\u0301 {char}{char}1{char}! {char}" for char in characters],
    )


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@settings(max_examples=150)
@given(texts=st.lists(st.text() | st.text("ab' \n1.<|>sé\u0301Σ")))
def test_arbitrary_text_matches_reference(file, texts):
    assert_matches_reference_tokenizer(file, texts)


@pytest.mark.parametrize("file", TOKENIZER_FILES)
def test_edge_case_texts_match_reference_across_batch_slices(table, file, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 40)
    vocabulary, reference = both(file)
    docs = table(
        [(text, "clash") for text in EDGE_CASE_TEXTS * 2], "text string, ids string"
    )
    tokenized_df = docs.withColumn("ids", encode(col("text"), vocabulary))
    tokenized_df = tokenized_df.withColumn("back", decode(col("ids"), vocabulary))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS * 2
    ]
    rows = tokenized_df.collect()
    assert [row.ids for row in rows] == expected
    assert [row.back for row in rows] == reference.decode_batch(
        expected, skip_special_tokens=False
    )
    assert tokenized_df.filter("text = 'absent'").collect() == []


def test_byte_level_vocabulary_round_trips_text():
    vocabulary = both(TOKENIZER_FILES[0])[0]
    texts = pa.array(EDGE_CASE_TEXTS[1:])
    assert vocabulary.decode(vocabulary.encode(texts)) == texts


def test_decode_handles_nulls_unknown_ids_and_truncated_utf8():
    ids = pa.array([None, [], [64, None, -5, 999_999, 65], [127]], pa.list_(pa.int32()))
    assert both(TOKENIZER_FILES[0])[0].decode(ids).to_pylist() == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


def test_rejects_tokenizer_with_unsupported_components():
    tokenizer = Tokenizer.from_str(both(TOKENIZER_FILES[0])[1].to_str())
    tokenizer.decoder = decoders.WordPiece()
    with pytest.raises(ValueError, match="WordPiece"):
        Vocabulary(tokenizer)


def test_round_trip_job_matches_reference_digests_without_shuffle(spark, tiny_tables):
    reference = both(jobs.WORD_TOKENIZER)[1]
    expected = []
    for row in read_sample_rows(tiny_tables, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    report = jobs.token_round_trip(spark, tiny_tables)
    assert_rows_equal(report, expected)
    plan = get_final_plan(report)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
