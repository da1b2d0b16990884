"""Tests for dictionary-based Japanese tokenization. All sentences are synthetic."""

import pytest

from tabloom.operators.words import (
    COMMON_WORDS,
    FUNCTION_WORDS,
    mine_dictionary,
    split_words,
)
from tabloom.plans.series.remarks import (
    remark_dictionary_words,
    remark_segments,
    remark_word_counts,
)
from tests.support import assert_rows_equal, write_input


@pytest.fixture
def split(table):
    def tokenize(texts, words=None):
        df = table(enumerate(texts), "id int, text string")
        dictionary_df = (
            mine_dictionary(df, "text")
            if words is None
            else table(zip(words), "word string")
        )
        tokenized_rows = split_words(df, "id", "text", dictionary_df).collect()
        return [
            None if row.words is None else " ".join(row.words)
            for row in sorted(tokenized_rows)
        ]

    return tokenize


def test_uses_longest_match_and_leaves_unknown_text_unsplit(split):
    texts = [
        "天気予報では明日は雨です。",
        "天気はセンサー2で快晴",
        "𠮷田は𠮷",
        "。",
        None,
    ]
    expected = [
        "天気予報 で は 明日 は 雨 です",
        "天気 は センサー 2 で 快晴",
        "𠮷田 は 𠮷",
        "",
        None,
    ]
    assert (
        split(texts, ["天気", "天気予報", "明日", "で", "です", "は", "は"]) == expected
    )


def test_recurring_content_words_are_mined_with_inflectional_endings(table, split):
    texts = [
        "黒い雲が広がった。",
        "黒い煙も広がった。",
        "雲は細かいあられのあとです。",
        "細かい雨",
    ]
    mined_words = {
        word
        for (word,) in mine_dictionary(
            table(zip(texts), "text string"), "text"
        ).collect()
    }
    assert mined_words - {*FUNCTION_WORDS, *COMMON_WORDS} == {
        "黒い",
        "雲",
        "広がっ",
        "細かい",
    }
    assert split(texts) == [
        "黒い 雲 が 広がっ た",
        "黒い 煙 も 広がっ た",
        "雲 は 細かい あられ の あと です",
        "細かい 雨",
    ]


def test_recurring_long_words_and_kana_words_are_mined_as_single_tokens(table, split):
    texts = [
        "国立研究開発法人情報通信機構に本がたくさんあります",
        "たくさんの人と国立研究開発法人情報通信機構",
    ]
    mined_words = {
        word
        for (word,) in mine_dictionary(
            table(zip(texts), "text string"), "text"
        ).collect()
    }
    assert mined_words - {*FUNCTION_WORDS, *COMMON_WORDS} == {
        "国立研究開発法人情報通信機構",
        "たくさん",
    }
    assert split(texts) == [
        "国立研究開発法人情報通信機構 に 本 が たくさん あります",
        "たくさん の 人 と 国立研究開発法人情報通信機構",
    ]


def test_unknown_kana_word_is_not_split_on_particles(split):
    assert split(["はがきを読む", "予報によると"]) == [
        "はがき を 読む",
        "予報 に よる と",
    ]


def test_long_text_is_fully_tokenized(split):
    assert split(["雨が" * 3000 + "やむ"], ["雨", "が"]) == ["雨 が " * 3000 + "やむ"]


def test_remark_tokenization_preserves_characters(spark, awkward_tables):
    def collect_text_without_spaces(job):
        rows = job(spark, awkward_tables).collect()
        return sorted(
            (row.reading_id, row.segmented and row.segmented.replace(" ", ""))
            for row in rows
        )

    assert collect_text_without_spaces(
        remark_dictionary_words
    ) == collect_text_without_spaces(remark_segments)


def test_word_counts_use_supplied_dictionary(spark, tmp_path):
    input_dir = write_input(
        tmp_path,
        "weather_log",
        [{"reading_id": 1, "remark": "天気予報と明日の天気"}, {"reading_id": 2}],
    )
    (tmp_path / "words.csv").write_text("word\n天気\n予報\n明日\n", encoding="utf-8")
    counts_df = remark_word_counts(
        spark, input_dir, dictionary=str(tmp_path / "words.csv")
    )
    assert_rows_equal(
        counts_df, [(1, "予報", 0, 1), (1, "天気", 1, 2), (1, "明日", 2, 1)]
    )
