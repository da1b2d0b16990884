"""Tests for feature transformers: fitting, unseen values and persistence."""

import pytest

from tabloom.features import categories
from tabloom.features.bag_of_words import BagOfWords
from tabloom.features.encode import CategoryEncoder, get_category_count
from tabloom.features.tree_inputs import FLOAT_CLAMP_LIMIT, encode_for_training
from tabloom.operators import joins
from tests.support import assert_rows_equal, get_final_plan

IN_PLACE = {"x": "x"}


@pytest.fixture
def column(table):
    return lambda dtype, *values: table(zip(values), f"x {dtype}")


def collect_column(df, name="x"):
    return [row[name] for row in df.collect()]


@pytest.mark.parametrize("join", [None, "BroadcastHashJoin", "SortMergeJoin"])
def test_category_encoding_is_consistent_across_lookup_strategies(
    column, monkeypatch, configure, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    if join:
        monkeypatch.setattr(categories, "INLINE_BYTES", 0)
    if join == "SortMergeJoin":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(categories, "SUMMARY_SLICE_ROWS", 1)
    encoder = CategoryEncoder(index=["x"], count=["x"], reserved="unknown").fit(
        column("string", "a", "z", "z", "", None)
    )
    encoded_df = encoder.transform(column("string", "", "a", "z", "q", None))
    assert_rows_equal(
        encoded_df,
        [("", 1, 0), ("a", 1, 1), ("z", 2, 3), ("q", None, 2), (None, None, 2)],
    )
    assert get_category_count(encoded_df, "x_index") == 4
    assert (
        join in get_final_plan(encoded_df)
        if join
        else "Join" not in get_final_plan(encoded_df)
    )


def test_all_null_column_has_only_missing_category(column):
    df = column("string", None)
    assert_rows_equal(
        CategoryEncoder(["x"], one_hot=["x"], missing_last=True).fit(df).transform(df),
        [(None, [1], 0)],
    )


def test_one_hot_encoding_expands_to_named_columns(column):
    encoder = CategoryEncoder(one_hot=["x"]).fit(column("string", "b.c", "a"))
    wide_df = encoder.indicator_columns(
        encoder.transform(column("string", "b.c", "new", None))
    )
    assert wide_df.columns == ["x", "x_a", "x_b.c", "x_nan"]
    assert_rows_equal(wide_df, [("b.c", 0, 1, 0), ("new", 0, 0, 0), (None, 0, 0, 1)])


def test_bag_of_words_filters_by_document_frequency(table, output):
    docs_df = table(
        enumerate(["Zed zed ann", "ZED Ann", "bob bob bob", None]),
        "id int, text string",
    )
    model = output.model(
        "terms", BagOfWords("id", "text", min_documents=2).fit(docs_df)
    )
    assert_rows_equal(
        model.transform(docs_df),
        [(0, "zed", 1, 2), (0, "ann", 0, 1), (1, "zed", 1, 1), (1, "ann", 0, 1)],
    )
    vectors = collect_column(model.vectors(docs_df, "counts"), "counts")
    assert [vector.toArray().tolist() for vector in vectors] == [
        [1, 2],
        [1, 1],
        [0, 0],
        [0, 0],
    ]


def test_target_encoding_is_smoothed_and_avoids_label_leakage(table):
    def collect_vectors(df):
        return [
            vector.toArray().tolist()
            for (vector,) in df.select(encoder.vector("y")).collect()
        ]

    schema = "city string, size int, y double"
    train_df = table(
        [
            ("a", 1, 1.0),
            ("a", 1, 4.0),
            (None, 1, -2.0),
            (None, 1, 1.0),
            ("rare", 1, 16.0),
        ],
        schema,
    )
    encoder, encoded_train_df = encode_for_training(
        train_df.selectExpr("*", "'train' AS fold_role"), ["city", "size"], ["y"], 1
    )
    encoded_test_df = encoder.transform(
        table(
            [("a", 7, None), (None, None, None), ("rare", 1, None), ("new", 1, None)],
            schema,
        )
    )
    assert encoder.features == ["size", "city"]
    assert collect_vectors(encoded_test_df) == [
        [7, 3.75],
        [pytest.approx(-FLOAT_CLAMP_LIMIT), 3.25],
        [1, pytest.approx(56 / 11)],
        [1, 4],
    ]
    assert collect_vectors(encoded_train_df.filter("city = 'rare'")) == [[1, 4]]
