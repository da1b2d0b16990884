"""Tests for the secondary outputs written by the feature jobs."""

import pytest
from pyspark.ml import PipelineModel

from tabloom.features.base import DataclassModel
from tabloom.plans.credit import exploration
from tabloom.plans.listings import cleaning, price_model
from tabloom.plans.scores import reports
from tabloom.plans.survival import features
from tabloom.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    create_duckdb_connection,
    pairwise_auc,
    read_export,
    write_input,
)


@pytest.fixture
def passengers(tmp_path):
    rows = [
        {
            "passenger_id": 1,
            "sex": "male",
            "embarked": "S",
            "age": 30.0,
            "fare": 10.0,
            "cabin": "B2",
        },
        {"passenger_id": 2, "sex": "Male", "embarked": "C", "fare": 30.0},
    ]
    write_input(tmp_path / "input", "passenger_test", [])
    return write_input(tmp_path / "input", "passenger_train", rows)


def test_imputation_writes_original_and_imputed_values(spark, passengers, output):
    features.impute_age_and_cabin(spark, passengers, output.root)
    assert_rows_equal(
        spark.read.parquet(output.path("filled_rows")),
        [(2, None, None, 0.0, 30.0, "", "B2")],
    )


def test_saved_scaler_and_encoder_transform_new_data(spark, table, passengers, output):
    features.scale_fare(spark, passengers, output.root)
    features.encode_unseen_cabins(spark, passengers, output.root)
    stages = [
        PipelineModel.load(output.path("fare_scaling")),
        DataclassModel.load(output.path("cabins")),
    ]
    new_df = table([(50.0, "Z9")], "fare double, cabin string")
    assert_rows_equal(
        PipelineModel(stages).transform(new_df), [(50.0, "Z9", 3.0, 2.0, 1)]
    )


def test_one_hot_columns_have_expected_names_and_order(spark, passengers, output):
    features.one_hot_port_and_sex(spark, passengers, output.root)
    expected_names = [
        "embarked_C",
        "embarked_S",
        "embarked_nan",
        "sex_Male",
        "sex_male",
        "sex_nan",
    ]
    assert (
        read_export(output.path("indicators.csv")).indicator.tolist() == expected_names
    )

    indicators_df = features.passenger_indicator_columns(spark, passengers)
    assert indicators_df.columns == [
        "passenger_id",
        *expected_names[:4],
        "sex_male_2",
        "sex_nan",
    ]
    assert_rows_equal(indicators_df, [(1, 0, 1, 0, 0, 1, 0), (2, 1, 0, 0, 1, 0, 0)])


def test_long_format_crosstab_includes_zero_counts(spark, passengers, output):
    features.crosstab_pair_features(spark, passengers, output.root)
    crosstab_df = spark.read.parquet(output.path("cross_table")).drop("pair_rate")
    assert_rows_equal(
        crosstab_df,
        [("male", "S", 1), ("male", "C", 0), ("Male", "S", 0), ("Male", "C", 1)],
    )


def test_downcast_balance_table_preserves_values(spark, awkward_tables, output):
    type_choices = exploration.balance_narrow_types(
        spark, awkward_tables, output.root
    ).collect()
    downcast_df = spark.read.parquet(output.path("narrow_balance"))
    assert {(choice.column_name, choice.chosen_type) for choice in type_choices} < set(
        downcast_df.dtypes
    )
    assert_rows_equal(
        downcast_df, read_table(spark, awkward_tables, "pos_balance").collect()
    )


def test_pruning_listings_drops_only_empty_columns(spark, awkward_tables, output):
    cleaning.listing_empty_columns(spark, awkward_tables, output.root)
    expected_df = read_table(spark, awkward_tables, "listings").drop(
        "area_class", "land_shape", "frontage"
    )
    assert_rows_equal(
        spark.read.parquet(output.path("pruned_listings")), expected_df.collect()
    )


def test_random_holdout_assigns_each_listing_to_one_split(spark, small_tables):
    splits = price_model.random_holdout(spark, small_tables).toPandas()
    assert sorted(splits.listing_id) == sorted(
        create_duckdb_connection(small_tables).table("listings").df().listing_id
    )
    assert (
        abs((splits.fold_role == "valid").sum() - len(splits) / 5)
        <= 2 * len(splits) ** 0.5
    )


def test_approximate_reports_match_exact_values_within_tolerance(spark, small_tables):
    connection = create_duckdb_connection(small_tables)
    table_names = ("pos_balance", "application_train", "model_scores")
    balance, applications, scores = (
        connection.table(name).df() for name in table_names
    )
    for name, n_values, estimate in exploration.approx_distinct_counts(
        spark, small_tables
    ).collect():
        assert n_values == balance[name].count() and estimate == pytest.approx(
            balance[name].nunique(), rel=0.02
        )
    for name, n_values, *quartiles in exploration.approx_numeric_quartiles(
        spark, small_tables
    ).collect():
        values = applications[name]
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                (values < estimate).sum() - 1
                <= probability * n_values
                <= (values <= estimate).sum() + 1
            )
    for name, _, _, estimate in reports.approx_models_auc(
        spark, small_tables
    ).collect():
        scored = scores.dropna(subset=name)
        assert estimate == pytest.approx(
            pairwise_auc(scored.truth, scored[name]), abs=0.001
        )
