"""Passenger features. Each feature group only reads raw columns and adds new ones, so groups can run in any order."""

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, try_add, when

from tabloom.features.bag_of_words import BagOfWords
from tabloom.features.base import fit_independent_stages
from tabloom.features.encode import CategoryEncoder, IndicatorEncoder
from tabloom.features.impute import Fill, MeanImputer, ModeImputer
from tabloom.features.scale import MinMaxScaler, StandardScaler
from tabloom.functions.numeric import (
    bin_values,
    flag,
    log_feature,
    missing_flag,
    null_if,
)
from tabloom.functions.rowwise import all_not_null
from tabloom.operators.aggregate import group_transform, join_group_stats
from tabloom.operators.columns import columns_except, stack_datasets
from tabloom.operators.reshape import crosstab_rates, with_zero_cells
from tabloom.plans import job
from tabloom.sources.outputs import OutputFolder
from tabloom.sources.storage import stage
from tabloom.sources.tables import read_table

ID, LABEL = "passenger_id", "survived"

PORTS = ("C", "Q", "S")
# Age bins: under 10, one per decade from 10 to 49, and 50 or over.
AGE_EDGES = (0, 10, 20, 30, 40, 50, 100)
AGE_LABELS = ("10代未満", "10代", "20代", "30代", "40代", "50代以上")

UNKNOWN_CABIN = "unknown"
MIN_NAMES_PER_TERM = 20

SEX_AND_PORT = ("sex", "embarked")
ONE_HOT_COLUMNS = ("embarked", "sex")
ENCODED_COLUMNS = ("embarked", "cabin")

IMPUTERS = [
    Fill.constant({"age_fill_zero": "age"}, 0.0),
    MeanImputer({"age_fill_mean": "age"}),
    Fill.constant({"cabin_fill_empty": "cabin"}, ""),
    ModeImputer({"cabin_fill_mode": "cabin"}),
]
FARE_SCALERS = [
    StandardScaler({"fare_standard": "fare"}),
    MinMaxScaler({"fare_minmax": "fare"}),
]

SCALED_INPUTS = {"pclass_scaled": "pclass", "age_scaled": "age"}
PORT_INPUTS = {f"embarked_{port.lower()}": port for port in PORTS}
MODEL_INPUTS = (*SCALED_INPUTS, *PORT_INPUTS)
NUMERIC_PREPROCESSING = [
    MeanImputer(SCALED_INPUTS),
    MinMaxScaler({name: name for name in SCALED_INPUTS}),
    # Nulls remain at this point only if the column is entirely null in the training set.
    Fill.constant({name: name for name in SCALED_INPUTS}, 0.0),
]
MODEL_PREPROCESSING = [
    *NUMERIC_PREPROCESSING,
    ModeImputer({"port": "embarked"}),
    IndicatorEncoder("port", PORT_INPUTS),
]


def read_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the passenger training set."""
    return read_table(spark, input_dir, "passenger_train")


def _read_all_passengers(spark: SparkSession, input_dir: str) -> DataFrame:
    return stack_datasets(
        train=read_passengers(spark, input_dir),
        test=read_table(spark, input_dir, "passenger_test"),
    )


def _select_added_columns(
    features_df: DataFrame, raw_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    return features_df.select(
        ID, *passthrough_columns, *columns_except(features_df, raw_df.columns)
    )


def add_row_features(passengers: DataFrame) -> DataFrame:
    """Add row-level features, which need no aggregation or fitting."""
    age = null_if(col("age"), col("age") < 0)
    return passengers.withColumns(
        {
            "age_clean": age,
            "fare_log": log_feature(col("fare")),
            "age_bin": bin_values(age, AGE_EDGES, AGE_LABELS),
            "age_missing": missing_flag(age),
            "embarked_missing": missing_flag(col("embarked")),
            "relatives": try_add("sib_sp", "parch"),
            "male_from_s": flag((col("sex") == "male") & (col("embarked") == "S")),
        }
    )


def add_sex_group_features(passengers: DataFrame) -> DataFrame:
    """Add the mean fare and passenger count by sex."""
    return group_transform(
        passengers, ["sex"], {"mean_fare_by_sex": avg("fare"), "n_by_sex": count("*")}
    )


@job
def impute_age_and_cabin(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute age (zero or mean) and cabin (empty string or mode), and write the affected rows to ``filled_rows``."""
    passengers = read_passengers(spark, input_dir)
    imputed = _select_added_columns(
        Pipeline(stages=IMPUTERS).fit(passengers).transform(passengers),
        passengers,
        "age",
        "cabin",
    )
    OutputFolder(spark, output_dir).table(
        "filled_rows", imputed.filter(~all_not_null(["age", "cabin"]))
    )
    return imputed.drop("age", "cabin")


@job
def scale_fare(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise and min-max scale all fares using training statistics, and save the scalers as ``fare_scaling``."""
    model = fit_independent_stages(FARE_SCALERS, read_passengers(spark, input_dir))
    scaled = (
        OutputFolder(spark, output_dir)
        .model("fare_scaling", model)
        .transform(_read_all_passengers(spark, input_dir))
    )
    return scaled.select("dataset", ID, "fare_standard", "fare_minmax")


@job
def passenger_row_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive the cleaned age, log fare, age bin, missing-value flags, number of relatives and a sex/port flag."""
    passengers = read_passengers(spark, input_dir)
    return _select_added_columns(add_row_features(passengers), passengers)


@job
def one_hot_port_and_sex(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode port and sex over the values found, and name every indicator in ``indicators.csv``."""
    passengers = read_passengers(spark, input_dir)
    encoder_model = CategoryEncoder(one_hot=ONE_HOT_COLUMNS).fit(passengers)
    OutputFolder(spark, output_dir).csv("indicators", encoder_model.indicator_names())
    return _select_added_columns(encoder_model.transform(passengers), passengers)


@job
def passenger_indicator_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode port and sex as one named 0/1 column per category, for tools that cannot read arrays."""
    passengers = read_passengers(spark, input_dir).select(ID, *ONE_HOT_COLUMNS)
    encoder_model = CategoryEncoder(one_hot=ONE_HOT_COLUMNS).fit(passengers)
    return encoder_model.indicator_columns(encoder_model.transform(passengers)).drop(
        *ONE_HOT_COLUMNS
    )


@job
def count_and_label_encode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count-encode and label-encode port and cabin, assigning indices in sorted order with nulls last."""
    passengers = read_passengers(spark, input_dir)
    encoder_model = CategoryEncoder(
        index=ENCODED_COLUMNS, count=ENCODED_COLUMNS, missing_last=True
    ).fit(passengers)
    return _select_added_columns(encoder_model.transform(passengers), passengers)


@job
def encode_unseen_cabins(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode test cabins with the training vocabulary, saved as ``cabins``. Unseen values map to ``unknown``."""
    model = CategoryEncoder(index=["cabin"], reserved=UNKNOWN_CABIN).fit(
        read_passengers(spark, input_dir)
    )
    saved_model = OutputFolder(spark, output_dir).model("cabins", model)
    is_unknown = col("cabin_index") == saved_model.reserved_codes["cabin"]
    return saved_model.transform(read_table(spark, input_dir, "passenger_test")).select(
        ID,
        when(is_unknown, UNKNOWN_CABIN).otherwise(col("cabin")).alias("cabin_label"),
        "cabin_index",
        lit(saved_model.vocabulary.size("cabin"))
        .cast("bigint")
        .alias("vocabulary_size"),
    )


@job
def group_mean_fare(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per passenger with the mean fare and passenger count for their sex."""
    passengers = read_passengers(spark, input_dir)
    return _select_added_columns(add_sex_group_features(passengers), passengers, "sex")


@job
def crosstab_pair_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each passenger to the count of their (sex, port) pair and its proportion within that sex.

    Writes every pair to ``cross_table`` in long format, including pairs with a zero count.
    """
    passengers = read_passengers(spark, input_dir)
    rates = stage(crosstab_rates(passengers, *SEX_AND_PORT))
    OutputFolder(spark, output_dir).table(
        "cross_table", with_zero_cells(rates, *SEX_AND_PORT)
    )
    return join_group_stats(passengers.select(ID, *SEX_AND_PORT), rates, SEX_AND_PORT)


@job
def passenger_feature_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the full passenger feature table: imputed, scaled, row-level, encoded and group-level features."""
    passengers = read_passengers(spark, input_dir)
    encoder = CategoryEncoder(
        index=ENCODED_COLUMNS,
        count=ENCODED_COLUMNS,
        one_hot=ONE_HOT_COLUMNS,
        missing_last=True,
    )
    df = add_row_features(
        fit_independent_stages([*IMPUTERS, *FARE_SCALERS], passengers).transform(
            passengers
        )
    )
    df = add_sex_group_features(encoder.fit(passengers).transform(df))
    df = join_group_stats(
        df, stage(crosstab_rates(passengers, *SEX_AND_PORT)), SEX_AND_PORT
    )
    return _select_added_columns(df, passengers, LABEL)


@job
def name_bag_of_words(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count terms per name, keeping those found in at least 20 names, and save the vocabulary as ``name_terms``."""
    passengers = read_passengers(spark, input_dir)
    model = BagOfWords(ID, "full_name", min_documents=MIN_NAMES_PER_TERM).fit(
        passengers
    )
    return (
        OutputFolder(spark, output_dir).model("name_terms", model).transform(passengers)
    )


@job
def survival_model_inputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the five numeric model inputs for all passengers.

    The preprocessing pipeline is fitted on the training set and saved as ``preparation``.
    """
    model = Pipeline(stages=MODEL_PREPROCESSING).fit(read_passengers(spark, input_dir))
    features_df = (
        OutputFolder(spark, output_dir)
        .model("preparation", model)
        .transform(_read_all_passengers(spark, input_dir))
    )
    return features_df.select("dataset", ID, *MODEL_INPUTS)
