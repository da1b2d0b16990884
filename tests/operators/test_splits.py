"""Tests that splits are balanced, shuffled and independent of partitioning and row order."""

import math
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, when

from tabloom.operators import splits
from tests.support import assert_rows_equal


@pytest.fixture
def rows(spark):
    label = when(col("id") < 3, 2).otherwise((col("id") % 9 == 0).cast("int"))
    return spark.range(1013).withColumn("label", label)


def collect_sorted_by_id(df):
    return df.toPandas().sort_values("id", ignore_index=True)


def test_folds_are_balanced_per_class_and_overall(rows):
    folds_pdf = collect_sorted_by_id(
        splits.assign_stratified_folds(rows, "label", "id")
    )
    sizes = folds_pdf.groupby(["label", "nfold"]).size().unstack(fill_value=0)
    assert list(sizes.columns) == [0, 1, 2, 3, 4] and len(folds_pdf) == 1013
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    assert sizes.sum().max() - sizes.sum().min() <= 1
    fold_deltas = [
        (current - previous) % 5 for previous, current in pairwise(folds_pdf.nfold)
    ]
    assert max(map(fold_deltas.count, range(5))) < 0.3 * len(fold_deltas)


@pytest.mark.parametrize(
    "assign", [splits.assign_stratified_folds, splits.assign_stratified_holdout]
)
def test_split_depends_on_seed_but_not_partitioning_or_row_order(rows, assign):
    split_pdf = collect_sorted_by_id(assign(rows, "label", "id"))
    assert split_pdf.equals(
        collect_sorted_by_id(
            assign(rows.repartition(3).sortWithinPartitions(desc("id")), "label", "id")
        )
    )
    assert not split_pdf.equals(
        collect_sorted_by_id(assign(rows, "label", "id", seed=7))
    )


@pytest.mark.parametrize("share", [0.2, 0.8, 0.37])
def test_stratified_holdout_samples_requested_fraction_of_each_class(rows, share):
    split_pdf = collect_sorted_by_id(
        splits.assign_stratified_holdout(rows, "label", "id", valid_share=share)
    )
    for _, class_pdf in split_pdf.groupby("label"):
        assert abs((class_pdf.fold_role == "valid").sum() - share * len(class_pdf)) < 1


def test_random_holdout_size_is_close_to_expected_fraction(spark):
    n_valid = (
        splits.assign_random_holdout(spark.range(10_000), "id")
        .where(splits.is_valid())
        .count()
    )
    assert abs(n_valid - 2000) < 2 * math.sqrt(10_000)


def test_rolling_folds_validate_on_eligible_rows_of_a_later_month(table):
    months = [
        ("2020-12", 1),
        ("2021-01", 0),
        ("2021-02", 1),
        ("2021-02", None),
        ("2021-03", 0),
        ("2021-04", 1),
    ]
    folds = splits.rolling_folds(["2021-02", "2021-03"], train_months=2)
    expected = [
        (0, "train", "2020-12", 1),
        (0, "train", "2021-01", 0),
        (0, "valid", "2021-02", 1),
        (1, "train", "2021-01", 0),
        (1, "train", "2021-02", 1),
        (1, "train", "2021-02", None),
    ]
    assert_rows_equal(
        splits.expand_folds(table(months, "yearmonth string, eligible int"), folds),
        expected,
    )


def test_invalid_folds_are_rejected():
    with pytest.raises(ValueError, match="months before"):
        splits.MonthFold("2020-07", "2021-07", "2021-07")
    with pytest.raises(ValueError, match="Choose folds"):
        splits.select_folds(splits.numbered_folds(3), [3])
