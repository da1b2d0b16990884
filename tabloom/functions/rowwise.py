"""Row-wise statistics and model score blending."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    sqrt,
    try_divide,
    when,
)


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return true where all the given columns are non-null."""
    return reduce(and_, [col(name).isNotNull() for name in col_names], lit(True))


def _sum_non_null(values: Iterable[Column]) -> Column:
    return reduce(add, [coalesce(value, lit(0.0)) for value in values])


def count_non_null(values: Sequence[Column]) -> Column:
    """Count the non-null values in each row."""
    return reduce(add, [value.isNotNull().cast("int") for value in values])


def row_mean(values: Sequence[Column]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(_sum_non_null(values), count_non_null(values))


def row_stats(values: Sequence[Column]) -> dict[str, Column]:
    """Return the mean, max, min, sample standard deviation and count of the non-null values."""
    mean = row_mean(values)
    count = count_non_null(values)
    sum_of_squares = _sum_non_null((value - mean) ** 2 for value in values)
    return {
        "mean": mean,
        "max": array_max(array(*values)),
        "min": array_min(array(*values)),
        "std": when(count > 1, sqrt(sum_of_squares / (count - 1))),
        "count": count,
    }


def blend_mean(scores: Sequence[Column]) -> Column:
    """Return the unweighted mean of the model scores, or null if any score is null."""
    return reduce(add, scores) / len(scores)


def blend_weighted(scores: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted mean of the model scores, or null if any is null. Weights are normalised to sum to 1."""
    total_weight = sum(weights)
    if total_weight == 0:
        raise ValueError("Blend weights must not sum to 0")
    return reduce(
        add,
        [
            score * (weight / total_weight)
            for score, weight in zip(scores, weights, strict=True)
        ],
    )
