"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, shiftright, transform


def median_of_sorted(sorted_array: Column) -> Column:
    """Return the median of a sorted array, or null if it is empty."""
    size = F.size(sorted_array)
    return (
        get(sorted_array, shiftright(size - 1, 1))
        + get(sorted_array, shiftright(size, 1))
    ) / 2


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression at every reference, and once per element in higher-order functions.
    """
    return transform(array(value), lambda x: func(x))[0]
