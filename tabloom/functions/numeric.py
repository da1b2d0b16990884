"""Scalar feature expressions. Nulls propagate unless stated otherwise."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, log, try_divide, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def missing_flag(value: Column) -> Column:
    """Return 1 if the value is null, otherwise 0."""
    return flag(value.isNull())


def null_if(value: Column, is_invalid: Column) -> Column:
    """Replace sentinel or invalid values with null where ``is_invalid`` is true."""
    return when(is_invalid, None).otherwise(value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null when the denominator is 0."""
    return try_divide(numerator, denominator)


def log_feature(value: Column, offset: float = 1e-5) -> Column:
    """Return the natural logarithm of ``value + offset``, or null if the sum is not positive."""
    return log(value + offset)


def clip(
    value: Column, lower: float, upper: float, *, missing: float | None = None
) -> Column:
    """Clamp a value to ``[lower, upper]``, first filling nulls with ``missing`` if provided."""
    if missing is not None:
        value = coalesce(value, lit(missing))
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def bin_values(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    *,
    fallback: str | None = "nan",
) -> Column:
    """Assign values to labelled ``[lower, upper)`` bins. Null and out-of-range values get ``fallback``."""
    if any(lower >= upper for lower, upper in pairwise(edges)):
        raise ValueError(f"Bin edges must rise strictly: {list(edges)}")
    bins = [
        when((value >= lower) & (value < upper), label)
        for (lower, upper), label in zip(pairwise(edges), labels, strict=True)
    ]
    return coalesce(*bins, lit(fallback))


def threshold_label(probability: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the probability is at or above the threshold, or 0 if it is below."""
    return (probability >= threshold).cast("int")
