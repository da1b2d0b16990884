"""Downcast numeric columns to the smallest type that fits their range."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from tabloom.operators.columns import columns_of_type, named

_INTEGER_RANGES = {
    "tinyint": np.iinfo(np.int8),
    "smallint": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
}
_FLOAT_RANGES = {"float": np.finfo(np.float32)}


class TypeChoice(NamedTuple):
    """A column's observed range and the type chosen for it."""

    column_name: str
    source_type: str
    min_value: float | None
    max_value: float | None
    chosen_type: str


class NarrowingResult(NamedTuple):
    """The downcast DataFrame and the type choice for each column."""

    rows: DataFrame
    choices: list[TypeChoice]


def _choose_narrowest_type(
    source_type: str, min_value: float | None, max_value: float | None, floats: bool
) -> str:
    is_floating_point = source_type in ("float", "double")
    if min_value is None or (is_floating_point and not floats):
        return source_type
    ranges, widest_type = (
        (_FLOAT_RANGES, "double") if is_floating_point else (_INTEGER_RANGES, "bigint")
    )
    candidates = (
        name
        for name, limits in ranges.items()
        if float(limits.min) < min_value and max_value < float(limits.max)
    )
    return next(candidates, widest_type)


def narrow_types(df: DataFrame, *, floats: bool = False) -> NarrowingResult:
    """Downcast each integer column to the smallest type whose range strictly contains its values.

    Ranges are computed in a single pass. Doubles are cast to 32-bit floats only with ``floats=True``, since that loses
    precision. All-null columns keep their type.
    """
    names = columns_of_type(df, IntegralType, FloatType, DoubleType)
    if not names:
        return NarrowingResult(df, [])
    dtypes = dict(df.dtypes)
    ranges_df = df.agg(
        *[
            array(F.min(named(name)), F.max(named(name))).cast("array<double>")
            for name in names
        ]
    )
    choices = [
        TypeChoice(
            name,
            dtypes[name],
            min_value,
            max_value,
            _choose_narrowest_type(dtypes[name], min_value, max_value, floats),
        )
        for name, (min_value, max_value) in zip(names, ranges_df.first())
    ]
    casts = {
        choice.column_name: named(choice.column_name).cast(choice.chosen_type)
        for choice in choices
    }
    return NarrowingResult(df.withColumns(casts), choices)
