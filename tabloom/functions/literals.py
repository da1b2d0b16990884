"""Array and map literals."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at
from pyspark.sql.types import DataType, DoubleType, MapType, StringType

# Spark's default JSON timestamp formats truncate to milliseconds.
LOSSLESS_JSON = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def json_literal(json_str: str, data_type: DataType) -> Column:
    """Build a nested literal from JSON. It is parsed once during query planning, regardless of size."""
    return from_json(lit(json_str), data_type, LOSSLESS_JSON)


def lookup_number(label: Column, mapping: Mapping[str, float]) -> Column:
    """Look up a label's numeric value in a small mapping, returning null if it is not found."""
    return try_element_at(
        json_literal(json.dumps(dict(mapping)), MapType(StringType(), DoubleType())),
        label,
    )
