"""Unnesting, auditing and schema inference for columns whose cells contain a JSON array of objects."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    from_json,
    get,
    inline,
    is_variant_null,
    lit,
    raise_error,
    regexp_replace,
    schema_of_variant,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tabloom.operators.columns import collect_bounded, deduplicate_names

_STRICT_JSON = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
_ANY_OBJECT = MapType(StringType(), VariantType())
_LONG_INTEGER = r"(:\s*-?[1-9])\d{18,}(?=\s*[,}])"


def _parse_json_cells(
    df: DataFrame, column: str, record_type: DataType
) -> tuple[DataFrame, Column]:
    """Parse each cell once. The returned column holds its records, or null unless it is exactly one valid JSON array.

    ``from_json`` alone accepts a single object as an array and ignores content after the closing bracket. To reject
    both, the cell is wrapped in an outer array that must contain only the cell and a null sentinel, and must be
    followed by the ``closed`` flag.
    """
    parts_type = ArrayType(ArrayType(record_type))
    wrapper_schema = (
        StructType()
        .add("parts", parts_type)
        .add("closed", "boolean")
        .add("fault", "string")
    )
    wrapped_json = concat(lit('{"parts":['), col(column), lit(',null],"closed":true}'))
    parsed = df.withColumn(
        "_cell", from_json(wrapped_json, wrapper_schema, _STRICT_JSON)
    )
    is_single_array = (array_size("_cell.parts") == 2) & get("_cell.parts", 1).isNull()
    return parsed, when(
        is_single_array & col("_cell.closed") & col("_cell.fault").isNull(),
        get("_cell.parts", 0),
    )


def unnest_json(
    df: DataFrame,
    column: str,
    record_type: StructType,
    *,
    keep: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Explode a JSON array column into one row per record, with its fields and the parent row's ``keep`` columns.

    Null cells and empty arrays produce no rows. Malformed cells, including those with a field type mismatch, are
    dropped, or raise an error if ``strict`` is set. Missing fields are null and fields outside the schema are ignored.
    A field name that collides case-insensitively with an earlier field or a ``keep`` column gets a numeric suffix.
    """
    parsed, records = _parse_json_cells(df, column, record_type)
    if strict:
        error = raise_error(concat(lit(f"Malformed cell in {column}: "), col(column)))
        records = when(col(column).isNotNull(), coalesce(records, error))
    return parsed.select(*keep, inline(records)).toDF(
        *keep, *deduplicate_names(record_type.names, keep)
    )


def inspect_cells(
    df: DataFrame,
    column: str,
    record_type: StructType,
    has_key: Callable[[Column], Column],
    *,
    keep: Sequence[str],
) -> DataFrame:
    """Return one row per cell with its parsed records and validation results.

    ``records`` and ``n_records`` are null for null and malformed cells. ``malformed_cell`` holds the raw text of a
    malformed cell, and ``bad_records`` lists the records for which ``has_key`` is false, as JSON strings.
    """
    parsed, records = _parse_json_cells(df, column, record_type)
    bad_records = F.filter(records, lambda record: ~has_key(record))
    return parsed.select(
        *keep,
        lit(column).alias("column_name"),
        col(column).isNull().alias("is_null"),
        when(records.isNull(), col(column)).alias("malformed_cell"),
        records.alias("records"),
        array_size(records).alias("n_records"),
        transform(bad_records, lambda record: to_json(record)).alias("bad_records"),
    )


def audit_counts(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the output of :func:`inspect_cells` into data quality counts per key and column."""
    return cells.groupBy(*keys, "column_name").agg(
        count("*").alias("n_cells"),
        count_if("is_null").alias("n_null"),
        count("malformed_cell").alias("n_malformed"),
        count_if(col("n_records") == 0).alias("n_empty"),
        zeroifnull(F.sum("n_records")).alias("n_records"),
        zeroifnull(F.sum(array_size("bad_records"))).alias("n_bad_keys"),
    )


def extract_rejects(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per malformed cell or bad record found by :func:`inspect_cells`, with the rejection reason."""
    is_malformed = col("malformed_cell").isNotNull()
    return cells.select(
        *keys,
        "column_name",
        when(is_malformed, "malformed_cell").otherwise("bad_key").alias("reason"),
        explode(
            when(is_malformed, array("malformed_cell")).otherwise(col("bad_records"))
        ).alias("content"),
    )


def field_inventory(
    df: DataFrame, column: str, *, spans: Sequence[str] = ()
) -> DataFrame:
    """Return the inferred type and non-null count of each top-level field that has a value in any valid cell.

    For each column in ``spans``, ``first_NAME`` and ``last_NAME`` give its min and max over the rows with the field.
    A number without a fraction or exponent is reported as ``bigint`` regardless of its size.
    """
    # Integers that overflow 64 bits are indistinguishable from decimals once parsed.
    # Only the type matters here, so truncate them first.
    return _infer_field_types(
        df.withColumn(column, regexp_replace(column, _LONG_INTEGER, "$1")),
        column,
        spans,
    )


def _infer_field_types(
    df: DataFrame, column: str, spans: Sequence[str] = ()
) -> DataFrame:
    parsed, records = _parse_json_cells(df, column, _ANY_OBJECT)
    field_values = parsed.select(*spans, explode(records).alias("record")).select(
        *spans, explode("record").alias("field_name", "value")
    )
    type_stats = (
        field_values.filter(col("value").isNotNull() & ~is_variant_null("value"))
        .groupBy("field_name", schema_of_variant("value").alias("kind"))
        .agg(
            count("*").alias("n_values"),
            *[F.min(name).alias(f"first_{name}") for name in spans],
            *[F.max(name).alias(f"last_{name}") for name in spans],
        )
    )
    value_type = col("kind")
    inferred_type = (
        when(every(value_type == "BIGINT"), "bigint")
        .when(every(value_type.rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")), "double")
        .when(every(value_type == "BOOLEAN"), "boolean")
        .otherwise("string")
    )
    return type_stats.groupBy(lit(column).alias("column_name"), "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("n_values").alias("n_values"),
        *[F.min(f"first_{name}").alias(f"first_{name}") for name in spans],
        *[F.max(f"last_{name}").alias(f"last_{name}") for name in spans],
    )


def infer_record_type(df: DataFrame, column: str) -> StructType:
    """Infer a record schema for :func:`unnest_json` from the fields found across all cells, sorted by name.

    A field containing an integer that overflows 64 bits is inferred as a double.
    """
    fields = collect_bounded(
        _infer_field_types(df, column).select("field_name", "inferred_type"),
        f"fields in {column}",
    )
    return StructType(
        [
            StructField(name, DataType.fromDDL(type_name))
            for name, type_name in sorted(fields)
        ]
    )
