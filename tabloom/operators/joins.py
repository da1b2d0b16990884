"""Left joins that add columns while preserving the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    concat,
    count,
    lit,
    octet_length,
    raise_error,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tabloom.functions.rowwise import all_not_null
from tabloom.operators.columns import (
    columns_except,
    named,
    select_columns,
    text_columns,
)

BROADCAST_BYTES = 32 * 2**20


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in a join, in bytes. Assumes a flat schema."""
    fixed_bytes = lit(8 * (len(df.columns) + 1))
    return sum(
        (zeroifnull(octet_length(named(name))) for name in text_columns(df)),
        fixed_bytes,
    )


def broadcast_if_small(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits in ``BROADCAST_BYTES``. Its size is estimated unless given.

    A larger one uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    if n_bytes is None:
        n_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if n_bytes <= BROADCAST_BYTES else df


def left_join(rows: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on ``keys``, preserving the column order of ``rows``."""
    return select_columns(
        rows.join(right_df, list(keys), "left"),
        [*rows.columns, *columns_except(right_df, keys)],
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join a lookup table and validate that the row count is preserved. Unmatched rows get nulls.

    Only a duplicate join key in the lookup table can change the row count, so the check runs on that side, in the same
    pass, and fails the job with the offending key. Spark treats the validated key as a new column, so both sides get a
    dedicated shuffle for the join. That lets adaptive query execution split a skewed key or switch to a broadcast join.
    """
    message = concat(
        lit("Join would change the row count: repeated key "), to_json(struct(*keys))
    )
    is_duplicate = count("*").over(Window.partitionBy(*keys)) > 1
    validated_df = lookup_df.filter(all_not_null(keys)).withColumn(
        keys[0], when(is_duplicate, raise_error(message)).otherwise(col(keys[0]))
    )
    return left_join(rows, validated_df, keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order_by`` order, nulls last.

    Each task deduplicates its own partition before the shuffle.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[asc_nulls_last(name) for name in order_by]
    )
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )
