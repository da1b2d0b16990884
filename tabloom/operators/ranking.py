"""Top-k selection, head/tail previews and row numbering for sorted exports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
)

from tabloom.operators.joins import lookup_join
from tabloom.operators.series import SUMMARY_SLICE_ROWS, SlicedSeries
from tabloom.sources.storage import stage


def _with_row_position(
    small_df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("row_position"), "*"
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``row_position``. Each task keeps only its local top ``k``."""
    return _with_row_position(df.orderBy(*order_by).limit(k), order_by)


def head_tail(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first and last ``n`` rows, labelled by ``series_end`` and each numbered in ascending order."""
    head = top_k(df, order_by, n)
    tail = _with_row_position(df.orderBy(*map(desc, order_by)).limit(n), order_by)
    return head.select(lit("head").alias("series_end"), "*").union(
        tail.select(lit("tail"), "*")
    )


def with_file_position(scan_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number to a plain file scan, ordering its files by name.

    Rows are numbered within each file as it is read; only the per-file counts are sorted.
    """
    block_keys = ["_file", "_block"]
    staged_df = stage(
        scan_df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_block"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    blocks = stage(
        staged_df.groupBy(*block_keys).agg(
            count("*").alias("n_rows"), F.max("_serial").alias("last_serial")
        )
    )
    block_ends = SlicedSeries.of(
        blocks, block_keys, min_slice_rows=SUMMARY_SLICE_ROWS
    ).running_sum(col("n_rows"), "end")
    offsets = block_ends.to_frame().select(
        *block_keys, (col("end") - col("last_serial")).alias("_shift")
    )
    return lookup_join(staged_df, offsets, block_keys).select(
        *scan_df.columns, (col("_serial") + col("_shift")).alias(output_col)
    )
