"""Helpers for repartitioning and for processing Arrow batches on executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Words and token ids use far more memory than the raw text, so batches are processed in slices of this size.
SLICE_BYTES = 4 * 2**20


def repartition_by_workload(rows: DataFrame, n_units: int, *keys: str) -> DataFrame:
    """Repartition to one partition per unit of work, capped at ``spark.sql.shuffle.partitions``.

    Use this for small but compute-heavy rows, which AQE would otherwise coalesce into too few partitions.
    """
    return rows.repartition(
        min(n_units, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
        *keys
    )


def _split_text_batch(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a batch on string boundaries. A slice may exceed ``SLICE_BYTES``, but by less than its last string."""
    sizes = pc.binary_length(texts).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return (texts[start:end] for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to batches of a text column using an Arrow UDF. Individual strings are never split.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _split_text_batch(batch))

    return apply(make_valid_utf8(coalesce(text, lit(""))))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, with the total size as the last element."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
