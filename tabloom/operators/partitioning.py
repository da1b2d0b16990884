"""Partition sizing, repartitioning and deterministic shuffling."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabloom.functions.keys import seeded_hash
from tabloom.operators.columns import columns_except

DUPLICATE_COUNT_COLUMN = "_copies"

MAX_TASK_ROWS = 500_000


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already enough partitions."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if rows.rdd.getNumPartitions() <= n_cores // 2
        else rows
    )


def task_count(
    spark: SparkSession, n_rows: int, *, min_rows: int, max_rows: int
) -> int:
    """Return a task count: up to one per core while each gets ``min_rows``, or more to stay within ``max_rows``."""
    return max(
        1,
        min(spark.sparkContext.defaultParallelism, n_rows // min_rows),
        math.ceil(n_rows / max_rows),
    )


def bounded_task_count(rows: DataFrame) -> int:
    """Return the :func:`task_count` for sorting or grouping a materialized DataFrame with limited memory.

    Adaptive query execution sizes partitions by compressed bytes, so it gives each task millions of rows when the data
    compresses well.
    """
    return task_count(
        rows.sparkSession, rows.count(), min_rows=1, max_rows=MAX_TASK_ROWS
    )


def shard_count(n_rows: int, *, min_rows: int, max_rows: int) -> int:
    """Return the number of training shards, which grows along with shard size, from ``min_rows`` up to ``max_rows``.

    It is based on the row count alone, so that a model does not depend on the cluster it is trained on.
    """
    return max(1, math.isqrt(n_rows // min_rows), math.ceil(n_rows / max_rows))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its number of occurrences."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(DUPLICATE_COUNT_COLUMN))


def shuffle_deterministically(
    counts_df: DataFrame, n_partitions: int, seed: int
) -> DataFrame:
    """Expand the output of :func:`count_duplicates` and shuffle it based only on the row values and the seed.

    Training algorithms sample by position, so this makes a fit reproducible. A row's duplicates are distributed evenly
    across partitions before they are exploded, so a heavily duplicated row does not cause skew.
    """
    return shuffle_by_hash(
        counts_df,
        n_partitions,
        seeded_hash(seed, *columns_except(counts_df, [DUPLICATE_COUNT_COLUMN])),
    )


def shuffle_by_hash(
    counts_df: DataFrame, n_partitions: int, row_hash: Column
) -> DataFrame:
    """Expand and shuffle like :func:`shuffle_deterministically`, using ``row_hash`` to partition and order the rows."""
    columns = columns_except(counts_df, [DUPLICATE_COUNT_COLUMN])
    duplicate_count = col(DUPLICATE_COUNT_COLUMN)
    salt = col("_share")
    salted_df = counts_df.select(
        "*",
        row_hash.alias("_hash"),
        explode(sequence(lit(1), least(duplicate_count, lit(n_partitions)))).alias(
            "_share"
        ),
    )
    partition_id = (pmod("_hash", lit(n_partitions)) + salt).cast("int")
    return (
        salted_df.repartitionById(n_partitions, partition_id)
        .withColumn(
            "_copy", explode(sequence(salt, duplicate_count, lit(n_partitions)))
        )
        .sortWithinPartitions(xxhash64("_hash", "_copy"))
        .select(*columns)
    )
