"""Tests that lookup joins preserve the row count and handle skewed keys."""

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from tabloom.operators import joins
from tabloom.operators.partitioning import count_duplicates, shuffle_deterministically
from tests.support import assert_rows_equal, get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_lookup_join_keeps_rows_with_unmatched_or_null_keys(table):
    df = table([("x", 1), ("x", 1), ("y", 2), ("z", None)], "name string, key int")
    joined_df = joins.lookup_join(
        df,
        table([(1, "one"), (None, "a"), (None, "b")], "key int, word string"),
        ["key"],
    )
    assert_rows_equal(
        joined_df, [("x", 1, "one"), ("x", 1, "one"), ("y", 2, None), ("z", None, None)]
    )


def test_lookup_join_raises_on_duplicate_lookup_key(table):
    lookup_df = table([(1, "one"), (1, "uno")], "key int, word string")
    with pytest.raises(Exception, match='repeated key {"key":1}'):
        joins.lookup_join(table([(1,)], "key int"), lookup_df, ["key"]).collect()


def test_skew_join_is_used_when_aggregate_is_too_large_to_broadcast(spark, configure):
    configure(NO_BROADCAST)
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k"})
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    assert "skew=true" in get_final_plan(
        joins.lookup_join(df, df.groupBy("key").count(), ["key"])
    )


def test_broadcasts_only_when_measured_size_is_below_threshold(
    spark, table, configure, monkeypatch
):
    configure(NO_BROADCAST)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    for text, expected in (("short", True), ("long" * 300, False)):
        lookup_df = joins.broadcast_if_small(
            table([(1, text)], "id bigint, text string")
        )
        assert (
            "BroadcastHashJoin"
            in get_final_plan(spark.range(5).join(lookup_df, "id", "left"))
        ) == expected


def test_first_per_key_sorts_nulls_last(table):
    df = table(
        [(1, None, "a"), (1, 7, None), (1, 7, "b"), (1, 7, "b"), (2, None, None)],
        "key int, x int, y string",
    )
    assert_rows_equal(
        joins.first_per_key(df, ["key"], ["x", "y"]), [(1, 7, "b"), (2, None, None)]
    )


def test_deterministic_shuffle_keeps_and_balances_duplicates_regardless_of_input_partitioning(
    spark,
):
    df = spark.range(900).select(greatest("id", lit(602)).alias("value"))

    def collect_partition_assignments(source_df):
        return (
            shuffle_deterministically(count_duplicates(source_df), 4, seed=1)
            .select(spark_partition_id(), "value")
            .collect()
        )

    assignments = collect_partition_assignments(df)
    assert assignments == collect_partition_assignments(df.repartition(3))
    assert sorted(value for _, value in assignments) == [602] * 602 + list(
        range(602, 900)
    )
    assert sorted(
        assignments.count((partition_id, 602)) for partition_id in range(4)
    ) == [150, 151, 151, 151]
