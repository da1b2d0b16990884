"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against an all-pairs reference."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm import jobs
from tabloom.llm.simhash.bk_tree import BKForest, hamming_distance
from tabloom.llm.simhash.duplicates import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from tabloom.llm.simhash.fingerprints import to_hex
from tabloom.llm.simhash.links import build_block_masks
from tabloom.operators import joins
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    hamming_groups,
    reference_connected_components,
    simhash,
    read_sample_rows,
)
from tests.support import assert_rows_equal


def crowded(n_values: int) -> np.ndarray:
    """Generate random fingerprints, half of them within Hamming distance 3 of the first."""
    rng = np.random.default_rng(0)
    values = rng.integers(-(2**63), 2**63, n_values)
    bit_flips = np.int64(1) << rng.integers(0, 64, (n_values // 2, 3))
    values[1::2] = values[0] ^ np.bitwise_xor.reduce(bit_flips, axis=1)
    return values


@pytest.mark.parametrize("n_fingerprints", [1, 10**10, 10**15])
def test_any_two_bit_flips_leave_at_least_one_masked_key_unchanged(n_fingerprints):
    masks = build_block_masks(2, n_fingerprints)
    assert all(
        any(mask & (1 << a | 1 << b) == 0 for mask in masks)
        for a, b in combinations(range(64), 2)
    )


def test_bk_tree_finds_all_matches_with_few_node_visits():
    values = np.unique(crowded(2000))
    tree = BKForest.grow(values, mask=0)
    probes, nodes, distances = map(np.concatenate, zip(*tree.visits(values, 2)))
    actual = set(
        zip(values[probes[distances <= 2]], tree.values[nodes[distances <= 2]])
    )
    expected = {
        (values[a], values[b])
        for a, b in np.argwhere(hamming_distance(values[:, None], values) <= 2)
    }
    assert actual == expected and len(nodes) < len(values) ** 2 / 3

    links = list(zip(*tree.links(values, 2)))
    assert len(links) < len(values) and reference_connected_components(
        values, links
    ) == reference_connected_components(values, expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, -1])
def test_bucket_sharding_preserves_connected_components(
    table, configure, monkeypatch, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    fingerprints = dict(enumerate([*crowded(500).tolist(), *[7] * 250]))
    groups = group_fingerprints(
        table(fingerprints.items(), "doc_id bigint, fingerprint bigint"),
        2,
        shard_size=16,
    )
    assert_rows_equal(
        groups.select("doc_id", "component_id"), hamming_groups(fingerprints, 2).items()
    )


def test_find_near_duplicates_handles_edge_case_texts_duplicate_rows_and_column_collisions(
    table,
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "ONE"), (None, "nameless")]
    docs = table(rows, "doc_id bigint, text string").selectExpr(
        "*", "'x' AS fingerprint", "'y' AS component_id"
    )
    groups = find_near_duplicates(docs).withColumn(
        "fingerprint", to_hex(col("fingerprint"))
    )
    components = [0, 0, 0, *range(3, len(EDGE_CASE_TEXTS)), 3, 3, None]
    assert_rows_equal(
        groups,
        [
            (doc_id, f"{simhash(text):016x}", component_id)
            for (doc_id, text), component_id in zip(rows, components)
        ],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(table):
    expected = [
        (1, "a b c", "x"),
        (1, "the same id", "x"),
        (4, None, "x"),
        (6, "alone", None),
        (None, "no id", "x"),
    ]
    duplicates = [
        (1, "a b c", "x"),
        (2, "A  b c", "y"),
        (None, "a b c", "y"),
        (5, "", "y"),
        (6, "a b c", "y"),
    ]
    assert_rows_equal(
        drop_near_duplicates(
            table(duplicates + expected, "doc_id bigint, text string, id string")
        ),
        expected,
    )


def test_empty_tables(table):
    docs = table([], "doc_id bigint, text string")
    assert (
        find_near_duplicates(docs).collect()
        == drop_near_duplicates(docs).collect()
        == []
    )


def test_near_duplicate_job_matches_all_pairs_reference(spark, tiny_tables):
    fingerprints = {
        row["doc_id"]: simhash(row["text"])
        for row in read_sample_rows(tiny_tables, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in hamming_groups(fingerprints, 2).items()
    ]
    assert_rows_equal(jobs.near_duplicate_groups(spark, tiny_tables), expected)
