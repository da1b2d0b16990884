"""Tests for connected components against a set-based reference implementation."""

import numpy as np

from tabloom.llm.components import connected_components
from tests.llm.plain import reference_connected_components


def test_matches_reference_with_self_loops_duplicates_and_nulls(table):
    chain = [(n, n + 1) for n in range(60)]
    star = [(n, 100) for n in range(101, 400)]
    sparse = [
        (a, b)
        for a, b in np.random.default_rng(0).integers(1000, 1400, (200, 2)).tolist()
        if a != b
    ]
    edges = [*chain, *star, *sparse, (100, 101), (101, 100)]
    actual = connected_components(
        table([*edges, (7000, 7000), (None, 5), (7001, None)], "x int, y int")
    ).collect()
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert (
        len(actual) == len(expected)
        and reference_connected_components(expected, actual) == expected
    )
    assert len({row.component for row in actual}) == len(set(expected.values()))


def test_empty_edge_list_returns_no_rows(table):
    components_df = connected_components(table([], "x string, y string"))
    assert (
        components_df.columns == ["node", "component"] and components_df.collect() == []
    )
