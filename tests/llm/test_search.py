"""Tests for exact and approximate top-k search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from tabloom.llm import jobs, sql
from tabloom.llm.search.approximate import (
    IvfSettings,
    approximate_top_k,
    build_ivf_index,
    compute_recall,
)
from tabloom.llm.search.dimension_scan import DimensionScan, random_rotation
from tabloom.llm.search.exact import MTreeSettings, exact_top_k
from tabloom.llm.search.leaders import TopKAccumulator
from tabloom.llm.search.m_tree import LEAF, BestFirstSearch, MTree
from tabloom.llm.search.vectors import (
    to_list_array,
    augment_to_unit_sphere,
    safe_norms,
    filter_valid_vectors,
)
from tests.llm.plain import read_sample_rows
from tests.support import assert_matches_sql, assert_rows_equal

INTEGERS, DOUBLES = (
    f"vec_id bigint, embedding array<{element_type}>"
    for element_type in ("bigint", "double")
)
NAN, INF = float("nan"), float("inf")


def brute_force(vectors: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1).tolist()
        top_k = sorted(
            (vec_id for vec_id in range(len(vectors)) if vec_id != query_id),
            key=lambda vec_id: -scores[vec_id],
        )[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return results


def make_clustered_vectors(
    n_rows: int, dimension: int, cluster_std: float
) -> np.ndarray:
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, dimension))
    return centroids[rng.integers(30, size=n_rows)] + cluster_std * rng.normal(
        size=(n_rows, dimension)
    )


def make_top_k_tracker(
    vectors: np.ndarray, entry_vec_ids: np.ndarray, query_ids: np.ndarray, k: int
) -> TopKAccumulator:
    query_vectors = to_list_array(vectors[query_ids])
    min_scores = pa.nulls(len(query_ids), pa.float64())
    queries = pa.table(
        {
            "query": query_ids,
            "query_id": query_ids,
            "vector": query_vectors,
            "floor": min_scores,
        }
    )
    entries = pa.table(
        {
            "vector": to_list_array(vectors[entry_vec_ids]),
            "ids": to_list_array(entry_vec_ids[:, None]),
        }
    )
    return TopKAccumulator(queries, entries, vectors.shape[1], k, exclude_own=True)


def neighbor_pairs(accumulator: TopKAccumulator) -> list[tuple]:
    return [(row["query_id"], row["id"]) for row in accumulator.found().to_pylist()]


@pytest.mark.parametrize("page_size", [2, 16])
def test_m_tree_has_bounded_pages_and_correct_radii_and_parent_distances(page_size):
    vectors = np.vstack([make_clustered_vectors(400, 5, 0.3), np.ones((100, 5))])
    points = augment_to_unit_sphere(vectors, safe_norms(vectors).max())
    tree, entry_vec_ids = MTree.bulk_load(points, page_size, np.random.default_rng(0))

    def collect_leaves(page: int) -> list[int]:
        entries = np.flatnonzero(tree.page == page)
        return [
            leaf
            for e in entries
            for leaf in (
                [entry_vec_ids[e]]
                if tree.child[e] == LEAF
                else collect_leaves(tree.child[e])
            )
        ]

    assert (
        sorted(collect_leaves(0)) == list(range(500))
        and np.bincount(tree.page).max() <= page_size
    )
    for entry in np.flatnonzero(tree.child != LEAF):
        distances = np.linalg.norm(points - points[entry_vec_ids[entry]], axis=1)
        child = tree.child[entry]
        assert distances[collect_leaves(child)].max() == pytest.approx(
            tree.radius[entry], abs=1e-7
        )
        assert distances[entry_vec_ids[tree.page == child]] == pytest.approx(
            tree.parent_distance[tree.page == child], abs=1e-7
        )


def test_m_tree_finds_exact_neighbors_with_few_distance_computations():
    vectors = (100 * make_clustered_vectors(4000, 8, 0.1)).astype(int)
    query_ids = np.arange(50)
    tree, entry_vec_ids = MTree.bulk_load(
        augment_to_unit_sphere(vectors, safe_norms(vectors).max()),
        16,
        np.random.default_rng(0),
    )
    search = BestFirstSearch(
        tree,
        make_top_k_tracker(vectors, entry_vec_ids, query_ids, 5),
        safe_norms(vectors).max(),
    )
    search.run()
    assert neighbor_pairs(search.leaders) == [
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, query_ids, 5)
    ]
    assert search.n_distances < 0.15 * 50 * 4000


def test_dimension_scan_prunes_most_candidates_after_first_block():
    vectors, query_ids = make_clustered_vectors(4000, 128, 0.5), np.arange(50)
    vectors /= safe_norms(vectors)[:, None]
    blocks = np.hsplit((vectors @ random_rotation(128, seed=0)).astype(np.float32), 8)
    scan = DimensionScan([block[query_ids] for block in blocks], blocks, caution=2.1)
    accumulator = make_top_k_tracker(vectors, np.arange(4000), query_ids, 10)
    scan.run(accumulator, np.ones(50))
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, query_ids, 10)
    }
    assert len(expected & set(neighbor_pairs(accumulator))) >= 0.99 * len(expected)
    assert scan.n_survivors[0] < 0.25 * 50 * 4000


def test_integer_scores_are_exact_beyond_double_precision_and_raise_on_overflow():
    vectors = np.array([[2**30, 1], [2**30, 1], [2**30, 2], [2**40, 0]])
    accumulator = make_top_k_tracker(vectors, np.arange(4), np.array([0]), 1)
    accumulator.offer(np.array([0, 0]), np.array([1, 2]))
    assert accumulator.found()["score"].to_pylist() == [2**60 + 2]
    with pytest.raises(OverflowError):
        accumulator.offer(np.array([0]), np.array([3]))


def test_exact_search_handles_ties_zero_vectors_and_duplicates_across_shards(table):
    vectors = np.random.default_rng(2).integers(-3, 4, (900, 4))
    vectors[::3], vectors[7] = [3, 3, -3, 3], 0
    df = table(enumerate(vectors.tolist()), INTEGERS)
    settings = MTreeSettings(page_size=8, shard_rows=150)
    result_df = exact_top_k(
        df, df.filter("vec_id % 7 = 0"), 6, settings=settings, block_queries=50
    )
    assert_rows_equal(result_df, brute_force(vectors, range(0, 900, 7), 6))


def test_approximate_search_indexes_all_rows_and_probes_few_lists_on_clustered_vectors(
    table,
):
    vectors = make_clustered_vectors(3000, 24, 0.3) * np.random.default_rng(3).uniform(
        0.8, 1.2, (3000, 1)
    )
    vectors[::3] = vectors[0]
    df = filter_valid_vectors(
        table(enumerate(vectors.tolist()), DOUBLES), "vec_id", "embedding"
    )
    index = build_ivf_index(df, 10, IvfSettings(shard_rows=300))
    assert (
        index.method.n_probes <= index.method.n_regions / 3
        and max(index.shards_per_region) >= 4
    )
    assert sorted(
        vec_id for entry in index.entries.collect() for vec_id in entry.ids
    ) == list(range(3000))
    expected_df = table(
        brute_force(vectors, range(0, 3000, 20), 10),
        "query_id bigint, rank int, id bigint, score double",
    )
    assert (
        compute_recall(index.search(df.filter("id % 20 = 0"), 10), expected_df, "id")
        >= 0.9
    )


EDGE_CASE_VECTORS = [
    (1, [1.0, 2.0]),
    (2, [3.0]),
    (2, [3.0]),
    (3, [1.0, 1.0]),
    (4, [0.0, -0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [NAN, 1.0]),
    (9, [-INF, 1.0]),
    (None, [9.0, 9.0]),
]


@pytest.mark.parametrize(
    "search, zeros",
    [(exact_top_k, [(1, 3, 4, 0.0), (1, 4, 5, 0.0)]), (approximate_top_k, [])],
)
def test_search_handles_edge_case_vectors_and_column_collisions(table, search, zeros):
    df = table(EDGE_CASE_VECTORS, DOUBLES).selectExpr(
        "*", "'x' AS id", "1 AS vector", "2 AS score"
    )
    result_df = search(df, df.filter("vec_id = 1 OR vec_id > 5 OR vec_id IS NULL"), 20)
    assert_rows_equal(result_df, [(1, 1, 2, 3.0), (1, 2, 3, 3.0), *zeros])


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_empty_corpus_or_queries_return_empty_result(table, search):
    empty_df = table([], DOUBLES)
    single_row_df = table([(1, [1.0, 2.0])], DOUBLES)
    assert (
        search(empty_df, single_row_df, 3).collect()
        == search(single_row_df, empty_df, 3).collect()
        == []
    )


def test_exact_job_matches_reference_sql(spark, tiny_tables):
    reference_sql = f"WITH embeddings AS (FROM '{tiny_tables}/embeddings.parquet') FROM ({sql.EXACT_NEIGHBOURS})"
    assert_matches_sql(
        jobs.exact_neighbours(spark, tiny_tables), reference_sql, tiny_tables
    )


def test_approximate_job_meets_recall_target_with_exact_scores(spark, small_tables):
    rows = sorted(
        read_sample_rows(small_tables, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force(vectors, range(0, len(rows), 20), 20)
    }
    actual = jobs.approximate_neighbours(spark, small_tables).collect()
    assert len(actual) == len(expected)
    assert len(expected & {(row.query_id, row.vec_id) for row in actual}) >= 0.9 * len(
        expected
    )
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in actual
    )
