"""Tests for chunking and sequence packing: each token is packed once, and the genetic algorithm beats best fit."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

from tabloom.llm import jobs
from tabloom.llm.packing.genetic import Island
from tabloom.llm.packing.sequences import (
    PackingSettings,
    _migrate_elites,
    pack_sequences,
)
from tests.llm.plain import EDGE_CASE_TEXTS, read_sample_rows
from tests.support import assert_rows_equal


def make_triplet_lengths(n_bins: int) -> np.ndarray:
    """Generate triplets of lengths that each sum to 1,000, a hard case for greedy bin packing."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2 + 1)
    return np.concatenate([first, second, 1000 - first - second]).astype(np.int32)


def make_island(lengths, capacity: int) -> Island:
    return Island(np.array(lengths, np.int32), capacity, np.random.default_rng(0))


def count_sequences(pieces: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, max(piece.length or 0, 0)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return len(sequences)


def test_best_fit_selects_fullest_feasible_bin():
    packing = make_island([5, 7, 9, 3, 6], 10).best_fit(
        np.array([0, 1, 2, -1, -1]), np.array([3, 4])
    )
    assert packing.tolist() == [0, 1, 2, 1, 3]


def test_crossover_injects_full_bin_and_assigns_each_item_once():
    island = make_island([6, 4, 7, 3, 5], 10)
    child = island.crossover(
        receiver=np.array([0, 1, 2, 0, 1]), donor=np.array([0, 0, 1, 1, 2])
    )
    assert (
        island.loads(child).max() == 10
        and island.loads(child).sum() == 25
        and island.loads(child).min() > 0
    )


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert make_island([6, 6, 6], 10).least_bins() == 3
    assert make_island([8, 8, 3], 10).least_bins() == 3
    assert make_island([7, 7, 3, 3, 5, 5], 10).least_bins() == 3


def test_ring_migration_copies_elites_to_next_island(table):
    packings_df = table(
        [(0, 5, "elite"), (0, None, "other"), (2, 6, "last")],
        "island int, n_bins bigint, name string",
    )
    migrated_df = _migrate_elites(packings_df, 3).select("island", "name")
    assert_rows_equal(
        migrated_df,
        [(0, "elite"), (1, "elite"), (0, "other"), (2, "last"), (0, "last")],
    )


def test_genetic_algorithm_is_near_optimal_and_beats_best_fit(table):
    lengths = make_triplet_lengths(40)
    island = make_island(lengths, 1000)
    packed_df = pack_sequences(
        table([(int(length),) for length in lengths], "length int"), 1000
    )
    assert (
        count_sequences(packed_df.collect(), 1000)
        <= 42
        < 46
        <= island.cost(island.founders(1)[0])[0]
    )
    assert_rows_equal(packed_df.select("*"), packed_df.collect())


def test_multiple_pools_handle_duplicates_nulls_and_column_name_collisions(table):
    rows = [(1, 3, "a", "b", "c")] * 300 + [
        (None, length, "d", "e", "f") for length in [None, -1, *range(11)] * 40
    ]
    pieces_df = table(
        rows, "doc_id bigint, length bigint, pool string, row string, offset string"
    )
    packed = pack_sequences(pieces_df, 10, PackingSettings(pool_pieces=200)).collect()
    assert_rows_equal([piece[:4] for piece in packed], [row[:4] for row in rows])
    assert count_sequences(packed, 10) <= 1.1 * 310


def test_empty_input_returns_no_rows_and_oversized_piece_raises(table):
    assert (
        jobs.build_packing_plan(table([], "doc_id bigint, text string")).collect() == []
    )
    with pytest.raises(SparkRuntimeException, match="longer than the capacity"):
        pack_sequences(table([(11,)], "length int"), 10)


def test_written_sequences_contain_all_document_tokens(
    spark, table, tiny_tables, tmp_path
):
    boundary_texts = [" a" * 2047, " a" * 2048, " a" * 4095]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *(row["text"] for row in read_sample_rows(tiny_tables, "documents")),
    ]
    docs_df = table(enumerate(texts), "doc_id bigint, text string").selectExpr(
        "*", "'clash' AS piece"
    )
    pieces = sorted(
        jobs.build_packing_plan(docs_df, output_dir=str(tmp_path)).collect()
    )
    sequences = {
        row.sequence_id: row.token_ids
        for row in spark.read.parquet(str(tmp_path / "sequences")).collect()
    }

    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        token_bytes = sequences[piece.sequence_id][
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert (
            piece.start == len(tokens_by_doc[piece.doc_id])
            and zlib.crc32(token_bytes) == piece.ids_crc32
        )
        assert piece.length == 2048 or piece.piece == 0
        tokens_by_doc[piece.doc_id] += np.frombuffer(token_bytes, "<u4").tolist()
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.PACKING_TOKENIZER)
    )
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(tokens_by_doc.values()) == expected
    assert (
        count_sequences(pieces, 2048)
        == len(sequences)
        <= sum(map(len, expected)) / 2048 + 2
    )
