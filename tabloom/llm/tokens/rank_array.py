"""Byte-pair encoding (BPE) merges using contiguous rank arrays.

Each word is a row of tokens, initially one per byte, plus a row with the merge rank of each adjacent pair. Each step
merges the lowest-ranked pair and recomputes the ranks on both sides of the new token. Words with the same token count
are batched into one matrix for a vectorised step, and then join the batch of words that are one token shorter.
"""

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd

from tabloom.llm.batches import sizes_to_offsets, concat_ranges

NO_MERGE = np.iinfo(np.uint32).max
# Scanning the rank array is quadratic in word length, so longer words use a heap instead.
SHORT_WORD_BYTES = 96


class MergeTable:
    """BPE merge rules: token id pairs in rank order, each mapped to its merged token id."""

    def __init__(self, merges: Mapping[tuple[int, int], int]):
        left, right = np.array(list(merges), np.int64).reshape(-1, 2).T
        self._pairs = pd.Index(left << 32 | right)
        self._merged = np.array(list(merges.values()), np.int32)

    def merge_words(
        self, byte_ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to concatenated words of the given sizes, returning token ids and per-word token counts."""
        tokens = byte_ids.astype(np.int32)
        counts = sizes.copy()
        starts = sizes_to_offsets(sizes)[:-1]
        for word_ids, merged in self._merge_short_words(byte_ids, starts, sizes):
            (
                tokens[starts[word_ids, None] + np.arange(merged.shape[1])],
                counts[word_ids],
            ) = (merged, merged.shape[1])
        long_word_ids = np.flatnonzero(sizes > SHORT_WORD_BYTES)
        pair_ranks = (
            {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            if len(long_word_ids)
            else {}
        )
        for word_id, start in zip(long_word_ids, starts[long_word_ids]):
            merged = self._merge_long_word(
                byte_ids[start : start + sizes[word_id]].tolist(), pair_ranks
            )
            tokens[start : start + len(merged)], counts[word_id] = merged, len(merged)
        return tokens[concat_ranges(starts, counts)], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Unknown pairs get -1, which wraps to ``NO_MERGE`` as uint32."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_short_words(
        self, byte_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short words, yielding word indices and a token matrix for each final token count."""
        max_width = sizes[sizes <= SHORT_WORD_BYTES].max(initial=1)
        word_ids = np.empty(0, int)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_word_ids = np.flatnonzero(sizes == width)
            new_tokens = byte_ids[starts[new_word_ids, None] + np.arange(width)]
            word_ids = np.concatenate([word_ids, new_word_ids])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate(
                [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
            )

            boundaries = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(word_ids)), boundaries] != NO_MERGE
            yield word_ids[~can_merge], tokens[~can_merge]
            word_ids = word_ids[can_merge]
            tokens, ranks = self._delete_boundaries(
                tokens[can_merge], ranks[can_merge], boundaries[can_merge]
            )
        yield word_ids, tokens

    def _delete_boundaries(
        self, tokens: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token at each row's given position with the next one, and update the adjacent ranks."""
        (n_words, width), rows = tokens.shape, np.arange(len(tokens))
        tokens[rows, positions + 1] = self._merged[ranks[rows, positions]]
        mask = np.arange(width) != positions[:, None]
        tokens = tokens[mask].reshape(n_words, width - 1)
        ranks = ranks[mask[:, :-1]].reshape(n_words, width - 2)
        for neighbour in (positions - 1, positions):
            in_bounds = (neighbour >= 0) & (neighbour < width - 2)
            row = rows[in_bounds]
            boundary = neighbour[in_bounds]
            ranks[row, boundary] = self._ranks(
                tokens[row, boundary], tokens[row, boundary + 1]
            )
        return tokens, ranks

    def _merge_long_word(
        self, tokens: list[int], pair_ranks: Mapping[int, int]
    ) -> list[int]:
        """Merge one word in O(n log n), in the same order as short words: lowest rank first, leftmost on ties."""
        end, tombstone = len(tokens), -1
        tokens = [*tokens, tombstone]
        prev_pos = [end, *range(end)]
        next_pos = [*range(1, end + 1), 0]

        def get_rank(pos: int) -> int | None:
            return pair_ranks.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), tombstone
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return [token for token in tokens if token != tombstone]
