"""The merge step of byte-pair encoding, vectorized over contiguous rank arrays.

Each short word is a row in a token matrix, with a parallel row holding the merge rank of each adjacent
pair. Each step finds the lowest rank, merges that pair, and recomputes the two neighbouring ranks.
Words with the same token count are processed as a batch, then added to the batch with one token fewer.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from kerbstone.llm.batches import sizes_to_offsets

# Scanning is quadratic in word length, so longer words use an equivalent heap-based algorithm.
SHORT_WORD_PARTS = 128

# Sentinel at both ends of each word. It never merges, and ensures every token pair has two neighbours.
_BOUNDARY_ID = 2**31 - 1


class MergeTable:
    """BPE merge rules (left id, right id, merged id) in priority order. Ties go to the leftmost pair."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._no_merge = len(merges)
        self._pairs = pd.Index(list(self._rank_of), dtype=np.int64)
        self._pair_ranks = np.array([*self._rank_of.values(), self._no_merge], np.int32)
        self._merged = np.array([merged_id for _, _, merged_id in merges], np.int32)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to concatenated words, returning flattened token ids and per-word token counts."""
        offsets = sizes_to_offsets(lengths)
        ids = np.full(len(symbols), -1, np.int32)
        token_counts = np.zeros(len(lengths), np.int64)
        for word_indices, tokens in self._merge_short(symbols, offsets, lengths):
            ids[offsets[word_indices, None] + np.arange(tokens.shape[1])] = tokens
            token_counts[word_indices] = tokens.shape[1]
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_PARTS):
            tokens = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            ids[offsets[word_idx] : offsets[word_idx] + len(tokens)] = tokens
            token_counts[word_idx] = len(tokens)
        return ids[ids >= 0], token_counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.get_indexer(pairs.ravel())].reshape(
            left.shape
        )

    def _merge_short(
        self, symbols: np.ndarray, offsets: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of fully merged words as (word indices, token id matrix)."""
        max_length = lengths[lengths <= SHORT_WORD_PARTS].max(initial=0)
        word_indices = np.empty(0, np.intp)
        tokens = np.empty((0, max_length + 2), np.int32)
        ranks = np.empty((0, max_length + 1), np.int32)
        for n_tokens in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == n_tokens)
            if len(new_indices):
                new_tokens = np.full(
                    (len(new_indices), n_tokens + 2), _BOUNDARY_ID, np.int32
                )
                new_tokens[:, 1:-1] = symbols[
                    offsets[new_indices, None] + np.arange(n_tokens)
                ]
                word_indices = np.concatenate([word_indices, new_indices])
                tokens = np.vstack([tokens, new_tokens])
                ranks = np.vstack(
                    [ranks, self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])]
                )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), pos]
            can_merge = min_ranks < self._no_merge
            yield word_indices[~can_merge], tokens[~can_merge, 1:-1]

            word_indices = word_indices[can_merge]
            pos = pos[can_merge]
            merged_ids = self._merged[min_ranks[can_merge]]
            tokens = _drop_column_per_row(tokens[can_merge], pos + 1)
            ranks = _drop_column_per_row(ranks[can_merge], pos)
            row_idx = np.arange(len(word_indices))
            tokens[row_idx, pos] = merged_ids
            ranks[row_idx, pos - 1] = self._ranks(tokens[row_idx, pos - 1], merged_ids)
            ranks[row_idx, pos] = self._ranks(merged_ids, tokens[row_idx, pos + 1])

    def _merge_long(self, symbols: list[int]) -> list[int]:
        tokens = [_BOUNDARY_ID, *symbols, _BOUNDARY_ID]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(1, len(symbols))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) != rank:
                continue
            tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), _BOUNDARY_ID
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token != _BOUNDARY_ID]


def _drop_column_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return the matrix with element `columns[i]` removed from each row `i`."""
    n_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(n_rows, width - 1)
