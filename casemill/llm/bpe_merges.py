"""Apply byte-pair merges to words, lowest rank first, breaking ties by leftmost position."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from casemill.llm.batches import lengths_to_offsets

# Scanning for the minimum is quadratic in a word's length, so longer words use a heap.
SHORT_WORD_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max
_NO_TOKEN = -1


class MergeTable:
    """Lookup table of BPE merges, built from ``(left id, right id, merged id)`` tuples in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank = {
            (left << 32) + right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._merged = np.array([merged for _, _, merged in merges], np.int32)
        self._pairs = pd.Index(np.fromiter(self._rank, np.int64))
        # get_indexer returns -1 for a missing pair, which selects the trailing _NO_MERGE.
        self._pair_ranks = np.array([*self._rank.values(), _NO_MERGE], np.int32)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to words given as segments of single-byte ids. Return the token ids and per-word offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_short = lengths <= SHORT_WORD_BYTES
        tokens = self._merge_short_words(symbols, starts[is_short], lengths[is_short])
        for start, length in zip(starts[~is_short], lengths[~is_short]):
            merged = self._merge_long_word(symbols[start : start + length].tolist())
            tokens[start : start + length] = merged
        is_token = tokens != _NO_TOKEN
        return tokens[is_token], lengths_to_offsets(is_token)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32) + right
        return self._pair_ranks[self._pairs.get_indexer(keys.ravel())].reshape(
            keys.shape
        )

    def _merge_short_words(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Merge many words at once with the rank-array method, writing each word's tokens from its start offset.

        Each word has one contiguous row of parts, terminated by a sentinel, and one row with the rank of
        each adjacent pair. A step finds the row's minimum rank, merges that pair, and recomputes the two
        neighboring ranks. Rows therefore shrink by one per step, and a word is added to the matrix when
        the width has decreased to its length.
        """
        tokens = np.full(len(symbols), _NO_TOKEN, np.int32)
        max_length = lengths.max(initial=0)
        parts = ranks = np.empty((0, max_length + 1), np.int32)
        active_starts = starts[:0]
        for width in range(max_length, 0, -1):
            columns = np.arange(width + 1)
            new_starts = starts[lengths == width]
            new_parts = np.full((len(new_starts), width + 1), _NO_TOKEN, np.int32)
            new_parts[:, :-1] = symbols[new_starts[:, None] + columns[:-1]]
            new_ranks = np.full_like(new_parts, _NO_MERGE)
            new_ranks[:, :-2] = self._ranks(new_parts[:, :-2], new_parts[:, 1:-1])
            parts = np.vstack([parts, new_parts])
            ranks = np.vstack([ranks, new_ranks])
            active_starts = np.concatenate([active_starts, new_starts])

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != _NO_MERGE
            tokens[active_starts[~can_merge, None] + columns[:-1]] = parts[
                ~can_merge, :-1
            ]

            keep_mask = can_merge[:, None] & (columns != merge_pos[:, None] + 1)
            parts = parts[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            active_starts = active_starts[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(len(parts))
            parts[rows, merge_pos] = self._merged[min_ranks[can_merge]]
            for left in (merge_pos - 1, merge_pos):
                ranks[rows, left] = self._ranks(
                    parts[rows, left], parts[rows, left + 1]
                )
        return tokens

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one word using a min-heap of adjacent pairs. Positions freed by a merge hold ``_NO_TOKEN``."""
        parts = [*symbols, _NO_TOKEN]
        next_pos = list(range(1, len(parts) + 1))
        prev_pos = list(range(-1, len(parts)))

        def rank_at(left: int) -> int:
            if left < 0 or parts[left] == _NO_TOKEN:
                return _NO_MERGE
            return self._rank.get(
                (parts[left] << 32) + parts[next_pos[left]], _NO_MERGE
            )

        heap = sorted(
            (rank, left)
            for left in range(len(symbols))
            if (rank := rank_at(left)) != _NO_MERGE
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != rank_at(left):
                continue
            right = next_pos[left]
            parts[left], parts[right] = int(self._merged[rank]), _NO_TOKEN
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for changed_pos in (prev_pos[left], left):
                if (rank := rank_at(changed_pos)) != _NO_MERGE:
                    heapq.heappush(heap, (rank, changed_pos))
        return parts[:-1]
