"""Vectorised byte-pair encoding (BPE) merges over batches of words."""

import heapq
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from trackframe.llm.kernels.tables import MISSING, IntTable
from trackframe.llm.kernels.texts import sizes_to_offsets

# Vectorised merging takes one round per merge, so its cost is quadratic in word length. Longer words use a heap.
MAX_WORD_LENGTH = 512

_NO_RANK = 2**30
_POSITION_MASK = 2**32 - 1
_DELETED = -1


class MergeRules:
    """BPE merge rules ``(left_id, right_id, rank, merged_id)``, applied lowest rank first and leftmost on ties.

    ``adjacent_pairs`` lists the pairs of unmerged symbols that are adjacent within at least one token.
    """

    def __init__(
        self,
        rules: Iterable[tuple[int, int, int, int]],
        adjacent_pairs: Iterable[tuple[int, int]],
    ) -> None:
        self._rules = np.array(list(rules), np.int64).reshape(-1, 4)
        left, right, ranks, merged_ids = self._rules.T
        self._rule_of = IntTable().add(left << 32 | right, np.arange(len(left)))
        self._rank = np.append(ranks, _NO_RANK)
        self._product = np.append(merged_ids, _DELETED)
        pair_keys = np.array(
            [first << 32 | second for first, second in set(adjacent_pairs)], np.int64
        )
        self._adjacent = IntTable().add(pair_keys, pair_keys)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply the merges to each word delimited by ``offsets``, returning flat token ids and their offsets."""
        symbols = symbols.astype(np.int64)
        # Also split words at positions that no token can span, which breaks up scripts written without spaces.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = (
            self._adjacent.get(symbols[:-1] << 32 | symbols[1:]) == MISSING
        )
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        sizes = np.diff(starts)
        is_short = sizes <= MAX_WORD_LENGTH
        self._merge_in_rounds(
            symbols, np.flatnonzero(np.repeat(is_short, sizes)), sizes[is_short]
        )
        for start, end in zip(starts[:-1][~is_short], starts[1:][~is_short]):
            symbols[start:end] = self._merge_from_heap(symbols[start:end].tolist())
        keep_mask = symbols != _DELETED
        return symbols[keep_mask].astype("<u4"), sizes_to_offsets(keep_mask)[offsets]

    def _merge_in_rounds(
        self, symbols: np.ndarray, positions: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in place. ``keys`` packs each active symbol's position with the rank of the pair it starts."""
        merged_ids = np.empty_like(symbols)

        def rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            rule_idx = self._rule_of.get(symbols[left] << 32 | symbols[right])
            merged_ids[left] = self._product[rule_idx]
            return self._rank[rule_idx] << 32 | left

        keys = rank_pairs(positions, np.roll(positions, -1))
        ends = np.cumsum(sizes)
        keys[ends - 1] |= _NO_RANK << 32
        while len(keys):
            starts = ends - sizes
            min_keys = np.minimum.reduceat(keys, starts)
            can_merge = min_keys < _NO_RANK << 32
            selected_keys = np.repeat(np.where(can_merge, min_keys, _DELETED), sizes)
            idx = np.flatnonzero(keys == selected_keys)
            left = keys[idx] & _POSITION_MASK
            symbols[left], symbols[keys[idx + 1] & _POSITION_MASK] = (
                merged_ids[left],
                _DELETED,
            )

            keys[idx] = _NO_RANK << 32 | left
            with_next = idx[idx + 2 < ends[can_merge]]
            with_prev = idx[idx > starts[can_merge]]
            keys[with_next] = rank_pairs(
                keys[with_next] & _POSITION_MASK, keys[with_next + 2] & _POSITION_MASK
            )
            keys[with_prev - 1] = rank_pairs(
                keys[with_prev - 1] & _POSITION_MASK, keys[with_prev] & _POSITION_MASK
            )

            is_active = selected_keys != _DELETED
            is_active[idx + 1] = False
            keys = keys[is_active]
            sizes = sizes[can_merge] - 1
            ends = np.cumsum(sizes)

    @cached_property
    def _by_pair(self) -> dict[tuple[int, int], tuple[int, int]]:
        return {
            (left, right): (rank, merged_id)
            for left, right, rank, merged_id in self._rules.tolist()
        }

    def _merge_from_heap(self, word: list[int]) -> list[int]:
        """Merge one very long word, such as a run of a million spaces, using a heap. The merge order is the same."""
        word.append(_DELETED)
        prev_pos = list(range(-1, len(word) - 1))
        next_pos = list(range(1, len(word) + 1))
        heap = []

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (
                rule := self._by_pair.get(pair := (word[pos], word[next_pos[pos]]))
            ):
                heapq.heappush(heap, (rule[0], pos, rule[1], *pair))

        for pos in range(len(word) - 1):
            push_candidate(pos)
        while heap:
            _, pos, merged_id, left, right = heapq.heappop(heap)
            if word[pos] == left and word[next_pos[pos]] == right:
                word[pos], word[next_pos[pos]] = merged_id, _DELETED
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return word[:-1]
