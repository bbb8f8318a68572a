"""Align two tokenizations of the same bytes, in windows delimited by shared anchor positions."""

from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.kernels.arrays import run_starts
from trackframe.llm.kernels.offsets import OffsetTable
from trackframe.llm.kernels.texts import (
    blocks,
    split_at_word_boundaries,
    flatten_values,
    concat_binary_groups,
    sizes_to_offsets,
    packed,
)

# The alignment cache is cleared when it exceeds this size; windows are then realigned on demand.
MAX_MEMO_BYTES = 12 * 2**20

# Running two tokenizers plus the alignment needs more working memory per byte than other kernels do.
_PART_BYTES = 2**19

_U32, _U64 = np.dtype("<u4"), np.dtype("<u8")
_ENDS_A, _ENDS_B = 1, 2
_NOTHING, _BETWEEN_SIDES = (
    pa.scalar(content, pa.large_binary()) for content in (b"", b"\xff" * 4)
)


class TokenizerSpec(NamedTuple):
    """A tokenizer's encode function (texts to packed ids) and its id-to-bytes lookup table."""

    encode: Callable[[pa.Array], list[pa.Array]]
    table: OffsetTable


class WindowAligner:
    """Align each text, returning both tokenizers' packed ids, packed group sizes, groups as text, and packed links.

    Raises ValueError if the vocabularies are too large for a pair of token ids to fit in 44 bits.
    """

    def __init__(self, a: TokenizerSpec, b: TokenizerSpec) -> None:
        self._sides, self._memo = (a, b), None
        self._b_bits = len(b.table.sizes).bit_length()
        self._pair_bits = len(a.table.sizes).bit_length() + self._b_bits
        if self._pair_bits > 44:
            raise ValueError("the vocabularies are too large")

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        parts, part_offsets = split_at_word_boundaries(texts, _PART_BYTES)
        part_valid, *columns = map(
            pa.concat_arrays, zip(*map(self._align_parts, blocks(parts, _PART_BYTES)))
        )
        text_valid = pa.array(
            np.diff(
                sizes_to_offsets(~part_valid.to_numpy(zero_copy_only=False))[
                    part_offsets
                ]
            )
            == 0
        )
        ids_a, ids_b, sizes, groups, links = (
            _mask_values(text_valid, concat_binary_groups(column, part_offsets))
            for column in columns
        )
        return [
            ids_a,
            ids_b,
            sizes,
            pc.binary_slice(groups, 0, -1),
            self._tallied(links),
        ]

    def _align_parts(self, parts: pa.Array) -> list[pa.Array]:
        """Return whether each part round-trips through both tokenizers and, if so, its ids and window alignments."""
        encoded = [tokenizer.encode(parts)[0] for tokenizer in self._sides]
        part_valid = pc.and_(
            *(
                pc.equal(tokenizer.table.join(ids), parts)
                for tokenizer, ids in zip(self._sides, encoded)
            )
        )
        encoded = [_mask_values(part_valid, ids) for ids in encoded]
        (ids_a, offsets_a), (ids_b, _) = (flatten_values(ids, _U32) for ids in encoded)
        anchors_a, anchors_b = self._anchors(ids_a, ids_b, offsets_a)
        aligned = self._recall(packed(ids_a, anchors_a), packed(ids_b, anchors_b))
        return [
            part_valid,
            *encoded,
            *(
                concat_binary_groups(column, np.searchsorted(anchors_a, offsets_a))
                for column in aligned
            ),
        ]

    def _anchors(
        self, ids_a: np.ndarray, ids_b: np.ndarray, offsets_a: np.ndarray
    ) -> list[np.ndarray]:
        """Return each tokenizer's window offsets: where a text starts, or where both start a space-prefixed token."""
        tables = [tokenizer.table for tokenizer in self._sides]
        starts = [
            sizes_to_offsets(table.sizes[ids])
            for table, ids in zip(tables, (ids_a, ids_b))
        ]
        boundary_counts = np.zeros(starts[0][-1] + 1, np.uint8)
        for table, ids, byte_offsets in zip(tables, (ids_a, ids_b), starts):
            boundary_counts[byte_offsets[:-1][table.spaced[ids]]] += 1
        boundary_counts[starts[0][offsets_a]] = 2
        return [
            np.flatnonzero(boundary_counts[byte_offsets] == 2)
            for byte_offsets in starts
        ]

    def _recall(self, windows_a: pa.Array, windows_b: pa.Array) -> list[pa.Array]:
        """Return each window's alignment, computing only cache misses. The cache key is the pair of id sequences."""
        keys = pc.binary_join_element_wise(windows_a, windows_b, _BETWEEN_SIDES)
        if (
            self._memo is None
            or sum(column.nbytes for column in self._memo) > MAX_MEMO_BYTES
        ):
            self._memo = [keys[:0]] * 4
        n_cached = len(self._memo[0])
        cache_indices = (
            pa.concat_arrays([self._memo[0], keys])
            .dictionary_encode()
            .indices.to_numpy()[n_cached:]
        )
        # Dictionary indices are assigned in order of first appearance.
        cache_misses = np.flatnonzero(
            np.diff(np.maximum.accumulate(np.append(n_cached - 1, cache_indices)))
        )
        new_entries = [
            keys.take(cache_misses),
            *self._align(windows_a.take(cache_misses), windows_b.take(cache_misses)),
        ]
        self._memo = [
            pa.concat_arrays(columns) for columns in zip(self._memo, new_entries)
        ]
        return [column.take(cache_indices) for column in self._memo[1:]]

    def _align(self, windows_a: pa.Array, windows_b: pa.Array) -> list[pa.Array]:
        """Compute each window's group sizes, groups and linked id pairs, one link per span between token boundaries."""
        (ids_a, offsets_a), (ids_b, offsets_b) = flatten_values(
            windows_a, _U32
        ), flatten_values(windows_b, _U32)
        starts_a, starts_b = (
            sizes_to_offsets(tokenizer.table.sizes[ids])
            for tokenizer, ids in zip(self._sides, (ids_a, ids_b))
        )
        end_flags = np.zeros(starts_a[-1] + 1, np.uint8)
        end_flags[starts_a[1:]] |= _ENDS_A
        end_flags[starts_b[1:]] |= _ENDS_B
        end_flags = end_flags[end_flags != 0]
        indices_a = sizes_to_offsets(end_flags & _ENDS_A != 0)
        indices_b = sizes_to_offsets(end_flags & _ENDS_B != 0)
        pairs = (
            ids_a[indices_a[:-1]].astype(_U64) << self._b_bits | ids_b[indices_b[:-1]]
        )

        group_bounds = np.append(0, np.flatnonzero(end_flags == _ENDS_A | _ENDS_B) + 1)
        bounds_a = indices_a[group_bounds]
        bounds_b = indices_b[group_bounds]
        sizes = np.column_stack([np.diff(bounds_a), np.diff(bounds_b)]).ravel()
        is_a = np.repeat(np.tile([True, False], len(sizes) // 2), sizes)
        string_indices = np.empty(len(is_a), np.int64)
        string_indices[is_a], string_indices[~is_a] = 3 * ids_a, 3 * ids_b
        string_indices[np.cumsum(sizes) - 1] += np.tile([1, 2], len(sizes) // 2)

        group_offsets = np.searchsorted(bounds_a, offsets_a)
        groups = concat_binary_groups(
            self._numerals.take(string_indices), offsets_a + offsets_b
        )
        return [
            packed(sizes.astype(_U32), 2 * group_offsets),
            groups,
            packed(pairs, group_bounds[group_offsets]),
        ]

    @cached_property
    def _numerals(self) -> pa.Array:
        """Lookup table of every id as a decimal string, once with each of the three trailing delimiters."""
        ids = range(max(len(tokenizer.table.sizes) for tokenizer in self._sides))
        return pa.array(
            [f"{token_id}{delimiter}" for token_id in ids for delimiter in ",|;"]
        ).cast(pa.large_binary())

    def _tallied(self, links: pa.Array) -> pa.Array:
        """Aggregate each text's links into sorted (id_a, id_b, count) triples."""
        pairs, offsets = flatten_values(links, _U64)
        row_prefixes = np.arange(len(offsets), dtype=_U64) << self._pair_bits
        keys = np.sort(np.repeat(row_prefixes[:-1], np.diff(offsets)) | pairs)
        run_offsets = np.flatnonzero(run_starts(keys))
        triples = np.empty((len(run_offsets), 3), _U32)
        distinct = keys[run_offsets] & (1 << self._pair_bits) - 1
        triples[:, 0], triples[:, 1] = (
            distinct >> self._b_bits,
            distinct & (1 << self._b_bits) - 1,
        )
        triples[:, 2] = np.diff(run_offsets, append=len(keys))
        return packed(triples.ravel(), 3 * np.searchsorted(run_offsets, offsets))


def _mask_values(wanted: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(wanted, values, _NOTHING) if wanted.false_count else values
