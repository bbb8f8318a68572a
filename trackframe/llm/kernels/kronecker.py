"""Exact integer inner products by Kronecker substitution, and per-tile mining of positives and negatives."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from trackframe.kernels.arrays import buffer_batches, group_codes, run_starts

WORD_BITS = 64
MAX_SCORE = 2**62

_SCORES_PER_BATCH = 2**19
_NO_SCORE = np.iinfo(np.int64).min

HitSelector = Callable[[pa.Table, int], pa.Table]


class PackedVectors:
    """Bit-packed integer vectors: each word holds the same component of several vectors, one per bit field.

    No inner product may exceed ``bound`` in magnitude, which determines the field width. Components are biased to be
    non-negative. While products are summed, fields may overflow into each other or out of the word. The arithmetic
    is exact modulo 2**64, so every field holds the correct score once the bias is removed.
    """

    def __init__(self, vectors: np.ndarray, bound: int) -> None:
        self.n_fields = WORD_BITS // (2 * bound + 1).bit_length()
        width = WORD_BITS // self.n_fields
        self._size = len(vectors)
        self._bound = np.uint64(bound)
        self._bias = np.uint64(-int(vectors.min(initial=0)))
        self._shifts = np.arange(self.n_fields, dtype=np.uint64) * width
        self._mask = np.uint64(2**width - 1)
        padded = (
            np.pad(vectors, [(0, -len(vectors) % self.n_fields), (0, 0)]).astype(
                np.uint64
            )
            + self._bias
        )
        fields = padded.reshape(
            len(padded) // self.n_fields, self.n_fields, vectors.shape[1]
        )
        self._words = (fields << self._shifts[:, None]).sum(axis=1)

    def scores(
        self, anchors: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Compute each anchor's inner products with vectors ``start:end``, with one multiply per component and word."""
        end = self._size if end is None else end
        factors = anchors.astype(np.uint64)
        first_word, field_offset = divmod(start, self.n_fields)
        sums = np.einsum(
            "ad,wd->aw", factors, self._words[first_word : -(-end // self.n_fields)]
        )
        sums += (
            (self._bound - self._bias * factors.sum(axis=1))[:, None] << self._shifts
        ).sum(axis=1, keepdims=True)
        fields = np.empty((*sums.shape, self.n_fields), np.uint64)
        for field, shift in enumerate(self._shifts):
            np.subtract(
                sums >> shift & self._mask, self._bound, out=fields[:, :, field]
            )
        return fields.view(np.int64).reshape(len(anchors), -1)[
            :, field_offset : field_offset + end - start
        ]


def in_tiles(
    candidates: Iterable[pa.RecordBatch],
    anchors: Broadcast,
    choose: HitSelector,
    k: int,
    side_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Tile the broadcast anchors with each chunk of a partition's candidates, and yield the merged top ``k`` hits."""
    top_hits = None
    for chunk in buffer_batches(candidates, side_rows):
        hits = choose(
            pa.concat_tables([anchors.value, chunk], promote_options="permissive"), k
        )
        top_hits = (
            hits
            if top_hits is None
            else _top_k_hits(pa.concat_tables([top_hits, hits]), k)
        )
    if top_hits is not None:
        yield from top_hits.to_batches()


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` hits per anchor and band."""
    keys = ["anchor_id", "band"]
    hits = hits.sort_by(
        [
            *((name, "ascending") for name in keys),
            ("score", "descending"),
            ("id", "ascending"),
        ]
    )
    row_idx = np.arange(len(hits))
    return hits.filter(
        row_idx - np.maximum.accumulate(row_idx * run_starts(group_codes(hits, keys)))
        < k
    )


def first_positives(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates with the same label for each anchor in a tile, excluding self-matches."""
    state = _TileState(tile, ["label", "id"])
    (anchor_ids, ids), (anchor_labels, labels) = state.ranks("id"), state.ranks("label")
    for batch in state.portions():
        start, end = np.searchsorted(labels, anchor_labels[batch[[0, -1]]] + [0, 1])
        scores = state.packed.scores(state.vectors[batch], start, end)
        mask = (labels[start:end] == anchor_labels[batch, None]) & (
            ids[start:end] != anchor_ids[batch, None]
        )
        for anchor_idx, candidate_idx in _iter_top_k(scores, mask, k):
            state.keep(
                batch[anchor_idx],
                0,
                start + candidate_idx,
                scores[anchor_idx, candidate_idx],
            )
    return state.kept()


def first_negatives(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates with a different label for each anchor and each of its score ``bands``."""
    state = _TileState(tile, ["id"])
    (anchor_ids, ids), (anchor_labels, labels) = state.ranks("id"), state.ranks("label")
    bands = state.anchors["bands"].combine_chunks()
    lows, highs = (
        _to_padded_matrix(bands, bands.flatten().field(name), fill)
        for name, fill in (("low", 1), ("high", 0))
    )
    for batch in state.portions():
        scores = state.packed.scores(state.vectors[batch])
        mask = (labels != anchor_labels[batch, None]) & (ids != anchor_ids[batch, None])
        columns = _top_k_candidate_columns(scores, mask, lows[batch], highs[batch], k)
        scores = scores[:, columns]
        mask = mask[:, columns]
        for band, (low, high) in enumerate(zip(lows[batch].T, highs[batch].T)):
            for anchor_idx, candidate_idx in _iter_top_k(
                scores, mask & (scores >= low[:, None]) & (scores <= high[:, None]), k
            ):
                state.keep(
                    batch[anchor_idx],
                    band,
                    columns[candidate_idx],
                    scores[anchor_idx, candidate_idx],
                )
    return state.kept()


def _top_k_candidate_columns(
    scores: np.ndarray, mask: np.ndarray, lows: np.ndarray, highs: np.ndarray, k: int
) -> np.ndarray:
    """Return the columns that could be in the top ``k`` of any band of any row, pruning for all bands at once.

    Each row's cutoff is its k-th best score at or below its smallest band upper bound. A band that extends below the
    cutoff already contains those ``k`` scores, so lower ones can be dropped.
    """
    is_nonempty = lows <= highs
    min_high = highs.min(
        axis=1, where=is_nonempty, initial=np.iinfo(np.int64).max, keepdims=True
    )
    max_high = highs.max(axis=1, where=is_nonempty, initial=_NO_SCORE, keepdims=True)
    remaining = np.where(mask & (scores <= min_high), scores, _NO_SCORE)
    for _ in range(min(k - 1, remaining.shape[1])):
        remaining[np.arange(len(remaining)), remaining.argmax(axis=1)] = _NO_SCORE
    return np.flatnonzero(
        (
            mask
            & (scores >= remaining.max(axis=1, keepdims=True))
            & (scores <= max_high)
        ).any(axis=0)
    )


class _TileState:
    """Holds a tile's sorted anchors and candidates, and accumulates the selected hits."""

    def __init__(self, tile: pa.Table, order: list[str]) -> None:
        self._rows = tile.sort_by(
            [("is_anchor", "descending"), *((name, "ascending") for name in order)]
        )
        self.anchors = self._rows.slice(0, pc.sum(tile["is_anchor"]).as_py())
        lists = self._rows["vector"].combine_chunks()
        self.vectors, self._candidates = np.split(
            _to_padded_matrix(lists, lists.flatten(), 0), [len(self.anchors)]
        )
        # Cauchy-Schwarz bound, with a margin for rounding. Only a row's unused self-score can exceed MAX_SCORE.
        norms = [
            np.linalg.norm(matrix, axis=1).max(initial=0)
            for matrix in (self.vectors, self._candidates)
        ]
        self.packed = PackedVectors(
            self._candidates, math.ceil(min(math.prod(norms), MAX_SCORE) * (1 + 1e-9))
        )
        self._hits = [np.zeros((4, 0), np.int64)]

    def ranks(self, name: str) -> list[np.ndarray]:
        """Return the dense ranks of a column of any type, split into anchor and candidate arrays."""
        return np.split(
            pc.rank(self._rows[name], tiebreaker="dense").to_numpy().astype(np.int64),
            [len(self.anchors)],
        )

    def portions(self) -> Iterator[np.ndarray]:
        step = _SCORES_PER_BATCH // (len(self._candidates) + 1) + 1
        return (
            np.arange(start, min(start + step, len(self.anchors)))
            for start in range(0, len(self.anchors), step)
        )

    def keep(
        self, anchors: np.ndarray, band: int, candidates: np.ndarray, scores: np.ndarray
    ) -> None:
        self._hits.append(
            np.stack(
                [
                    anchors,
                    np.full(len(anchors), band),
                    candidates + len(self.anchors),
                    scores,
                ]
            )
        )

    def kept(self) -> pa.Table:
        (anchors, bands, candidates, scores), ids = (
            np.hstack(self._hits),
            self._rows["id"],
        )
        return pa.table(
            {
                "anchor_id": ids.take(anchors),
                "band": bands,
                "id": ids.take(candidates),
                "score": scores,
            }
        )


def _iter_top_k(
    scores: np.ndarray, mask: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (rows, columns) of each row's next-best score in ``mask``, up to ``k`` times. Ties go to the first column."""
    remaining = np.where(mask, scores, _NO_SCORE)
    n_eligible = np.count_nonzero(mask, axis=1)
    for rank in range(min(k, n_eligible.max())):
        rows = np.flatnonzero(n_eligible > rank)
        columns = remaining.argmax(axis=1)[rows]
        remaining[rows, columns] = _NO_SCORE
        yield rows, columns


def _to_padded_matrix(lists: pa.Array, values: pa.Array, fill_value: int) -> np.ndarray:
    """Arrange the flattened ``values`` into one row per list, right-padded with ``fill_value``."""
    sizes = lists.value_lengths().to_numpy()
    matrix = np.full((len(sizes), sizes.max(initial=0)), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.to_numpy()
    return matrix
