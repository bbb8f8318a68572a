"""MinHash sketches of word shingle sets, and exact Jaccard comparisons within a tile of documents.

A shingle is represented by a 64-bit hash of its words.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trackframe.kernels.arrays import expand_ranges, pack_lists, run_starts
from trackframe.kernels.graphs import component_roots
from trackframe.llm.kernels.texts import sizes_to_offsets, packed

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum number of cells in each chunk of the document-by-shingle matrix during multiplication.
_MATRIX_CELLS = 2**22


class Shingler:
    """Sketches and compares sets of ``ngram_size``-word shingles. Shorter texts have one shingle, empty texts none."""

    def __init__(
        self, ngram_size: int, threshold: Fraction, n_hashes: int, seed: int
    ) -> None:
        self._width = ngram_size
        self._threshold = threshold
        self._permutations = (
            np.random.default_rng(seed).integers(2**32, size=n_hashes, dtype=np.uint32)
            | 1
        )

    def sketch(self, texts: pa.Array) -> list[pa.Array]:
        """Return each shingle set's size, digest, 16-bit MinHash signature and 1-bit MinHash signature."""
        hashes, offsets = self._sets(texts)
        sizes = np.diff(offsets)
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        non_empty = np.flatnonzero(sizes)
        signatures = np.zeros((len(sizes), len(self._permutations)), np.uint16)
        for hash_idx, multiplier in enumerate(self._permutations):
            signatures[non_empty, hash_idx] = np.minimum.reduceat(
                hashes32 * multiplier, offsets[non_empty]
            )
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        bits = np.packbits(signatures & 0x80 != 0, axis=1)
        return [
            pa.array(sizes),
            pa.array(digests),
            _pack_rows(signatures),
            _pack_rows(bits),
        ]

    def link(self, tile: pa.Table) -> pa.Table:
        """Match a tile's texts by exact Jaccard similarity and return a spanning forest over the matched components."""
        hashes, offsets = self._sets(tile["text"].combine_chunks())
        sizes = np.diff(offsets)
        intersection = _count_intersections(hashes, sizes)
        union = sizes[:, None] + sizes - intersection
        left, right = np.nonzero(
            intersection * self._threshold.denominator
            >= union * self._threshold.numerator
        )
        components = tile["component"].combine_chunks().dictionary_encode()
        component_ids = components.dictionary
        codes = components.indices.to_numpy()
        roots = component_roots(len(component_ids), codes[left], codes[right])
        non_roots = np.flatnonzero(roots != np.arange(len(component_ids)))
        return pa.table(
            {
                "src": component_ids.take(non_roots),
                "dst": component_ids.take(roots[non_roots]),
            }
        )

    def deal(self, block: pa.Table) -> pa.Table:
        """Hash-partition a block's distinct ``shingles`` and their document ``counts`` into ``n_blocks`` shards."""
        shingles, counts = np.unique(
            self._sets(block["text"].combine_chunks())[0].view(np.int64),
            return_counts=True,
        )
        shard_ids = shingles % block["n_blocks"][0].as_py()
        order, (shards, sizes) = np.argsort(shard_ids), np.unique(
            shard_ids, return_counts=True
        )
        keys = (
            block.select(["family", "block"])
            .take(np.zeros_like(shards))
            .append_column("share", pa.array(shards))
        )
        return _with_counts(keys, sizes, shingles[order], counts[order])

    def prefixes(self, block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        """Build a block's prefix-filter index: one row per ``shingle`` that could be the rarest a matching pair shares.

        At threshold ``t``, a match needs an overlap of ``t / (1 + t)`` times the sum of both set sizes. With a text's
        shingles sorted rarest first, the number remaining from this one on determines its ``reach``: the maximum size
        of such a match. ``holders`` is the posting list of texts whose reach is at least ``t`` times their own size.
        """
        hashes, offsets = self._sets(block["text"].combine_chunks())
        hashes = hashes.view(np.int64)
        sizes = np.diff(offsets)
        shingles, counts = (
            shared_counts[name].combine_chunks().flatten()
            for name in ("shingles", "counts")
        )
        counts = counts.take(pc.index_in(hashes, shingles)).fill_null(1).to_numpy()
        doc_idx, rank = expand_ranges(np.zeros_like(sizes), sizes)
        order, size, (numer, denom) = (
            np.lexsort((counts, doc_idx)),
            sizes[doc_idx],
            self._threshold.as_integer_ratio(),
        )
        max_match_size = (size - rank) * (numer + denom) // numer - size
        prefix_idx = np.flatnonzero(
            (counts[order] > 1) & (max_match_size * denom >= size * numer)
        )
        prefix_idx = prefix_idx[np.argsort(hashes[order[prefix_idx]])]
        shingles, n_postings = np.unique(hashes[order[prefix_idx]], return_counts=True)
        fields = [
            block[name].take(doc_idx[prefix_idx]).combine_chunks()
            for name in ("id", "load")
        ]
        fields += [size[prefix_idx], max_match_size[prefix_idx]]
        postings = pack_lists(
            n_postings,
            pa.StructArray.from_arrays(fields, ["id", "load", "size", "reach"]),
        )
        keys = block.select(["family", "block"]).take(np.zeros_like(shingles))
        return keys.append_column("shingle", pa.array(shingles)).append_column(
            "holders", postings
        )

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, deduplicated shingles of each text as a flat array with offsets."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = word_lists.flatten().dictionary_encode()
        vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        codes = words.indices.to_numpy()
        non_empty = (vocabulary != b"")[codes]
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            codes[non_empty]
        ]
        doc_offsets = sizes_to_offsets(non_empty)[word_lists.offsets.to_numpy()]

        n_words = np.diff(doc_offsets)
        padded_lengths = np.where(n_words, np.maximum(n_words, self._width), 0)
        word_hashes = np.insert(
            word_hashes, np.repeat(doc_offsets[1:], padded_lengths - n_words), 1
        )
        sizes = np.maximum(padded_lengths - self._width + 1, 0)
        doc_idx, starts = expand_ranges(sizes_to_offsets(padded_lengths)[:-1], sizes)
        shingles = np.zeros(len(starts), np.uint64)
        for word_idx in range(self._width):
            shingles = shingles * _WORD_MULTIPLIER + word_hashes[starts + word_idx]
        for start, end in pairwise(sizes_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        distinct = run_starts(doc_idx, shingles)
        return shingles[distinct], sizes_to_offsets(distinct)[sizes_to_offsets(sizes)]


def count_shared(share: pa.Table) -> pa.Table:
    """Sum ``counts`` across a shard and return each block's ``shingles`` found in multiple texts, with their totals."""
    shingles, counts = (share[name].combine_chunks() for name in ("shingles", "counts"))
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, counts.flatten().to_numpy()).astype(np.int64)[codes]
    sizes = np.diff(
        sizes_to_offsets(totals > 1)[
            sizes_to_offsets(shingles.value_lengths().to_numpy())
        ]
    )
    shared_shingles = shingles.flatten().to_numpy()[totals > 1]
    return _with_counts(
        share.select(["family", "block"]), sizes, shared_shingles, totals[totals > 1]
    )


def _with_counts(
    table: pa.Table, sizes: np.ndarray, shingles: np.ndarray, counts: np.ndarray
) -> pa.Table:
    for name, values in (("shingles", shingles), ("counts", counts)):
        table = table.append_column(name, pack_lists(sizes, pa.array(values)))
    return table


def _count_intersections(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are exact."""
    order = np.argsort(hashes)
    is_start = run_starts(hashes[order])
    is_shared = ~(is_start & np.append(is_start[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_start[is_shared]) - 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_width = _MATRIX_CELLS // len(sizes)
    for start, end in pairwise(
        [*np.flatnonzero(run_starts(columns // chunk_width)), len(columns)]
    ):
        matrix = np.zeros((len(sizes), columns[end - 1] % chunk_width + 1), np.float32)
        matrix[rows[start:end], columns[start:end] % chunk_width] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return packed(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
