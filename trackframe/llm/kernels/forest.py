"""Longest-common-prefix neighbour search over the sorted leaves of an LSH forest."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trackframe.llm.kernels.texts import flatten_values


@dataclass(frozen=True)
class NeighbourFinder:
    """Finds candidate pairs among leaves with a ``tree``, MinHash ``label``, ``id`` and one-bit signature ``bits``.

    A leaf's region is its largest enclosing subtree with at most ``region_size`` leaves, so regions are deeper where
    the tree is denser. Its neighbours are the leaves in its region and the two adjacent leaves in sort order, one of
    which has the longest common prefix with it. Neighbours must share a prefix of ``min_depth`` hashes, and are
    filtered out if the Hamming distance between their signatures exceeds ``max_differing_bits``.

    Leaves that share ``min_depth`` hashes form a bucket. In an oversized bucket (one larger than a region), any
    number of dissimilar leaves can sort between two similar ones. Each leaf is therefore paired with the next
    regardless of Hamming distance, which connects the whole bucket with one pair per leaf.
    """

    min_depth: int
    region_size: int
    max_differing_bits: int

    def scan(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield ``src``, ``dst`` pairs from a sorted partition whose id is in the ``part`` column.

        Also emit the partition's first and last leaves as ``leaf``, with the id of their partition boundary as ``seam``.
        """
        tail = None
        for batch in batches:
            leaves = batch["leaf"]
            partition_id = batch["part"][0].as_py()
            if tail is None:
                tail = leaves[:0]
            if len(tail) < self.region_size:
                yield _boundary_rows(
                    leaves[: self.region_size - len(tail)], partition_id
                )
            leaves = pa.concat_arrays([tail, leaves])
            src, dst = self._pairs(leaves)
            yield _rows(
                src,
                dst,
                pa.nulls(len(src), pa.int32()),
                pa.nulls(len(src), leaves.type),
            )
            tail = leaves[-self.region_size :]
        if tail is not None:
            yield _boundary_rows(tail, partition_id + 1)

    def close_seam(self, boundary: pa.Table) -> pa.Table:
        """Return the candidate pairs among the leaves on both sides of a partition boundary.

        If either side has fewer leaves than a region, bucket sizes may be undercounted, so treat all as oversized.
        """
        leaves = boundary["leaf"].combine_chunks()
        return pa.table(
            self._pairs(leaves.sort(), all_crowded=len(leaves) < 2 * self.region_size),
            ["src", "dst"],
        )

    def _pairs(
        self, leaves: pa.StructArray, all_crowded: bool = False
    ) -> list[pa.Array]:
        n_leaves = len(leaves)
        trees = leaves.field("tree").to_numpy()
        labels = flatten_values(leaves.field("label"), np.uint16)[0].reshape(
            n_leaves, -1
        )
        lcp = np.logical_and.accumulate(labels[1:] == labels[:-1], axis=1).sum(
            axis=1
        ) * (trees[1:] == trees[:-1])
        # lcp_by_distance[d - 1][i] is the length of the longest common prefix (LCP) of leaves i and i + d.
        lcp_by_distance = [lcp]
        for distance in range(1, self.region_size):
            lcp_by_distance.append(np.minimum(lcp_by_distance[-1][:-1], lcp[distance:]))
        oversized_lcp = lcp_by_distance.pop()
        oversized_depth = np.zeros(n_leaves + self.region_size, np.int64)
        for shift in range(self.region_size + 1):
            window = oversized_depth[shift : shift + len(oversized_lcp)]
            np.maximum(window, oversized_lcp, out=window)

        src_by_distance = [
            np.flatnonzero(
                (depth >= self.min_depth)
                & ((distance == 1) | (depth > oversized_depth[: len(depth)]))
            )
            for distance, depth in enumerate(lcp_by_distance, start=1)
        ]
        src_idx = np.concatenate(src_by_distance)
        dst_idx = np.concatenate(
            [
                indices + distance
                for distance, indices in enumerate(src_by_distance, start=1)
            ]
        )
        bits = flatten_values(leaves.field("bits"))[0].reshape(n_leaves, -1)
        is_similar = (
            np.bitwise_count(bits[src_idx] ^ bits[dst_idx]).sum(axis=1)
            <= self.max_differing_bits
        )
        is_chained = (dst_idx == src_idx + 1) & (
            all_crowded | (oversized_depth[src_idx] >= self.min_depth)
        )
        return [
            leaves.field("id").take(indices[is_similar | is_chained])
            for indices in (src_idx, dst_idx)
        ]


def _boundary_rows(leaves: pa.StructArray, boundary_id: int) -> pa.RecordBatch:
    null_ids = pa.nulls(len(leaves), leaves.field("id").type)
    return _rows(
        null_ids,
        null_ids,
        pa.repeat(pa.scalar(boundary_id, pa.int32()), len(leaves)),
        leaves,
    )


def _rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["src", "dst", "seam", "leaf"])
