"""Kernels for the cells of a hash index: build the bucket directory, route probes, and score candidates.

Within a cell, a bucket's number is its index in the cell's sorted keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.kernels.arrays import expand_ranges, pack_lists, portions, run_starts
from trackframe.llm.kernels.probes import FULL_SCAN_KEY, HashTables

# Each query in a batch uses one bit of a 64-bit mask while candidates are merged.
_QUERIES_PER_BATCH = 64

_PROBES_PER_BATCH = 2**16
_ROUNDING_TOLERANCE = 1e-12


def build_directory_pages(members: pa.Table, n_pages: int) -> pa.Table:
    """Return the ``keys`` and ``numbers`` of a cell's buckets, grouped by directory ``page``."""
    keys = np.unique(_bucket_matrix(members))
    order, (pages, sizes) = np.argsort(keys % n_pages), np.unique(
        keys % n_pages, return_counts=True
    )
    keys, bucket_numbers = (
        pack_lists(sizes, pa.array(values))
        for values in (keys[order], order.astype(np.int32))
    )
    cell = pa.repeat(members["cell"][0], len(pages))
    return pa.table(
        {"page": pages, "cell": cell, "keys": keys, "numbers": bucket_numbers}
    )


def route_lookups(page: pa.Table, lookups: pa.Table, max_buckets: int) -> pa.Table:
    """Emit one row per lookup and ``cell`` containing any of its ``keys``, with the matching bucket ``numbers``.

    If more than ``max_buckets`` buckets match, use the cell's full-scan bucket (always number 0) instead.
    """
    (entry_idx, keys), (_, bucket_numbers) = _explode_lists(
        page["keys"]
    ), _explode_lists(page["numbers"])
    order, routed = np.argsort(keys), []
    entry_idx = entry_idx[order]
    keys = keys[order]
    bucket_numbers = bucket_numbers[order]
    for batch in [
        slice(0),
        *portions(pc.list_value_length(lookups["keys"]).to_numpy(), _PROBES_PER_BATCH),
    ]:
        lookup_idx, probe_keys = _explode_lists(lookups["keys"][batch])
        starts = np.searchsorted(keys, probe_keys)
        probe_idx, key_idx = expand_ranges(
            starts, np.searchsorted(keys, probe_keys, side="right") - starts
        )
        order = np.argsort(
            group_keys := lookup_idx[probe_idx] << 32 | entry_idx[key_idx],
            kind="stable",
        )
        is_group_start = run_starts(group_keys[order])
        sizes = np.diff(np.flatnonzero(is_group_start), append=len(order))
        is_full_scan = np.repeat(sizes > max_buckets, sizes)
        buckets = pa.array(
            np.where(is_full_scan, 0, bucket_numbers[key_idx[order]])[
                is_group_start | ~is_full_scan
            ]
        )
        lookup_rows, page_rows = np.divmod(group_keys[order[is_group_start]], 2**32)
        rows = (
            lookups.drop_columns("keys")[batch]
            .take(lookup_rows)
            .append_column("cell", page["cell"].take(page_rows))
        )
        routed.append(
            rows.append_column(
                "numbers", pack_lists(np.where(sizes > max_buckets, 1, sizes), buckets)
            )
        )
    return pa.concat_tables(routed)


def top_k_in_cell(
    members: pa.Table, lookups: pa.Table, hash_tables: HashTables, k: int
) -> pa.Table:
    """Return as ``hits`` each lookup's top ``k`` candidates by exact score, among those that reach its ``floor``."""
    vectors, queries = (
        hash_tables.matrix(table["vector"].combine_chunks())
        for table in (members, lookups)
    )
    tolerances = (
        _ROUNDING_TOLERANCE
        * hash_tables.max_norm
        * np.linalg.norm(queries, axis=1, keepdims=True)
    )
    min_scores = lookups["floor"].fill_null(-np.inf).to_numpy()[:, None] - tolerances
    # Over-fetch so that self-matches and duplicate rows cannot displace a top-k result.
    limit = (k + 1) * members["id"].value_counts().field("counts").to_numpy().max(
        initial=1
    )
    pairs = [np.zeros((2, 0), np.int64)]
    for batch, rows, is_candidate in iter_candidate_batches(members, lookups):
        scores = (
            queries[batch] @ (vectors if len(rows) == len(vectors) else vectors[rows]).T
        )
        is_candidate &= scores >= min_scores[batch]
        for query_idx in np.flatnonzero(np.count_nonzero(is_candidate, axis=1) > limit):
            cutoff = np.partition(scores[query_idx, is_candidate[query_idx]], -limit)[
                -limit
            ]
            is_candidate[query_idx] &= (
                scores[query_idx] >= cutoff - tolerances[batch[query_idx]]
            )
        query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), max(len(rows), 1))
        pairs.append(np.stack([batch[query_idx], rows[row_idx]]))

    # A matrix product may round equal scores differently, so rescore the remaining pairs in a fixed summation order.
    query_idx, row_idx = np.hstack(pairs)
    exact_scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(queries.T.copy(), vectors.T.copy()):
        exact_scores += query_component[query_idx] * vector_component[row_idx]
    hits = pa.table(
        {"asker": query_idx, "loss": -exact_scores, "id": members["id"].take(row_idx)}
    )
    hits = hits.filter(pc.not_equal(hits["id"], lookups["query_id"].take(query_idx)))
    hits = hits.group_by(hits.column_names, use_threads=False).aggregate([])
    hits = hits.sort_by([(name, "ascending") for name in hits.column_names])
    lookup_rows, starts, sizes = np.unique(
        hits["asker"].to_numpy(), return_index=True, return_counts=True
    )
    top_hits = hits.take(expand_ranges(starts, sizes := np.minimum(sizes, k))[1])
    structs = pa.StructArray.from_arrays(
        [top_hits[name].combine_chunks() for name in ("loss", "id")], ["loss", "id"]
    )
    return (
        lookups.select(["query_id", "cell"])
        .take(lookup_rows)
        .append_column("hits", pack_lists(sizes, structs))
    )


def iter_candidate_batches(
    members: pa.Table, lookups: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch's lookup indices, the member rows matched in any hash table, and a lookup-by-row match mask."""
    (lookup_idx, bucket_numbers), (keys, buckets) = _explode_lists(
        lookups["numbers"]
    ), np.unique(_bucket_matrix(members), return_inverse=True)
    for start in range(0, len(lookups), _QUERIES_PER_BATCH):
        batch = np.arange(start, min(start + _QUERIES_PER_BATCH, len(lookups)))
        probes = slice(*np.searchsorted(lookup_idx, [start, batch[-1] + 1]))
        bucket_masks = np.zeros(len(keys), "<u8")
        np.bitwise_or.at(
            bucket_masks,
            bucket_numbers[probes],
            np.uint64(1) << (lookup_idx[probes] - start).astype(np.uint64),
        )
        row_masks = np.bitwise_or.reduce(bucket_masks[buckets])
        rows = np.flatnonzero(row_masks)
        bits = np.unpackbits(
            row_masks[rows, None].view(np.uint8).T.copy(),
            axis=0,
            count=len(batch),
            bitorder="little",
        )
        yield batch, rows, bits.view(bool)


def _bucket_matrix(members: pa.Table) -> np.ndarray:
    """Return the members' bucket keys, one row per hash table plus a final row for the shared full-scan bucket."""
    keys = _explode_lists(members["bucket"])[1].reshape(
        len(members), -1 if len(members) else 0
    )
    return np.vstack([keys.T, np.full(len(members), FULL_SCAN_KEY)])


def _explode_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )
