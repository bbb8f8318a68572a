"""Helpers for processing many small groups stored contiguously in flat arrays."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

BUFFER_ROWS = 500_000
PORTION_ROWS = 2**18

# Approximate batch size, to limit memory use: sorting and searching take a few hundred bytes per point.
POINTS_PER_BATCH = 2**16


def buffer_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = BUFFER_ROWS
) -> Iterator[pa.Table]:
    """Combine a partition's record batches into tables of about ``target_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def group_codes(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Assign a zero-based code to each distinct combination of ``keys``, in order of first appearance."""
    codes = np.zeros(table.num_rows, dtype=np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode(null_encoding="encode")
        codes = pd.factorize(
            codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        )[0]
    return codes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.ones(len(columns[0]), dtype=bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges into two flat arrays: each element's range ID and its index."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(sizes) - sizes))[range_ids],
    )


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices, each with a total weight below ``limit`` excluding its last row."""
    starts = np.flatnonzero(run_starts((np.cumsum(weights) - weights) // limit))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)]))


def expand_ranges_chunked(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the result of :func:`expand_ranges` in chunks of about ``PORTION_ROWS`` elements."""
    for chunk in portions(sizes, PORTION_ROWS):
        range_ids, indices = expand_ranges(starts[chunk], sizes[chunk])
        yield range_ids + chunk.start, indices


def sum_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], max_keys: int = BUFFER_ROWS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum counts by integer key across chunks, flushing partial sums when an aggregation exceeds ``max_keys`` keys."""

    def aggregate_buffer() -> tuple[np.ndarray, np.ndarray]:
        keys, counts = map(np.concatenate, zip(*buffer))
        codes, unique_keys = pd.factorize(keys)
        np.add.at(sums := np.zeros(len(unique_keys), np.int64), codes, counts)
        return unique_keys, sums

    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(len(keys) for keys, _ in buffer) > 2 * max_keys:
            buffer = [aggregate_buffer()]
            if len(buffer[0][0]) > max_keys:
                yield buffer.pop()
    if buffer:
        yield aggregate_buffer()


def unpack_points(
    point_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each point list's start offset and size, along with the flattened ``x`` and ``y`` arrays."""
    sizes = point_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    points = point_lists.flatten()
    x, y = (points.field(axis).to_numpy(zero_copy_only=False) for axis in "xy")
    return np.cumsum(sizes) - sizes, sizes, x, y


def pack_lists(sizes: np.ndarray, values: pa.Array) -> pa.ListArray:
    """Pack a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def pack_points(sizes: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.ListArray:
    """Pack flat coordinate arrays into consecutive point lists of the given sizes."""
    return pack_lists(sizes, pa.StructArray.from_arrays([x, y], names=["x", "y"]))
