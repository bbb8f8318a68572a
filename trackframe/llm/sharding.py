"""Partition rows into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Each round computes the exact byte count between candidate key boundaries across all partitions. The next round refines
only the ranges containing a splitter that is not yet within the tolerance. Each round reads 16 bytes per row, and
the full rows are shuffled only once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    pmod,
    row_number,
    shiftleft,
    xxhash64,
)

from trackframe.llm.frames import column, shuffle_partitions, unique_column_name
from trackframe.llm.kernels.ranges import make_range_lookup_udf
from trackframe.sources.scratch import materialize

# Probe budget per round, and the minimum number of probes for each range being refined.
PROBES_PER_ROUND, MIN_PROBES = 8192, 8

# Number of low-order bits in a grouped key that distinguish rows within a group.
MEMBER_BITS = 22

# To avoid splitting a group, a splitter may move by this fraction of a shard or half the largest row, if that is more.
GROUP_TOLERANCE = 0.01


class _KeyRange(NamedTuple):
    """A histogram bucket: statistics for the rows between two adjacent probes."""

    low: int
    high: int
    rows: int
    size: int
    largest_row: int


def grouped_key(group: Column, member: Column, seed: int = 0) -> Column:
    """Build a sort key that puts groups in a seeded random order and keeps each group's rows contiguous.

    The lowest ``MEMBER_BITS`` bits distinguish rows within a group; pass that value to :func:`assign_shards`.
    """
    group_prefix = shiftleft(xxhash64(lit(seed), group), MEMBER_BITS)
    return group_prefix.bitwiseOR(
        pmod(xxhash64(lit(seed), member), lit(2**MEMBER_BITS))
    )


def assign_shards(
    df: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    tolerance: float = 1e-3,
    ties: Sequence[str] = (),
    member_bits: int = 0,
) -> DataFrame:
    """Range-partition rows by an integer ``key`` into shards of near-equal total ``size``; add ``shard`` and ``slot``.

    Each splitter lies within ``tolerance`` times the shard size of its target or, if no key does, at the nearest
    key. ``slot`` is the 0-based row index within a shard, ordered by key and then the ``ties`` columns. A shard may
    span several partitions, but each partition holds one contiguous sorted range of one shard. The result does not
    depend on the input partitioning.

    Keys that differ only in their lowest ``member_bits`` bits form a group, and splitters snap to the nearest group
    boundary. A group is split only if that boundary is farther away than both 1% of a shard and half the largest row.
    Groups no larger than the largest row are therefore never split, and every shard is within 2% or one such row of
    the mean size.

    Rows with equal keys, such as duplicates, share a shard and get distinct slots. Null keys sort first and null
    sizes count as 0. Rows are never split, whatever their length. Shards may be empty if there are too few rows, or
    next to a row larger than a shard. Empty input produces empty output.
    """
    key = coalesce(key.cast("long"), lit(-(2**63)))
    sizes_df = materialize(
        df.select(key.alias("key"), coalesce(size.cast("long"), lit(0)).alias("size"))
    )
    n_tasks = shuffle_partitions(df)
    ranges, splitters = _refine_splitters(
        sizes_df, n_shards, tolerance, n_tasks, member_bits
    )
    lower_bounds, partitions = _plan_partitions(ranges, splitters, n_tasks)

    sort_col, lookup_col, part_col = (
        unique_column_name(df, prefix) for prefix in ("order", "place", "part")
    )
    lookup_udf = arrow_udf(
        make_range_lookup_udf(lower_bounds[1:], pa.array(partitions)),
        "part long, shard long, first_slot long",
    )
    assigned_df = df.withColumn(sort_col, key).withColumn(
        lookup_col, lookup_udf(sort_col)
    )
    shuffled_df = assigned_df.withColumn(
        part_col, col(lookup_col)["part"].cast("int")
    ).repartitionById(len(partitions), part_col)
    rank = row_number().over(
        Window.partitionBy(part_col).orderBy(sort_col, *map(column, ties))
    )
    shard_cols = {
        "shard": col(lookup_col)["shard"].cast("int"),
        "slot": col(lookup_col)["first_slot"] + rank - 1,
    }
    return shuffled_df.withColumns(shard_cols).drop(sort_col, lookup_col, part_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet directory, partitioned by ``shard``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _refine_splitters(
    sizes_df: DataFrame, n_shards: int, tolerance: float, n_tasks: int, member_bits: int
) -> tuple[list[_KeyRange], list[int]]:
    """Return a histogram with no multi-key range too large for a task, and the start key of each shard but the first."""
    ranges = _build_histogram(sizes_df, [(-(2**63), 2**63 - 1)], member_bits)
    total_size = sum(bucket.size for bucket in ranges)
    max_group_error = max(
        [
            GROUP_TOLERANCE * total_size / n_shards,
            *(bucket.largest_row / 2 for bucket in ranges),
        ]
    )
    targets = [
        total_size * shard // n_shards for shard in range(1, n_shards) if total_size
    ]
    splitters = []
    while True:
        offsets = list(accumulate((bucket.size for bucket in ranges), initial=0))
        to_refine = {
            bucket
            for bucket in ranges
            if bucket.size * n_tasks > total_size and bucket.low < bucket.high
        }
        unresolved_targets = []
        for target in targets:
            index = bisect_right(offsets, target) - 1
            target_range = ranges[index]
            error, splitter = min(
                (target - offsets[index], target_range.low),
                (offsets[index + 1] - target, target_range.high + 1),
            )
            preserves_group = error <= max_group_error and _is_one_group(
                ranges, index, member_bits
            )
            if (
                error * n_shards <= tolerance * total_size
                or target_range.low == target_range.high
                or preserves_group
            ):
                splitters.append(splitter)
            else:
                unresolved_targets.append(target)
                to_refine.add(target_range)
        if not to_refine:
            return ranges, sorted(splitters)
        refined = _build_histogram(
            sizes_df,
            [(bucket.low, bucket.high) for bucket in sorted(to_refine)],
            member_bits,
        )
        ranges, targets = (
            sorted([*(set(ranges) - to_refine), *refined]),
            unresolved_targets,
        )


def _is_one_group(ranges: Sequence[_KeyRange], index: int, member_bits: int) -> bool:
    """Return whether the range at ``index`` contains one complete group and no other rows."""
    group = ranges[index].low >> member_bits
    endpoint_groups = [
        end >> member_bits
        for bucket in ranges[max(index - 1, 0) : index + 2]
        for end in (bucket.low, bucket.high)
    ]
    return (
        ranges[index].high >> member_bits == group and endpoint_groups.count(group) == 2
    )


def _build_histogram(
    sizes_df: DataFrame, intervals: Sequence[tuple[int, int]], member_bits: int
) -> list[_KeyRange]:
    """Build a histogram over sorted, inclusive key intervals, subdividing a group only if it is an entire interval.

    Returns at most one range per probe.
    """
    boundaries, probe_mask = [], [False]
    for low, high in intervals:
        step = (
            1
            << (
                (high - low) // max(PROBES_PER_ROUND // len(intervals), MIN_PROBES)
            ).bit_length()
        )
        if low >> member_bits != high >> member_bits:
            step = max(step, 1 << member_bits)
        probes = [low, *range(low // step * step + step, high + 1, step)]
        boundaries += [*probes, high + 1]
        probe_mask += [True] * len(probes) + [False]
    bucket_ids = pa.array(
        [
            bucket_id if is_probed else None
            for bucket_id, is_probed in enumerate(probe_mask)
        ]
    )
    bucket_udf = arrow_udf(
        make_range_lookup_udf(
            [bound for bound in boundaries if bound < 2**63], bucket_ids
        ),
        "long",
    )
    histogram_df = sizes_df.groupBy(bucket_udf("key")).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
    )
    return sorted(
        _KeyRange(*stats)
        for bucket_id, *stats in histogram_df.collect()
        if bucket_id is not None
    )


def _plan_partitions(
    ranges: Sequence[_KeyRange], splitters: Sequence[int], n_tasks: int
) -> tuple[list[int], list[dict]]:
    """Merge ranges into one partition per sort task. Return each partition's lower bound and position in its shard."""
    total_size = sum(bucket.size for bucket in ranges)
    lower_bounds = [-(2**63)]
    partitions = [{"part": 0, "shard": 0, "first_slot": 0}]
    slot = 0
    size = 0
    for bucket in ranges:
        shard = bisect_right(splitters, bucket.low)
        if (
            is_new_shard := shard != partitions[-1]["shard"]
        ) or size * n_tasks > total_size:
            slot, size = 0 if is_new_shard else slot, 0
            lower_bounds.append(bucket.low)
            partitions.append(
                {"part": len(partitions), "shard": shard, "first_slot": slot}
            )
        slot = slot + bucket.rows
        size = size + bucket.size
    return lower_bounds, partitions
