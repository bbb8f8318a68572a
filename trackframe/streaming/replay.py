"""Backfill live tables by replaying archived fixes in arrival order."""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame

from trackframe.functions.expressions import double, comma_join
from trackframe.sources.files import FileSystemClient
from trackframe.sources.schemas import FIX_SCHEMA
from trackframe.sources.tables import write_stage
from trackframe.streaming.feed import FixFeed
from trackframe.tuning import TASK_BYTES, estimated_bytes

DEFAULT_NUM_BATCHES = 3

# Below this file size, the overhead of splitting a batch further outweighs the extra parallelism.
MIN_FILE_BYTES = 2**19

_ARRIVAL_MICROS_SQL = "nvl(unix_micros(nvl(received_at, ts)), 0)"


def replay(
    fixes: DataFrame,
    feed: FixFeed,
    num_batches: int = DEFAULT_NUM_BATCHES,
    name: str = "backfill",
) -> None:
    """Write all fixes unchanged to the feed's input directory and stream them in roughly equal micro-batches.

    Calling again with the same ``name`` resumes an interrupted replay and adds no data to a completed one.
    """
    fs = FileSystemClient(feed.spark)
    backfill_dir = f"{feed.inbox}/{name}"
    is_new = not fs.exists(f"{backfill_dir}/_SUCCESS")
    if is_new:
        write_stage(
            partition_into_batches(fixes, num_batches).selectExpr(*FIX_SCHEMA),
            backfill_dir,
        )
    part_files = [
        f"{backfill_dir}/{filename}"
        for filename in fs.names_in(backfill_dir)
        if filename.startswith("part-")
    ]
    if is_new:
        # The streaming file source processes files in order of modification time.
        fs.touch_in_order(part_files)
    feed.start(
        max_files_per_batch=math.ceil(len(part_files) / num_batches)
    ).awaitTermination()


def partition_into_batches(
    fixes: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Partition the fixes by arrival time, with the partitions in batch order.

    A large archive is scanned once per batch to avoid a shuffle. Falls back to range repartitioning if the archive is
    too small to use all cores that way, or if its arrival times do not yield distinct batch boundaries.
    """
    if num_batches > 1 and estimated_bytes(fixes) > TASK_BYTES.of(fixes) / 4:
        percentiles = comma_join(
            double(batch_index / num_batches) for batch_index in range(num_batches)
        )
        lower_bounds = (
            fixes.selectExpr(
                f"percentile_approx({_ARRIVAL_MICROS_SQL}, array({percentiles}), 100)"
            ).first()[0]
            or []
        )
        if len(set(lower_bounds)) == num_batches:
            middle_filters = (
                f"{_ARRIVAL_MICROS_SQL} >= {start} AND {_ARRIVAL_MICROS_SQL} < {end}"
                for start, end in pairwise(lower_bounds[1:])
            )
            batch_filters = [
                f"{_ARRIVAL_MICROS_SQL} < {lower_bounds[1]}",
                *middle_filters,
                f"{_ARRIVAL_MICROS_SQL} >= {lower_bounds[-1]}",
            ]
            return reduce(DataFrame.union, map(fixes.where, batch_filters))
    return fixes.repartitionByRange(
        num_batches * _files_per_batch(fixes, num_batches), "received_at", "ts"
    )


def _files_per_batch(fixes: DataFrame, num_batches: int) -> int:
    batch_bytes = estimated_bytes(fixes) / num_batches
    num_cores = fixes.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        max(
            batch_bytes / TASK_BYTES.of(fixes),
            min(batch_bytes / MIN_FILE_BYTES, num_cores),
            1,
        )
    )
