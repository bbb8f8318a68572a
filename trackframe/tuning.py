"""Session settings and size checks for tuning partitioning. None of them affects results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class IntConfigEntry:
    """An integer Spark config entry with a default value."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value set in the DataFrame's session, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# An individual or join key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = IntConfigEntry("spark.trackframe.hotKeyRows", 100_000)

# Length of the time slices used to split a skewed individual's track. Oversized slices are split again.
SLICE_SECONDS = IntConfigEntry("spark.trackframe.sliceSeconds", 86_400)

# Maximum on-disk size of the data that one task can hold in memory.
TASK_BYTES = IntConfigEntry("spark.trackframe.taskBytes", 256 * 2**20)

# Compiling the point-in-polygon test takes about a second, which is not worthwhile for inputs smaller than this.
COMPILE_FROM_BYTES = IntConfigEntry("spark.trackframe.compileFromBytes", 16 * 2**20)

# Maximum number of graph edges that one task processes in memory.
GRAPH_EDGES_PER_TASK = IntConfigEntry("spark.trackframe.graphEdgesPerTask", 1_000_000)

# Map layers with more fixes than this (about 200 MB of text) are gzip-compressed.
MAX_UNCOMPRESSED_LAYER_FIXES = IntConfigEntry(
    "spark.trackframe.plainLayerFixes", 1_000_000
)

# Partitions smaller than this do not justify the overhead of a separate task.
MIN_PARTITION_BYTES = 64 * 2**10


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the file size for a stored table). Ignores growth from ``explode``."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def fits_task(df: DataFrame) -> bool:
    """Return whether the whole DataFrame, and therefore each of its groups, fits in a single task."""
    return estimated_bytes(df) <= TASK_BYTES.of(df)


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to be read in parallel, ahead of an expensive per-row step."""
    size_bytes = estimated_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(size_bytes // MIN_PARTITION_BYTES, num_cores)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < num_cores * TASK_BYTES.of(df)
        else df
    )


def repartition_groups_across_cores(
    df: DataFrame, keys: Sequence[Column | str], source_df: DataFrame
) -> DataFrame:
    """Repartition small, compute-heavy groups that adaptive query execution would coalesce into too few tasks.

    Uses one partition per core if ``source_df`` is small, otherwise the larger of that and the session's shuffle partitions.
    """
    spark = df.sparkSession
    min_partitions = (
        0
        if fits_task(source_df)
        else int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(min_partitions, spark.sparkContext.defaultParallelism), *keys
    )
