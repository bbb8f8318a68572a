"""Blocked Bloom filters stored as DataFrames, in pure Spark SQL (Putze, Sanders and Singler, 2007).

A 64-bit hash selects a block, and one of 15 slots in each of the block's four lanes. A filter has one (``block``,
``bits``) row per non-empty block, and slot ``s`` of lane ``l`` is bit ``4 * s + l``.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    shiftleft,
    shiftright,
    try_sum,
    when,
    xxhash64,
)

from trackframe.llm.frames import column, unique_column_name
from trackframe.sources.scratch import checkpoint

# Limits a filter's broadcast to 32 MB of values, enough for ten million hashes at a 1% false positive rate. An
# overloaded filter passes more rows to the exact check downstream, but does not affect results.
MAX_BLOCKS = 2**21

_LANES = range(4)
_SLOTS = 15
_COUNTER_MAX = 15
_LOW_BIT_OF_COUNTERS = int("1" * _SLOTS, 16)


@dataclass(frozen=True)
class BloomFilter:
    """A checkpointed Bloom filter. ``n_blocks`` is a power of two, so it can be shrunk by dropping hash bits."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_expr: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter from the hashes of all rows. Scans ``df`` twice."""
        n_blocks = min(_next_power_of_two(df.count() // 2), max_blocks)
        return cls._folded(
            df.select(hash_expr.alias("block"), _mask(hash_expr).alias("bits")),
            n_blocks,
        )

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_expr: Column, max_blocks: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing every hash that occurs in two or more rows.

        Rows are first added to a distributed counting Bloom filter sized by the row count. Each lane's four-bit
        counters are packed into one long, so tasks can pre-aggregate before their blocks are merged. A slot is set if
        its count is at least two, or if its block has so many rows that a counter may have overflowed.
        """
        n_blocks = _next_power_of_two(df.count() // 4)
        hash_value = col("value")
        counters = (
            df.select(hash_expr.alias("value"))
            .groupBy(pmod(hash_value, lit(n_blocks)).alias("block"))
            .agg(
                count("*").alias("rows"),
                *(
                    try_sum(_counter_increment(hash_value, lane)).alias(f"lane{lane}")
                    for lane in _LANES
                ),
            )
        )
        duplicate_masks = [
            _bitwise_or(shiftright(f"lane{lane}", bit) for bit in (1, 2, 3)).bitwiseAND(
                _LOW_BIT_OF_COUNTERS
            )
            for lane in _LANES
        ]
        bits = when(col("rows") > _COUNTER_MAX, -1).when(
            least(*duplicate_masks) > 0,
            _bitwise_or(
                shiftleft(mask, lane) for lane, mask in enumerate(duplicate_masks)
            ),
        )
        return cls._folded(
            counters.select("block", bits.alias("bits")).dropna(),
            min(n_blocks, max_blocks),
        )

    @classmethod
    def _folded(cls, blocks: DataFrame, n_blocks: int) -> "BloomFilter":
        merged = blocks.groupBy(pmod("block", lit(n_blocks)).alias("block")).agg(
            bit_or("bits").alias("bits")
        )
        return cls(checkpoint(merged), n_blocks)

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        hash_col, block_col, bits_col = (
            unique_column_name(df, base_name)
            for base_name in ("value", "block", "bits")
        )
        # explode() stops the optimizer from inlining an expensive hash into every expression that uses it.
        probed = df.select("*", explode(array(hash_expr)).alias(hash_col)).join(
            broadcast(self.blocks.toDF(block_col, bits_col)),
            pmod(hash_col, lit(self.n_blocks)) == col(block_col),
            "left",
        )
        missing_bits = _mask(col(hash_col)).bitwiseAND(
            bitwise_not(coalesce(bits_col, lit(0)))
        )
        return probed.filter(missing_bits == 0).drop(
            hash_col, block_col, bits_col
        ), probed.filter(missing_bits != 0).drop(hash_col, block_col, bits_col)


def split_by_keys(
    df: DataFrame, key_col: str, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_col`` may be in ``keys`` and rows whose key is definitely absent.

    ``keys`` is a materialized single-column DataFrame. Only the possible matches need to be joined, which avoids
    shuffling a whole corpus to find a few rows.
    """
    cast_key = column(keys.columns[0]).cast(
        df.select(column(key_col)).schema[0].dataType
    )
    return BloomFilter.of(keys, xxhash64(cast_key)).split(df, xxhash64(column(key_col)))


def _counter_increment(hash_expr: Column, lane: int) -> Column:
    """Return a long with a 1 in the four-bit counter that the hash selects in ``lane``."""
    slot = pmod(F.hash(hash_expr, lit(lane)), lit(_SLOTS))
    return call_function("shiftleft", lit(1).cast("long"), 4 * slot)


def _mask(hash_expr: Column) -> Column:
    return _bitwise_or(
        shiftleft(_counter_increment(hash_expr, lane), lane) for lane in _LANES
    )


def _bitwise_or(masks: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()
