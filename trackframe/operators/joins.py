"""Equi-joins that handle key skew by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import broadcast, desc

from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.tuning import HOT_KEY_ROWS, fits_broadcast

# Caps the size of the hot key list. Any key beyond the cap holds at most 1/100,000 of the rows and is
# processed as a regular key.
MAX_HOT_KEYS = 100_000

# Sampling about this many rows per salt bucket is enough to detect the hot keys of a join.
SAMPLES_PER_SALT_BUCKET = 32


def _filter_hot_groups(
    groups: GroupedData, rows_per_bucket: int, **aggregates: str
) -> DataFrame:
    """Return the groups with more than ``rows_per_bucket`` rows, with their salt bucket count as ``_shares``."""
    bucket_counts = groups.agg(
        *aliased_exprs(_shares=f"ceil(count(*) / {rows_per_bucket})", **aggregates)
    )
    return (
        bucket_counts.filter("_shares > 1")
        .orderBy(desc("_shares"), *bucket_counts.columns)
        .limit(MAX_HOT_KEYS)
    )


def collect_hot_groups(
    groups: GroupedData, rows_per_bucket: int, **aggregates: str
) -> DataFrame | None:
    """Eagerly count the rows per group and return up to ``MAX_HOT_KEYS`` hot groups, or None if there are none.

    ``aggregates`` are additional aggregate expressions to compute for each group.
    """
    hot_groups = _filter_hot_groups(groups, rows_per_bucket, **aggregates).drop(
        "_shares"
    )
    return (
        hot_groups.sparkSession.createDataFrame(collected)
        if (collected := hot_groups.toArrow()).num_rows
        else None
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame | None:
    """Run :func:`collect_hot_groups` on the given key columns and mark the result, if any, for broadcast."""
    hot_keys = collect_hot_groups(df.groupBy(*keys), HOT_KEY_ROWS.of(df), **aggregates)
    return None if hot_keys is None else broadcast(hot_keys)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
) -> DataFrame:
    """Join a skewed ``left`` to ``right`` (inner, left, semi or anti) without shuffling a hot key into one task.

    ``right`` is broadcast if it is small enough, which avoids shuffling ``left``; otherwise the join is salted.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), list(on), how)
    return salted_join(left, right, on, how, spread_by=spread_by)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    weight: int = 1,
) -> DataFrame:
    """Join with the hot keys of ``left`` salted by a hash of ``spread_by``, replicating ``right`` to each salt bucket.

    A ``weight`` above 1 makes the buckets smaller, for rows that are expensive to process. Key counts are estimated,
    which affects only load balancing, not the join result.
    """
    keys, salt_cols = list(on), comma_join(spread_by)
    hot_keys = _estimate_hot_keys(left, keys, salt_cols, weight)
    salted = derive(
        left.join(hot_keys, keys, "left"),
        _salt=f"pmod(xxhash64({salt_cols}), nvl(_shares, 1))",
    )
    replicated = derive(
        right.join(hot_keys, keys, "left"),
        _salt="explode(sequence(0L, nvl(_shares, 1) - 1))",
    )
    return (
        salted.drop("_shares")
        .join(replicated.drop("_shares"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def salted_self_join(
    df: DataFrame,
    on: Sequence[str],
    value: str,
    *,
    spread_by: Sequence[str],
    weight: int = 1,
) -> DataFrame:
    """Return all ordered row pairs with equal ``on`` keys, including self-pairs, with ``value`` as ``a`` and ``b``.

    Hot keys are split into buckets as in :func:`salted_join`, and each pair of buckets gets its own salt. Both sides
    of the join are then the same rows, so Spark shuffles them only once if both sides use the same fields.
    """
    keys, salt_cols = list(on), comma_join(spread_by)
    with_bucket_counts = df.join(
        _estimate_hot_keys(df, keys, salt_cols, weight), keys, "left"
    )
    own_bucket = f"pmod(xxhash64({salt_cols}), nvl(_shares, 1))"
    all_buckets = "explode(sequence(0L, nvl(_shares, 1) - 1))"
    replicated = derive(with_bucket_counts, _own=own_bucket, _other=all_buckets)
    salted = derive(
        replicated,
        _salt="shiftleft(least(_own, _other), 32) + greatest(_own, _other)",
        _lead="_own - _other",
    )
    left, right = (
        salted.selectExpr(
            *keys, "_salt", f"_lead AS _lead_{alias}", f"{value} AS {alias}"
        )
        for alias in "ab"
    )
    return (
        left.join(right, [*keys, "_salt"])
        .filter("_lead_a + _lead_b = 0")
        .select(*keys, "a", "b")
    )


def _estimate_hot_keys(
    df: DataFrame, keys: Sequence[str], salt_cols: str, weight: int
) -> DataFrame:
    """Estimate the hot keys and their salt bucket counts (``_shares``) from a sample, and mark them for broadcast."""
    rows_per_bucket = max(HOT_KEY_ROWS.of(df) // weight, 1)
    stride = max(rows_per_bucket // SAMPLES_PER_SALT_BUCKET, 1)
    sampled_groups = df.filter(f"pmod(hash({salt_cols}), {stride}) = 0").groupBy(*keys)
    return broadcast(_filter_hot_groups(sampled_groups, rows_per_bucket // stride))
