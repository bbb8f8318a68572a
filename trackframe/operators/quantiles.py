"""Exact medians and percentiles for groups that may be too large for one task.

Spark's built-in ``median`` buffers a group's values in memory, which works for all but hot keys. For those, an
approximate quantile sketch first bounds the result, and only the values within the bounds are sorted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from trackframe.functions.expressions import derive, double, comma_join, aliased_exprs
from trackframe.operators.joins import find_hot_keys
from trackframe.tuning import fits_task

# The sketch's relative rank error is at most 1/ACCURACY; the bounds allow for three times that.
ACCURACY = 10_000
MARGIN = 3 / ACCURACY


@dataclass(frozen=True)
class Quantile:
    """The mean of a column's non-null values at two equal or adjacent ranks, given in terms of their count ``_n``."""

    column: str
    fraction: float
    low_rank: str
    high_rank: str
    in_memory: str


def median(column: str) -> Quantile:
    """Define a median aggregate: the middle value, or the mean of the two middle values."""
    return Quantile(
        column, 0.5, "(_n + 1) div 2", "_n div 2 + 1", in_memory="median({0})"
    )


def percentile(column: str, percent: int) -> Quantile:
    """Define a nearest-rank percentile: the smallest value with at least ``percent``% of values at or below it."""

    def rank_expr(count_expr: str) -> str:
        return f"greatest(({count_expr} * {percent} + 99) div 100, 1)"

    in_memory = (
        "get(sort_array(collect_list({0})), int(" + rank_expr("count({0})") + ") - 1)"
    )
    return Quantile(column, percent / 100, rank_expr("_n"), rank_expr("_n"), in_memory)


def aggregate_quantiles(
    df: DataFrame, by: Sequence[str], /, **aggregates: str | Quantile
) -> DataFrame:
    """Compute SQL aggregates and quantiles per group. For a large table, first runs a job to detect hot keys."""
    return aggregate_groups(df, by, aggregates)


def aggregate_groups(
    df: DataFrame,
    by: Sequence[str],
    aggregates: Mapping[str, str | Quantile],
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
    thin_all: bool = False,
) -> DataFrame:
    """Like :func:`aggregate_quantiles`, but first apply ``prefilter`` to hot groups, or to all rows if ``thin_all``."""
    hot_keys = None if fits_task(df) else find_hot_keys(df, by)
    quantiles = {
        name: spec for name, spec in aggregates.items() if isinstance(spec, Quantile)
    }
    if hot_keys is None:
        in_memory_exprs = {
            name: spec.in_memory.format(spec.column) for name, spec in quantiles.items()
        }
        return (
            (prefilter(df) if thin_all else df)
            .groupBy(*by)
            .agg(*aliased_exprs(**aggregates | in_memory_exprs))
        )

    non_hot_exprs = {
        name: spec.in_memory.format(f"if(_hot, NULL, {spec.column})")
        for name, spec in quantiles.items()
    }
    flagged = df.join(derive(hot_keys, _hot="true"), list(by), "left")
    if thin_all:
        flagged = prefilter(flagged)
    elif prefilter:
        flagged = flagged.filter("_hot IS NULL").union(
            prefilter(flagged.filter("_hot"))
        )
    result = flagged.groupBy(*by).agg(*aliased_exprs(**aggregates | non_hot_exprs))
    for name, spec in quantiles.items():
        hot_quantiles = broadcast(
            _compute_hot_group_quantile(
                df.join(hot_keys, list(by), "left_semi"), by, spec
            )
        )
        result = derive(
            result.join(hot_quantiles, list(by), "left"),
            **{name: f"nvl({name}, _found)"},
        ).drop("_found")
    return result


def _compute_hot_group_quantile(
    df: DataFrame, by: Sequence[str], spec: Quantile
) -> DataFrame:
    """Return each hot group's quantile as ``_found``. The group count is bounded, so the result can be broadcast."""
    values = df.selectExpr(*by, f"{spec.column} AS _value").filter("_value IS NOT NULL")
    fractions = f"array({double(max(spec.fraction - MARGIN, 0))}, {double(min(spec.fraction + MARGIN, 1))})"
    sketch_aggs = aliased_exprs(
        _n="count(*)", _bracket=f"percentile_approx(_value, {fractions}, {ACCURACY})"
    )
    # Values above the upper bound do not affect the ranks. Values below the lower bound are only counted, as nulls.
    value_counts = (
        values.join(broadcast(values.groupBy(*by).agg(*sketch_aggs)), list(by))
        .filter("_value <= _bracket[1]")
        .groupBy(
            *by, "_n", *aliased_exprs(_value="if(_value < _bracket[0], NULL, _value)")
        )
        .count()
    )
    ranked = derive(
        value_counts,
        _rank=f"sum(count) OVER (PARTITION BY {comma_join(by)} ORDER BY _value NULLS FIRST)",
    )
    return (
        ranked.filter(f"_rank >= {spec.low_rank} AND _rank - count < {spec.high_rank}")
        .groupBy(*by)
        .agg(
            *aliased_exprs(
                _found="avg(nvl(_value, raise_error('the quantile sketch exceeded its error bound')))"
            )
        )
    )
