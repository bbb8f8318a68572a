"""Daily movement ranges per individual and their seasonal variation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr, posexplode

from trackframe.functions.calendar import utc_date
from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.kernels.resamples import resampled_sums
from trackframe.operators.hulls import aggregate_hulls, min_area_rectangle
from trackframe.operators.joins import balanced_join
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.selections import (
    filter_located,
    select_cohorts,
    with_age_class,
)
from trackframe.settings import DEFAULTS

DAY_KEYS = ("ind", "utc_date")
DAILY_AGGREGATES = {
    "cohort": "min(cohort)",
    "age": "max(age)",
    "battery": median("battery"),
    "npoints": "count(x)",
}

BOOTSTRAP_BLOCK = 2_000


def _with_utc_date(tracks: DataFrame, *columns: str) -> DataFrame:
    return tracks.selectExpr("ind", f"{utc_date('ts')} AS utc_date", "x", "y", *columns)


def _diagonal(rectangle_col: str, count_col: str, min_points: int) -> str:
    return f"if({count_col} >= {min_points}, hypot({rectangle_col}.length_m, {rectangle_col}.width_m), NULL)"


def get_distinct_days(tracks: DataFrame) -> DataFrame:
    """Return the distinct (individual, UTC date) pairs in ``tracks``."""
    return _with_utc_date(tracks).select(*DAY_KEYS).distinct()


def filter_by_days(tracks: DataFrame, days: DataFrame) -> DataFrame:
    """Keep the fixes whose (individual, UTC date) pair appears in ``days``."""
    with_date = derive(tracks, utc_date=utc_date("ts"))
    return balanced_join(with_date, days, DAY_KEYS, "left_semi", spread_by=["ts"]).drop(
        "utc_date"
    )


def daily_summary(tracks: DataFrame) -> DataFrame:
    """Aggregate cohort, age, total and located fix counts, and median battery per individual and UTC date."""
    days = aggregate_quantiles(
        _with_utc_date(tracks, "cohort", "age", "battery"),
        DAY_KEYS,
        **DAILY_AGGREGATES,
        n_fixes="count(*)",
    )
    return days.select(*DAY_KEYS, "cohort", "age", "n_fixes", "npoints", "battery")


def daily_range(
    tracks: DataFrame, min_points: int = DEFAULTS.range_min_points
) -> DataFrame:
    """Summarise each individual's day, with ``range_m``: the diagonal of its minimum-area bounding rectangle."""
    days = aggregate_hulls(
        _with_utc_date(tracks, "cohort", "age", "battery"),
        DAY_KEYS,
        {"hull": "true"},
        **DAILY_AGGREGATES,
    )
    with_box = days.withColumn("box", min_area_rectangle("hull"))
    return with_box.selectExpr(
        *DAY_KEYS,
        *DAILY_AGGREGATES,
        f"{_diagonal('box', 'npoints', min_points)} AS range_m",
    )


def range_rectangles(
    tracks: DataFrame, min_points: int = DEFAULTS.range_min_points
) -> DataFrame:
    """Return the side lengths and corners of the bounding rectangle for each daily range."""
    days = aggregate_hulls(
        _with_utc_date(tracks), DAY_KEYS, {"hull": "true"}, npoints="count(x)"
    ).filter(f"npoints >= {min_points}")
    return days.withColumn("box", min_area_rectangle("hull")).selectExpr(
        *DAY_KEYS,
        "box.length_m",
        "box.width_m",
        f"{_diagonal('box', 'npoints', min_points)} AS range_m",
        "box.corners",
    )


def daytime_range(
    tracks: DataFrame, min_points: int = DEFAULTS.range_min_points
) -> DataFrame:
    """Compute each day's full range and its daylight-only range, which excludes the flight to the roost."""
    days = aggregate_hulls(
        _with_utc_date(tracks, "sunpos = 'day' AS by_day"),
        DAY_KEYS,
        {"hull": "true", "day_hull": "by_day"},
        npoints="count(x)",
        n_day_fixes="count_if(by_day)",
    )
    return days.withColumns(
        {"box": min_area_rectangle("hull"), "day_box": min_area_rectangle("day_hull")}
    ).selectExpr(
        *DAY_KEYS,
        "n_day_fixes",
        f"{_diagonal('day_box', 'n_day_fixes', min_points)} AS day_range_m",
        f"{_diagonal('box', 'npoints', min_points)} AS range_m",
    )


def range_interval_sweep(
    tracks: DataFrame,
    daily: DataFrame,
    intervals_h: Sequence[int] = (1, 2, 4, 6),
    min_fixes: int = 12,
) -> DataFrame:
    """Compute the mean fraction of each individual's daily range retained at longer sampling intervals.

    Each day with at least ``min_fixes`` and a nonzero range is downsampled to the first fix of every interval.
    """
    sweep_keys = [*DAY_KEYS, "range_m", "interval_h"]
    eligible_days = daily.filter(f"npoints >= {min_fixes} AND range_m > 0").select(
        *DAY_KEYS, "range_m"
    )
    downsampled = (
        balanced_join(
            _with_utc_date(filter_located(tracks), "ts"),
            eligible_days,
            DAY_KEYS,
            spread_by=["ts"],
        )
        .transform(
            derive, interval_h=f"explode(array({comma_join(map(str, intervals_h))}))"
        )
        .groupBy(
            *sweep_keys,
            *aliased_exprs(slot="floor(unix_seconds(ts) / (3600 * interval_h))"),
        )
        .agg(*aliased_exprs(x="min_by(x, ts)", y="min_by(y, ts)"))
    )
    days = aggregate_hulls(
        downsampled, sweep_keys, {"hull": "true"}, n="count(*)"
    ).withColumn("box", min_area_rectangle("hull"))
    share_expr = f"avg({_diagonal('box', 'n', 1)} / range_m)"
    return days.groupBy("ind", "interval_h").agg(
        *aliased_exprs(n_days="count(*)", mean_fixes="avg(n)", range_share=share_expr)
    )


def monthly_range(
    daily: DataFrame, cohorts: Sequence[str] = DEFAULTS.cohorts
) -> DataFrame:
    """Compute each individual's mean daily range in kilometres, by age class and calendar month."""
    return (
        with_age_class(select_cohorts(daily, cohorts))
        .groupBy("age_class", "ind", *aliased_exprs(month_no="month(utc_date)"))
        .agg(
            *aliased_exprs(n_days="count(range_m)", mean_range_km="avg(range_m) / 1000")
        )
    )


def seasonal_profile(
    monthly: DataFrame,
    n_resamples: int = 1000,
    seed: int = 0,
    block_size: int = BOOTSTRAP_BLOCK,
) -> DataFrame:
    """Compute the mean range across individuals per age class and month, with a 95% bootstrap confidence interval.

    To avoid loading a whole group into one task, its values are hashed into blocks of about ``block_size``. Each
    resample draws per-block sample sizes from a multinomial distribution, then samples within each block. For any
    block size, this is equivalent to sampling from the whole group.
    """
    group_keys = ["age_class", "month_no"]
    values = monthly.filter("mean_range_km IS NOT NULL")
    means = values.groupBy(*group_keys).agg(
        *aliased_exprs(n_individuals="count(*)", mean_km="avg(mean_range_km)")
    )
    summary_cols = [*group_keys, "n_individuals", "mean_km"]
    # Two age classes and twelve months: at most 24 rows are broadcast.
    blocks = (
        values.join(broadcast(means), group_keys)
        .groupBy(
            *summary_cols,
            *aliased_exprs(
                block=f"pmod(xxhash64(ind), ceil(n_individuals / {block_size}))"
            ),
        )
        .agg(*aliased_exprs(values="sort_array(collect_list(mean_range_km))"))
    )
    offset_expr = f"sum(size(values)) OVER (PARTITION BY {comma_join(group_keys)} ORDER BY block) - size(values)"
    block_offsets = blocks.selectExpr(*group_keys, "block", f"{offset_expr} AS start")
    block_struct = expr(
        f"struct(values, start, n_individuals AS total, xxhash64({seed}, {comma_join(group_keys)}) AS seed)"
    )
    resample_udf = arrow_udf(
        lambda batch: resampled_sums(batch, n_resamples), "array<double>"
    )
    resamples = (
        blocks.join(block_offsets, [*group_keys, "block"])
        .select(*summary_cols, posexplode(resample_udf(block_struct)))
        .groupBy(*summary_cols, "pos")
        .agg(*aliased_exprs(resampled_km="sum(col) / n_individuals"))
    )
    ci_expr = (
        "if(n_individuals > 1, percentile(resampled_km, array(0.025D, 0.975D)), NULL)"
    )
    return (
        resamples.groupBy(*summary_cols)
        .agg(*aliased_exprs(ci=ci_expr))
        .selectExpr(
            *group_keys,
            "n_individuals",
            "mean_km AS mean_range_km",
            "ci[0] AS ci_low_km",
            "ci[1] AS ci_high_km",
        )
    )
