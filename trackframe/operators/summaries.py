"""Summary statistics for the cleaned data: dataset size, tracking coverage, space use and speed."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import hours_between, month_start, utc_date
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.selections import filter_located, with_age_class
from trackframe.operators.sequences import with_neighbours
from trackframe.operators.spikes import with_step_metrics


def dataset_summary(tracks: DataFrame) -> DataFrame:
    """Return one row with the counts of fixes, individuals and individual-days, and the date of the latest fix."""
    return (
        tracks.groupBy("ind", *aliased_exprs(day=utc_date("ts")))
        .count()
        .selectExpr(
            "nvl(sum(count), 0) AS n_fixes",
            "count(DISTINCT ind) AS n_individuals",
            "count(*) AS n_individual_days",
            "max(day) AS cutoff_date",
        )
    )


def count_juvenile_fixes_by_phase(tracks: DataFrame) -> DataFrame:
    """Count fixes by sun phase for each day of an individual's first year."""
    count_exprs = {
        f"n_{phase}": f"count_if(sunpos = '{phase}')"
        for phase in ("day", "twilight", "night")
    }
    return (
        tracks.filter("age = 0")
        .groupBy("ind", *aliased_exprs(utc_date=utc_date("ts")))
        .agg(*aliased_exprs(**count_exprs))
    )


def tracking_coverage(tracks: DataFrame) -> DataFrame:
    """Return fix counts, days tracked, longest gap and median battery level per individual and month.

    Every month from the individual's first fix to its last is included, even if it has no fixes.
    """
    month_key = ["ind", "month_start"]
    fixes = tracks.selectExpr(
        "ind",
        "ts",
        "x",
        "battery",
        f"{utc_date('ts')} AS day",
        f"{month_start('day')} AS month_start",
    )
    monthly_stats = aggregate_quantiles(
        fixes, month_key, n_fixes="count(*)", battery=median("battery")
    )
    gaps = (
        with_neighbours(
            filter_located(fixes).drop("x", "battery"), ["ts"], {"before": -1}
        )
        .groupBy(*month_key, "day")
        .agg(
            *aliased_exprs(
                n="count(*)", gap_h=f"max({hours_between('before.ts', 'ts')})"
            )
        )
        .groupBy(*month_key)
        .agg(
            *aliased_exprs(
                n_located="sum(n)", n_days="count(*)", longest_gap_h="max(gap_h)"
            )
        )
    )
    month_spine = (
        fixes.groupBy("ind")
        .agg(*aliased_exprs(first="min(month_start)", last="max(month_start)"))
        .selectExpr(
            "ind",
            "first",
            "explode(sequence(0, int(months_between(last, first)))) AS later",
        )
        .selectExpr("ind", "add_months(first, later) AS month_start")
    )
    return (
        month_spine.join(monthly_stats, month_key, "left")
        .join(gaps, month_key, "left")
        .select(
            *month_key, "n_fixes", "n_located", "n_days", "longest_gap_h", "battery"
        )
        .fillna(0, ["n_fixes", "n_located", "n_days"])
    )


def build_individual_profiles(
    individuals: DataFrame,
    tracks: DataFrame,
    daily: DataFrame,
    roosts: DataFrame,
    rates: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """Return one row per registered individual, with its tracking effort, range, roosting and territory metrics."""
    metric_dfs = (
        tracks.groupBy("ind").agg(
            *aliased_exprs(n_fixes="count(*)", first_ts="min(ts)", last_ts="max(ts)")
        ),
        daily.groupBy("ind").agg(
            *aliased_exprs(n_days="count(*)", median_range_m="median(range_m)")
        ),
        roosts.groupBy("ind").agg(*aliased_exprs(n_roosts="count(*)")),
        rates.select("ind", "communal_rate"),
        report.selectExpr("ind", "dist_m AS territory_dist_m"),
    )
    profiles = individuals.select("ind", "cohort")
    for metric_df in metric_dfs:
        profiles = profiles.join(metric_df, "ind", "left")
    return profiles.fillna(0, ["n_fixes", "n_days", "n_roosts"])


def _cells(points: DataFrame, cell_m: float, *columns: str) -> DataFrame:
    cell_size = double(cell_m)
    return filter_located(points).selectExpr(
        f"floor(x / {cell_size}) AS cell_x",
        f"floor(y / {cell_size}) AS cell_y",
        *columns,
    )


def build_space_use_grid(hourly: DataFrame, cell_m: float = 100.0) -> DataFrame:
    """Count the hours, distinct individuals and distinct dates in each grid cell, by sun phase."""
    return (
        _cells(hourly, cell_m, "sunpos", "ind", f"{utc_date('hour_ts')} AS day")
        .groupBy("cell_x", "cell_y", "sunpos")
        .agg(
            *aliased_exprs(
                n_hours="count(*)",
                n_individuals="count(DISTINCT ind)",
                n_dates="count(DISTINCT day)",
            )
        )
    )


def approx_cell_individuals(tracks: DataFrame, cell_m: float = 1000.0) -> DataFrame:
    """Estimate the distinct individuals and individual-days in each grid cell, per year and over ``all`` years.

    HyperLogLog sketches with a standard error of 1.6% are built per year, and merged for the whole study.
    """
    cell_key = ["cell_x", "cell_y"]
    yearly_sketches = (
        _cells(tracks, cell_m, "ind", f"{utc_date('ts')} AS day")
        .groupBy(*cell_key, *aliased_exprs(year="year(day)"))
        .agg(
            *aliased_exprs(
                n="count(*)",
                individuals="hll_sketch_agg(xxhash64(ind))",
                days="hll_sketch_agg(xxhash64(ind, day))",
            )
        )
    )
    return (
        derive(yearly_sketches, span_name="explode(array(string(year), 'all'))")
        .groupBy(*cell_key, "span_name")
        .agg(
            *aliased_exprs(
                n_fixes="sum(n)",
                n_individuals="hll_sketch_estimate(hll_union_agg(individuals))",
                n_individual_days="hll_sketch_estimate(hll_union_agg(days))",
            )
        )
    )


def approx_speed_quantiles(tracks: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of speed by age class and sun phase, with 0.01% rank error."""
    steps = with_step_metrics(
        tracks.select("ind", "ts", "x", "y", "age", "sunpos")
    ).filter("speed_kmh IS NOT NULL")
    return (
        with_age_class(steps)
        .groupBy("age_class", "sunpos")
        .agg(
            *aliased_exprs(
                n_steps="count(*)",
                kmh="percentile_approx(speed_kmh, array(0.5D, 0.9D, 0.99D), 10000)",
            )
        )
        .selectExpr(
            "age_class",
            "sunpos",
            "n_steps",
            "kmh[0] AS p50_kmh",
            "kmh[1] AS p90_kmh",
            "kmh[2] AS p99_kmh",
        )
    )
