"""Hourly resampling of tracks, so that individuals can be compared at the same timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from trackframe.functions.calendar import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    floor_micros,
    micros_between,
)
from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.operators.sequences import SplitTracks
from trackframe.settings import DEFAULTS

SLOT_MINUTES = 10
VALUE_COLUMNS = ("lat", "lon", "battery", "cohort", "age", "sunpos")

_OFFSET_US = f"abs({micros_between('hour_ts', 'fix_ts')})"


def resample_hourly(
    tracks: DataFrame, limit: int = DEFAULTS.resample_limit
) -> DataFrame:
    """Resample each track to whole hours, using the nearest fix within ``limit`` times 10 minutes.

    A track that fits in one task is shuffled once for all steps. Longer tracks are partitioned by hour.
    """
    return (
        _find_nearest_fixes(tracks, limit * SLOT_MINUTES)
        .transform(drop_repeats)
        .united()
    )


def _find_nearest_fixes(tracks: DataFrame, minutes: int) -> SplitTracks:
    """Find the nearest fix for each hour from the 10-minute slot of a track's first fix through its last fix."""
    track_bounds = tracks.groupBy("ind").agg(
        *aliased_exprs(
            _start=floor_micros("unix_micros(min(ts))", SLOT_MINUTES * MINUTE_US),
            _end="unix_micros(max(ts))",
        )
    )
    return (
        SplitTracks.of(tracks)
        .left_join(track_bounds)
        .transform(_select_top_fix_per_hour, minutes)
    )


def _select_top_fix_per_hour(tracks: DataFrame, minutes: int) -> DataFrame:
    """Explode each fix to the hours within ``minutes`` and keep the nearest fix per hour. Ties go to the later fix.

    This as-of join is written as a top-1 window, so only each task's best candidates are shuffled.
    """
    tolerance_us = minutes * MINUTE_US
    candidates = derive(
        tracks,
        __from=f"unix_micros(ts) - {tolerance_us}",
        _first=f"__from + pmod(-__from, {HOUR_US})",
        _until=f"unix_micros(ts) + {tolerance_us}",
    ).selectExpr(
        "*",
        f"explode(if(_first <= _until, sequence(_first, _until, {HOUR_US}), NULL)) AS _hour",
    )
    rank_expr = "row_number() OVER (PARTITION BY _hour, ind ORDER BY abs(unix_micros(ts) - _hour), ts DESC)"
    nearest = (
        derive(candidates, _place=rank_expr)
        .filter("_place = 1")
        .filter("_hour BETWEEN _start AND _end")
    )
    return nearest.selectExpr(
        "ind",
        "timestamp_micros(_hour) AS hour_ts",
        "ts AS fix_ts",
        *VALUE_COLUMNS,
        "x",
        "y",
    )


def drop_repeats(hourly: DataFrame, by: Sequence[str] = ("ind",)) -> DataFrame:
    """Deduplicate on ``by`` and the value columns, keeping the latest hour, so that no fix is used twice."""
    latest_aggs = {
        name: f"max_by({name}, hour_ts)"
        for name in hourly.columns
        if name not in (*by, *VALUE_COLUMNS)
    }
    return (
        hourly.groupBy(*by, *VALUE_COLUMNS)
        .agg(*aliased_exprs(**latest_aggs))
        .selectExpr(*hourly.columns)
    )


def resample_limit_sweep(
    tracks: DataFrame, limits_minutes: Sequence[int] = (10, 20, 30)
) -> DataFrame:
    """Count each individual's resampled hours per limit, also as a fraction of the count at the largest limit."""
    max_limit = max(limits_minutes)
    limits_expr = f"explode(array({comma_join(map(str, limits_minutes))}))"
    within_limit = derive(
        _find_nearest_fixes(tracks, max_limit).united(), limit_minutes=limits_expr
    ).filter(f"{_OFFSET_US} <= limit_minutes * {MINUTE_US}L")
    counts = (
        drop_repeats(within_limit, by=["ind", "limit_minutes"])
        .groupBy("ind", "limit_minutes")
        .agg(
            *aliased_exprs(
                found="count(*)", mean_offset_s=f"avg({_OFFSET_US} / {SECOND_US})"
            )
        )
    )
    sweep_results = derive(
        tracks.select("ind").distinct(), limit_minutes=limits_expr
    ).join(counts, ["ind", "limit_minutes"], "left")
    return sweep_results.selectExpr(
        "ind",
        "limit_minutes",
        "nvl(found, 0) AS n_hours",
        f"nvl(found, 0) / max(if(limit_minutes = {max_limit}, found, NULL)) OVER (PARTITION BY ind) AS kept_share",
        "mean_offset_s",
    )
