"""Night activity: roost arrival and departure times, and roost changes during the night."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import (
    HOUR_US,
    MINUTE_US,
    micros_between,
    night_date,
    shift_timestamp,
)
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.geometry import distance_to, length
from trackframe.functions.solar import SUN_TIMES, with_sun_times
from trackframe.operators.joins import balanced_join
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.selections import filter_by_sun_phase, filter_located
from trackframe.sources.scratch import materialize

NIGHT_KEYS = ["ind", "night"]
SOLAR_MIDNIGHT = "timestamp_seconds((unix_date(night) + 1L) * 86400 - floor(lon * 240))"

# Well above GPS noise, so that an inaccurate fix does not count as a departure.
ROOST_RADIUS_M = 150.0


def _with_night(tracks: DataFrame) -> DataFrame:
    """Return the located fixes with a ``night`` date, based on a noon-to-noon window."""
    return filter_located(tracks).selectExpr(
        "ind", f"{night_date('ts')} AS night", "ts", "x", "y"
    )


def _with_roost(fixes: DataFrame, roosts: DataFrame) -> DataFrame:
    """Inner join fixes to that night's roost, adding its solar ``midnight`` and each fix's distance from it."""
    roost_positions = roosts.selectExpr(
        *NIGHT_KEYS, "struct(x, y) AS roost", f"{SOLAR_MIDNIGHT} AS midnight"
    )
    return derive(
        balanced_join(fixes, roost_positions, NIGHT_KEYS, spread_by=["ts"]),
        from_roost_m=distance_to("roost"),
    )


def estimate_roost_times(
    roosts: DataFrame, tracks: DataFrame, radius_m: float = ROOST_RADIUS_M
) -> DataFrame:
    """Estimate roost arrival and departure times, both as timestamps and in minutes after sunset and sunrise.

    A stay is the run of consecutive fixes within ``radius_m`` of the roost around solar midnight. Arrival is the
    midpoint between the last fix away from the roost and the first fix at it, and departure is estimated the same way.
    The error is half the gap between the two fixes.
    """
    dated_fixes = _with_night(tracks)
    flagged = derive(
        _with_roost(dated_fixes, roosts), away=f"from_roost_m > {double(radius_m)}"
    )
    stay_bounds = flagged.groupBy(NIGHT_KEYS).agg(
        *aliased_exprs(
            before="max(if(away AND ts < midnight, ts, NULL))",
            after="min(if(away AND ts >= midnight, ts, NULL))",
        )
    )
    stays = (
        balanced_join(
            dated_fixes, materialize(stay_bounds), NIGHT_KEYS, spread_by=["ts"]
        )
        .filter("nvl(ts > before, true) AND nvl(ts < after, true)")
        .groupBy(*NIGHT_KEYS, "before", "after")
        .agg(*aliased_exprs(first="min(ts)", last="max(ts)"))
        .join(roosts.select(*NIGHT_KEYS, "lat", "lon"), NIGHT_KEYS)
    )
    events = (
        ("arrival", "before", "first", -12, "sunset_start_s"),
        ("departure", "last", "after", 12, "sunrise_end_s"),
    )
    for event, start_col, end_col, hours_to_noon, sun_time_col in events:
        stays = derive(
            with_sun_times(
                derive(
                    stays, ts=shift_timestamp(SOLAR_MIDNIGHT, hours_to_noon * HOUR_US)
                )
            ),
            **{
                f"{event}_ts": f"timestamp_micros(unix_micros({start_col}) + {micros_between(start_col, end_col)} div 2)",
                f"{event}_sun_min": f"(unix_micros({event}_ts) / 1e6 - {sun_time_col}) / 60",
                f"{event}_error_min": f"{micros_between(start_col, end_col)} / {2 * MINUTE_US}",
            },
        ).drop("ts", start_col, end_col, *SUN_TIMES)
    return stays.drop("lat", "lon")


def detect_night_movements(
    roosts: DataFrame, tracks: DataFrame, radius_m: float = ROOST_RADIUS_M
) -> DataFrame:
    """Flag the roosts where the bird ``moved`` during the night, making a single position unrepresentative.

    ``shift_m`` is the distance between the median positions before and after solar midnight, and is null unless both
    halves of the night have fixes. A large ``nearest_fix_m`` indicates a roost estimate that lies between two sites.
    """
    half_conditions = {"early": "ts < midnight", "late": "ts >= midnight"}
    position_exprs = {
        f"{half}_{axis}": f"if({condition}, {axis}, NULL)"
        for half, condition in half_conditions.items()
        for axis in "xy"
    }
    night_stats = aggregate_quantiles(
        derive(
            _with_roost(_with_night(filter_by_sun_phase(tracks, "night")), roosts),
            **position_exprs,
        ),
        NIGHT_KEYS,
        **{
            f"n_{half}": f"count_if({condition})"
            for half, condition in half_conditions.items()
        },
        nearest_fix_m="min(from_roost_m)",
        **{name: median(name) for name in position_exprs},
    )
    displacement = length("late_x - early_x", "late_y - early_y")
    return derive(
        night_stats, shift_m=displacement, moved=f"shift_m > {double(radius_m)}"
    ).drop(*position_exprs)
