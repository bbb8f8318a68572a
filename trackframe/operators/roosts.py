"""Nightly roost locations, communal roosting, roost shifts and commute distances."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import night_date, utc_date
from trackframe.functions.expressions import derive, double
from trackframe.functions.geometry import distance_to
from trackframe.functions.projection import Projection, project
from trackframe.operators.crowds import count_neighbours
from trackframe.operators.joins import balanced_join
from trackframe.operators.quantiles import aggregate_quantiles, median
from trackframe.operators.selections import filter_by_sun_phase
from trackframe.settings import DEFAULTS

NIGHT_WINDOW = "(PARTITION BY ind ORDER BY night)"


def night_roosts(
    tracks: DataFrame, projection: Projection = DEFAULTS.projection
) -> DataFrame:
    """Estimate each night's roost as the median fix position, with the fix count and standard distance in metres.

    The median is robust to outliers. Individuals without a cohort are excluded.
    """
    # Merging partial variances can leave a rounding error where identical positions should give exactly 0.
    std_expr = "if(count(*) > 1 AND min(x) = max(x) AND min(y) = max(y), 0D, sqrt(var_samp(x) + var_samp(y)))"
    fixes = derive(
        filter_by_sun_phase(tracks, "night").filter("cohort IS NOT NULL"),
        night=night_date("ts"),
    )
    roosts = aggregate_quantiles(
        fixes,
        ["ind", "night", "cohort"],
        lat=median("lat"),
        lon=median("lon"),
        n="count(*)",
        std_m=std_expr,
    )
    result = roosts.selectExpr(
        "cohort", "ind", "night", "lat", "lon", "'night' AS sunpos", "n", "std_m"
    )
    return project(result, projection)


def same_night_roost_mates(
    roosts: DataFrame, radius: float = DEFAULTS.communal_radius_m
) -> DataFrame:
    """For each roost, count the other individuals within ``radius`` on the same night and identify the nearest."""
    neighbours = count_neighbours(roosts, radius, by=["night"])
    return neighbours.selectExpr(
        "ind", "night", "n_near AS n_mates", "nearest AS nearest_ind", "nearest_m"
    )


def roost_shifts(
    roosts: DataFrame, max_shift_m: float = DEFAULTS.cluster_dist_m
) -> DataFrame:
    """Compute the distance from the previous roost, and sessionise consecutive nights at one location into stays."""
    moves = derive(
        roosts, before=f"lag(struct(night, x, y)) OVER {NIGHT_WINDOW}"
    ).selectExpr(
        "ind",
        "night",
        "datediff(night, before.night) AS gap_nights",
        f"{distance_to('before')} AS shift_m",
    )
    is_same_stay = f"gap_nights = 1 AND shift_m <= {double(max_shift_m)}"
    stays = derive(
        moves, stay_no=f"int(sum(if({is_same_stay}, 0, 1)) OVER {NIGHT_WINDOW})"
    )
    return derive(stays, stay_nights="count(*) OVER (PARTITION BY ind, stay_no)")


def roost_commutes(roosts: DataFrame, tracks: DataFrame) -> DataFrame:
    """Summarise the distances from each roost to the next day's daylight fixes."""
    day_fixes = filter_by_sun_phase(tracks, "day").selectExpr(
        "ind", f"date_sub({utc_date('ts')}, 1) AS night", "ts", "x", "y"
    )
    origins = roosts.selectExpr("ind", "night", "struct(x, y) AS roost")
    return aggregate_quantiles(
        derive(
            balanced_join(day_fixes, origins, ["ind", "night"], spread_by=["ts"]),
            dist_m=distance_to("roost"),
        ),
        ["ind", "night"],
        n_day_fixes="count(*)",
        median_dist_m=median("dist_m"),
        max_dist_m="max(dist_m)",
        farthest_ts="min(struct(-dist_m, ts)).ts",
    )
