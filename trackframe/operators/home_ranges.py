"""Home range estimation: the area that an individual uses over a year or a lifetime."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from trackframe.functions.calendar import life_year, utc_date
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.geometry import area, length
from trackframe.kernels.surfaces import KERNEL_RADIUS, TILE_SIDE, density_levels
from trackframe.operators.hulls import aggregate_hulls
from trackframe.operators.joins import balanced_join
from trackframe.operators.quantiles import aggregate_quantiles, median, percentile
from trackframe.operators.selections import filter_located
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize

LIFE_YEAR_KEYS = ("ind", "life_year")

CORE_SHARE = 0.5
HOME_SHARE = 0.95


def flag_central_fixes(
    tracks: DataFrame, percent: int = 95, age_cutoff: str = DEFAULTS.age_cutoff
) -> DataFrame:
    """Flag as ``kept`` the ``percent`` of located fixes nearest the median of each individual and ``life_year``."""
    fixes = filter_located(tracks).selectExpr(
        "ind", f"{life_year(utc_date('ts'), age_cutoff)} AS life_year", "ts", "x", "y"
    )

    def with_centre_distance(centres: DataFrame) -> DataFrame:
        joined = balanced_join(
            fixes, materialize(centres), LIFE_YEAR_KEYS, spread_by=["ts"]
        )
        return derive(joined, dist_m=length("x - centre_x", "y - centre_y"))

    centres = aggregate_quantiles(
        fixes, LIFE_YEAR_KEYS, centre_x=median("x"), centre_y=median("y")
    )
    thresholds = aggregate_quantiles(
        with_centre_distance(centres),
        centres.columns,
        limit_m=percentile("dist_m", percent),
    )
    return with_centre_distance(thresholds).selectExpr(
        *LIFE_YEAR_KEYS, "ts", "x", "y", "dist_m <= limit_m AS kept"
    )


def home_range_polygons(
    tracks: DataFrame, percent: int = 95, age_cutoff: str = DEFAULTS.age_cutoff
) -> DataFrame:
    """Compute the minimum convex polygon of the ``percent`` of fixes nearest the median, per individual and life year."""
    flagged = flag_central_fixes(tracks, percent, age_cutoff).drop("ts")
    hull_conditions = {"hull": "kept", "full_hull": "true"}
    hulls = aggregate_hulls(
        flagged,
        LIFE_YEAR_KEYS,
        hull_conditions,
        large_groups=True,
        n_fixes="count(*)",
        n_kept="count_if(kept)",
    )
    return hulls.selectExpr(
        *LIFE_YEAR_KEYS,
        "n_fixes",
        "n_kept",
        f"{area('hull')} AS area_m2",
        f"{area('full_hull')} AS full_area_m2",
        "hull",
    )


def kernel_home_range(hourly: DataFrame, bandwidth_m: float = 100.0) -> DataFrame:
    """Compute the smallest areas that contain 50% and 95% of each individual's Gaussian kernel density estimate.

    The density is evaluated per tile, and only near positions. Each tile yields its area and mass at each density
    level, and the levels are then accumulated in descending order of density.
    """
    points = filter_located(hourly).selectExpr(
        "ind", f"x / {double(bandwidth_m)} AS x", f"y / {double(bandwidth_m)} AS y"
    )
    tile_size, tiled = double(TILE_SIDE), points
    for axis in "xy":
        first_tile, last_tile = (
            f"floor(({axis} + {double(margin)}) / {tile_size})"
            for margin in (-KERNEL_RADIUS, KERNEL_RADIUS)
        )
        tiled = tiled.selectExpr(
            "*", f"explode(sequence({first_tile}, {last_tile})) AS tile_{axis}"
        )
    density_udf = arrow_udf(
        density_levels, "array<struct<level: bigint, area: double, mass: double>>"
    )
    levels = (
        tiled.groupBy("ind", "tile_x", "tile_y")
        .agg(
            *aliased_exprs(
                points=f"collect_list(struct(x - tile_x * {tile_size} AS x, y - tile_y * {tile_size} AS y))"
            )
        )
        .select("ind", inline(density_udf("points")))
        .groupBy("ind", "level")
        .agg(
            *aliased_exprs(
                area_m2=f"sum(area) * {double(bandwidth_m**2)}", mass="sum(mass)"
            )
        )
        .transform(
            derive,
            denser_mass="sum(mass) OVER (PARTITION BY ind ORDER BY level DESC) - mass",
        )
    )

    def isopleth_area_expr(mass_fraction: float) -> str:
        return f"sum(area_m2 * least(greatest(({double(mass_fraction)} * n_hours - denser_mass) / mass, 0), 1))"

    return (
        levels.join(
            points.groupBy("ind").agg(*aliased_exprs(n_hours="count(*)")), "ind"
        )
        .groupBy("ind", "n_hours")
        .agg(
            *aliased_exprs(
                core_m2=isopleth_area_expr(CORE_SHARE),
                home_m2=isopleth_area_expr(HOME_SHARE),
            )
        )
    )
