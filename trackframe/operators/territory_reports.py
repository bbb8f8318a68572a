"""Reports for reviewing inferred territories: occupancy, location and owner dispersal."""

from pyspark.sql import DataFrame

from trackframe.functions import geometry
from trackframe.functions.calendar import (
    DAY_US,
    micros_between,
    month_start,
    utc_date,
    utc_year,
)
from trackframe.functions.expressions import (
    derive,
    double,
    with_pushdown_barrier,
    aliased_exprs,
)
from trackframe.functions.projection import Projection, project, unproject
from trackframe.operators.joins import balanced_join
from trackframe.operators.selections import filter_located
from trackframe.operators.spatial import AreaIndex, find_overlapping_boxes
from trackframe.settings import DEFAULTS, Settings

# Floating-point tolerances for hulls that only touch and for roosts that lie on a hull's border.
MIN_OVERLAP_M2 = 0.01
BORDER_TOLERANCE_M = 0.001

_PHASES = ("day", "twilight", "night")

_TENURE_SQL = """CASE
    WHEN n_owner_tracked = 0 THEN 'unknown'
    WHEN n_owner_fixes > 0 THEN if(n_visitors > 0, 'shared', 'exclusive')
    ELSE if(n_visitors > 0, 'taken', 'vacant')
END"""


def days_since_first(night_fixes: DataFrame, time_col: str = "shifted_ts") -> DataFrame:
    """Add the number of whole 24-hour periods since the individual's first fix."""
    first_times = night_fixes.groupBy("ind").agg(
        *aliased_exprs(_first=f"min({time_col})")
    )
    joined = balanced_join(night_fixes, first_times, ["ind"], spread_by=[time_col])
    return derive(
        joined,
        days_since_first=f"int({micros_between('_first', time_col)} div {DAY_US})",
    ).drop("_first")


def label_points(
    night_fixes: DataFrame, candidates: DataFrame, time_col: str = "shifted_ts"
) -> DataFrame:
    """Add the ``area_rank`` of each of the individual's own areas that contains the fix, or null if none does."""
    fix_keys = ["ind", time_col]
    area_index = AreaIndex(candidates.select("ind", "area_rank", "hull"), "hull")
    matches = area_index.match(
        night_fixes.select(*fix_keys, "x", "y"), on=["ind"], spread_by=[time_col]
    )
    return night_fixes.join(matches.select(*fix_keys, "area_rank"), fix_keys, "left")


def _build_candidate_index(candidates: DataFrame) -> AreaIndex:
    return AreaIndex(
        candidates.selectExpr("ind AS owner_ind", "area_rank", "area_year", "hull"),
        "hull",
    )


def _with_year(season: DataFrame) -> DataFrame:
    return season.selectExpr(
        "ind", "ts", "sunpos", "x", "y", f"{utc_year('ts')} AS area_year"
    )


def join_fixes_to_candidates(season: DataFrame, candidates: DataFrame) -> DataFrame:
    """Spatially join each area, keyed by ``owner_ind`` and ``area_rank``, to all fixes inside it in its year."""
    matches = _build_candidate_index(candidates).match(
        _with_year(season), on=["area_year"]
    )
    return matches.select("owner_ind", "area_rank", "ind", "ts", "sunpos")


def filter_visitor_fixes(matches: DataFrame) -> DataFrame:
    """Keep the matched fixes of individuals other than the area's owner."""
    return matches.filter("ind != owner_ind")


def visitor_counts(season: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count fix matches and distinct areas visited per owner and individual, within each area's year."""
    grouped = (
        _build_candidate_index(candidates)
        .tally(_with_year(season), on=["area_year"])
        .groupBy("owner_ind", "ind")
    )
    return grouped.agg(
        *aliased_exprs(n_matches="sum(n_fixes)", n_areas="count(DISTINCT area_rank)")
    )


def visitor_timeline(season: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each individual's fixes in each area by month of the area's year, in total and by sun phase.

    The owner is included. The sun phase counts distinguish daytime visitors from birds that roost in the area.
    """
    visits = derive(
        _with_year(season),
        visit=f"struct(ind, {month_start(utc_date('ts'))} AS month_start, sunpos)",
    )
    phase_aggs = {
        f"n_{phase}": f"sum(if(visit.sunpos = '{phase}', n_fixes, 0))"
        for phase in _PHASES
    }
    return (
        _build_candidate_index(candidates)
        .tally(visits, on=["area_year"], by=["visit"])
        .groupBy("owner_ind", "area_rank", "visit.ind", "visit.month_start")
        .agg(*aliased_exprs(n_fixes="sum(n_fixes)", **phase_aggs))
    )


def territory_tenure(season: DataFrame, candidates: DataFrame) -> DataFrame:
    """Classify each area's occupancy for each month of its year in which the owner was tracked or anyone was inside.

    ``tenure`` is ``exclusive`` or ``shared`` if the owner was present, ``vacant`` or ``taken`` if it was located only
    elsewhere, and ``unknown`` if it was not located at all. ``n_owner_tracked`` counts its located fixes anywhere.
    ``main_visitor`` is the visitor with the most fixes inside, with ties broken by name. Months are classified
    independently, so an area can be ``taken`` before its owner first arrives.
    """
    month_keys = ["owner_ind", "area_rank", "month_start"]
    occupancy = (
        visitor_timeline(season, candidates)
        .groupBy(month_keys)
        .agg(
            *aliased_exprs(
                n_owner_fixes="sum(if(ind = owner_ind, n_fixes, 0))",
                n_visitor_fixes="sum(if(ind = owner_ind, 0, n_fixes))",
                n_visitors="count_if(ind != owner_ind)",
                main_visitor="min(if(ind = owner_ind, NULL, struct(-n_fixes, ind))).ind",
            )
        )
    )
    owner_fix_counts = (
        filter_located(season)
        .groupBy(
            "ind",
            *aliased_exprs(
                area_year=utc_year("ts"), month_start=month_start(utc_date("ts"))
            ),
        )
        .count()
        .join(candidates.select("ind", "area_year", "area_rank"), ["ind", "area_year"])
        .selectExpr(
            "ind AS owner_ind", "area_rank", "month_start", "count AS n_owner_tracked"
        )
    )
    return derive(
        owner_fix_counts.join(occupancy, month_keys, "full").fillna(0),
        tenure=_TENURE_SQL,
    )


def find_mutual_visits(counts: DataFrame) -> DataFrame:
    """Find the pairs of juveniles in :func:`visitor_counts` output that were recorded in each other's areas.

    ``reciprocity`` is the ratio of the smaller count to the larger. It is near 1 for siblings that share a territory,
    and near 0 when visits are mostly one-directional.
    """
    pairs = counts.filter("ind != owner_ind").groupBy(
        *aliased_exprs(ind_a="least(ind, owner_ind)", ind_b="greatest(ind, owner_ind)")
    )
    mutual_pairs = pairs.agg(
        *aliased_exprs(
            n_a_at_b="sum(if(ind < owner_ind, n_matches, 0))",
            n_b_at_a="sum(if(ind > owner_ind, n_matches, 0))",
        )
    ).filter("n_a_at_b > 0 AND n_b_at_a > 0")
    return derive(
        mutual_pairs,
        reciprocity="least(n_a_at_b, n_b_at_a) / greatest(n_a_at_b, n_b_at_a)",
    )


def candidate_review(
    candidates: DataFrame, night_fixes: DataFrame, season: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Summarize owner roosting, owner daytime use and visitor activity for each candidate area.

    ``n_day``, ``n_twilight`` and ``n_night`` count the owner's first-year fixes inside the area across all months.
    ``day_share`` is the fraction of its first-year daylight fixes that fall inside. Visitors are other individuals
    recorded there during the season of the area's year.
    """
    area_keys = ["owner_ind", "area_rank"]
    area_index = _build_candidate_index(candidates)
    night_stats = (
        area_index.match(
            days_since_first(night_fixes).withColumnRenamed("ind", "owner_ind"),
            ["owner_ind"],
            ["shifted_ts"],
        )
        .groupBy(area_keys)
        .agg(
            *aliased_exprs(
                n_night_fixes="count(*)",
                first_day="min(days_since_first)",
                last_day="max(days_since_first)",
            )
        )
    )
    juvenile_fixes = (
        filter_located(tracks)
        .filter("age = 0")
        .selectExpr("ind AS owner_ind", "ts", "sunpos", "x", "y")
    )
    phase_aggs = {f"n_{phase}": f"count_if(sunpos = '{phase}')" for phase in _PHASES}
    phase_counts = (
        area_index.match(juvenile_fixes, ["owner_ind"], ["ts"])
        .groupBy(area_keys)
        .agg(*aliased_exprs(**phase_aggs))
    )
    daylight_counts = juvenile_fixes.groupBy("owner_ind").agg(
        *aliased_exprs(n_daylight=phase_aggs["n_day"])
    )
    visitor_stats = _aggregate_visitors(area_index, season)
    review = candidates.selectExpr("ind AS owner_ind", "area_rank", "cooccur").join(
        night_stats, area_keys, "left"
    )
    review = review.join(phase_counts, area_keys, "left").join(
        daylight_counts, "owner_ind", "left"
    )
    review = derive(review, day_share="try_divide(nvl(n_day, 0), n_daylight)").join(
        visitor_stats, area_keys, "left"
    )
    count_cols = [name for name in review.columns if name.startswith("n_")]
    return (
        review.fillna(0, count_cols)
        .drop("n_daylight")
        .withColumnRenamed("owner_ind", "ind")
    )


def _aggregate_visitors(areas: AreaIndex, season: DataFrame) -> DataFrame:
    """Compute visitor statistics per area by counting all fixes by individual and by date, then removing the owner's."""
    area_keys = ["owner_ind", "area_rank"]
    fixes = derive(_with_year(season), date=utc_date("ts"))
    fix_counts = areas.tally(fixes, on=["area_year"], by=["ind", "date"]).filter(
        "ind IS DISTINCT FROM owner_ind"
    )
    owner_fixes = areas.match(
        fixes.withColumnRenamed("ind", "owner_ind"), ["owner_ind", "area_year"], ["ts"]
    )
    agg_exprs = aliased_exprs(
        n_visitor_fixes="sum(nvl2(ind, n_fixes, 0))",
        n_visitors="count(ind)",
        n_visitor_days="count(date)",
    )
    return (
        fix_counts.unionByName(
            owner_fixes.selectExpr(*area_keys, "date", "-1L AS n_fixes"),
            allowMissingColumns=True,
        )
        .groupBy(*area_keys, "ind", "date")
        .agg(*aliased_exprs(n_fixes="sum(n_fixes)"))
        .filter("n_fixes > 0")
        .groupBy(area_keys)
        .agg(*agg_exprs)
    )


def count_candidates(night_fixes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count each juvenile's night fixes, candidate areas, and candidate areas with exactly one regular user."""
    fix_counts = night_fixes.groupBy("ind").agg(
        *aliased_exprs(n_night_fixes="count(*)")
    )
    area_counts = candidates.groupBy("ind").agg(
        *aliased_exprs(n_candidates="count(*)", n_exclusive="count_if(cooccur = 1)")
    )
    return fix_counts.join(area_counts, "ind", "left").fillna(0)


def distance_to_site(
    areas: DataFrame,
    lon: float = DEFAULTS.capture_lon,
    lat: float = DEFAULTS.capture_lat,
    projection: Projection = DEFAULTS.projection,
) -> DataFrame:
    """Add ``dist_m`` from a site to the nearest point of each ``hull``; 0 if the site is inside."""
    with_site = project(
        areas.selectExpr(
            "struct(*) AS area", f"{double(lon)} AS lon", f"{double(lat)} AS lat"
        ),
        projection,
    )
    return with_site.selectExpr(
        "area.*",
        f"{geometry.distance_to_ring(geometry.edges('area.hull'), 'x', 'y')} AS dist_m",
    )


def build_territory_report(
    territories: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each territory's centroid in degrees and the territory's distance from the capture site."""
    return (
        territories.select("ind", "area_year", "hull")
        .transform(
            distance_to_site,
            settings.capture_lon,
            settings.capture_lat,
            settings.projection,
        )
        .transform(geometry.with_centroid)
        .transform(unproject, settings.projection)
        .select("ind", "area_year", "lon", "lat", "dist_m")
    )


def estimate_distance_density(
    report: DataFrame, bw_adjust: float = 1.0, n_points: int = 200
) -> DataFrame:
    """Estimate a Gaussian kernel density of ``dist_m`` in kilometres, with Scott's bandwidth, truncated at 0.

    The result is empty if there are fewer than two distinct distances. ``report`` is evaluated twice.
    """
    distances = report.selectExpr("dist_m / 1000 AS km")
    n, min_km, max_km, stddev_km = distances.selectExpr(
        "count(km)", "min(km)", "max(km)", "stddev_samp(km)"
    ).first()
    if n < 2 or min_km == max_km:
        return distances.limit(0).selectExpr(
            "0 AS point_no", "km AS dist_km", "km AS density"
        )
    bandwidth = bw_adjust * stddev_km * n**-0.2
    start = max(min_km - 3 * bandwidth, 0)
    end = max_km + 3 * bandwidth
    kernels = derive(
        distances, point_no=f"explode(sequence(0, {n_points - 1}))"
    ).transform(
        derive,
        dist_km=f"{double(start)} + point_no * {double((end - start) / (n_points - 1))}",
        z=f"(dist_km - km) / {double(bandwidth)}",
    )
    density = f"avg(exp(-z * z / 2)) / ({double(bandwidth)} * sqrt(2 * pi()))"
    return kernels.groupBy("point_no", "dist_km").agg(*aliased_exprs(density=density))


def territory_overlaps(territories: DataFrame) -> DataFrame:
    """Return overlapping territory pairs with their intersection area and intersection over union."""
    polygons = territories.filter("size(hull) > 2").select(
        "ind", "area_year", "area_m2", "hull"
    )
    intersections = derive(
        find_overlapping_boxes(polygons, "ind", "hull"),
        __common=geometry.intersection("a.hull", "b.hull"),
        overlap_m2=f"least(if(size(__common) > 2, {geometry.area('__common')}, 0D), a.area_m2, b.area_m2)",
    )
    return (
        with_pushdown_barrier(intersections, "overlap_m2")
        .filter(f"overlap_m2 > {double(MIN_OVERLAP_M2)}")
        .selectExpr(
            "a.ind AS ind_a",
            "b.ind AS ind_b",
            "a.area_year = b.area_year AS same_year",
            "overlap_m2",
            "overlap_m2 / (a.area_m2 + b.area_m2 - overlap_m2) AS overlap_share",
        )
    )


def compute_natal_dispersal(
    territories: DataFrame, roosts: DataFrame, buffer_m: float = DEFAULTS.cluster_dist_m
) -> DataFrame:
    """Aggregate each bird's roost-to-territory distance by month, and count the nights within ``buffer_m``."""
    territory_edges = territories.selectExpr(
        "ind", f"{geometry.edges('hull')} AS edges"
    )
    roost_distances = derive(
        roosts.select("ind", "night", "x", "y").join(territory_edges, "ind"),
        __dist_m=geometry.distance_to_ring("edges", "x", "y"),
        dist_m=f"if(__dist_m <= {double(BORDER_TOLERANCE_M)}, 0D, __dist_m)",
        at_home=f"dist_m <= {double(buffer_m)}",
    )
    return roost_distances.groupBy(
        "ind", *aliased_exprs(month_start=month_start("night"))
    ).agg(
        *aliased_exprs(
            n_nights="count(*)",
            n_home="count_if(at_home)",
            last_home_night="max(if(at_home, night, NULL))",
            median_dist_m="median(dist_m)",
            max_dist_m="max(dist_m)",
        )
    )
