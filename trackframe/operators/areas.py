"""Match tracks to field-mapped polygons to compute presence, visits and habitat use."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from trackframe.functions.calendar import HOUR_US, micros_between, utc_date, utc_year
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.functions.geometry import with_centroid
from trackframe.functions.projection import (
    Projection,
    project,
    unproject,
    is_valid_position,
)
from trackframe.operators.selections import filter_located, with_age_class
from trackframe.operators.sequences import merge_spans, with_position
from trackframe.operators.spatial import (
    AreaIndex,
    has_min_dates_sql,
    find_nearest_site,
    spatial_join,
)
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize

# One bit per fix in a bigint mask, leaving room to add 1 without overflow.
BLOCK_FIXES = 62

HABITAT_NAME = f"nvl(nullif(translate(trim(habitat), '{ascii_uppercase}', '{ascii_lowercase}'), ''), 'unknown')"


def points_in_areas(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each area to the fixes it contains; ``same_year`` flags fixes from the area's year."""
    matches = spatial_join(
        tracks.select("ind", "ts", "x", "y"),
        areas.select("area_id", "area_year", "ring"),
    )
    return matches.selectExpr(
        "area_id", "ind", "ts", f"{utc_year('ts')} <=> area_year AS same_year"
    )


def area_cooccurrence(
    tracks: DataFrame, areas: DataFrame, min_days: int = DEFAULTS.cooccur_min_days
) -> DataFrame:
    """Add each area's count of individuals present on at least ``min_days`` dates, in its own year and overall."""
    visitor_counts = (
        AreaIndex(areas.select("area_id", "area_year", "ring"))
        .dates_present(derive(tracks, year=utc_year("ts")), min_days, by=["year"])
        .groupBy("area_id", "ind")
        .agg(
            *aliased_exprs(
                in_year=has_min_dates_sql(min_days, "year <=> area_year"),
                ever=has_min_dates_sql(min_days),
            )
        )
        .groupBy("area_id")
        .agg(
            *aliased_exprs(
                cooccur_year="count_if(in_year)", cooccur_all="count_if(ever)"
            )
        )
    )
    return areas.join(visitor_counts, "area_id", "left").fillna(
        0, ["cooccur_year", "cooccur_all"]
    )


def area_centroids(
    areas: DataFrame, projection: Projection = DEFAULTS.projection
) -> DataFrame:
    """Compute each polygon's area, and its centroid in both metres and degrees."""
    return unproject(
        with_centroid(areas.select("area_id", "ring"), "ring"), projection
    ).drop("ring")


def area_nearest_site(
    areas: DataFrame, sites: DataFrame, projection: Projection = DEFAULTS.projection
) -> DataFrame:
    """Find the site nearest to each polygon; null if the ring is invalid or no site has a valid position."""
    nearest = find_nearest_site(
        areas, project(sites.filter(is_valid_position()), projection)
    )
    return areas.select("area_id").join(nearest, "area_id", "left")


def area_visits(tracks: DataFrame, areas: DataFrame, max_gap_h: int = 24) -> DataFrame:
    """Sessionize consecutive fixes in an area into visits. A fix outside it or a gap over ``max_gap_h`` ends a visit.

    Overlapping areas produce far more matches than fixes, so matches are never sorted. Instead they are aggregated
    into one bitmask per area and block of consecutive fixes, where a visit is a run of set bits.
    """
    block_keys = ["ind", "block"]
    max_gap_us = max_gap_h * HOUR_US
    numbered = with_position(filter_located(tracks).select("ind", "ts", "x", "y"))
    fixes = derive(
        materialize(numbered),
        block=f"position div {BLOCK_FIXES}",
        bit=f"int(position % {BLOCK_FIXES})",
    )
    within_max_gap = (
        f"i > 0 AND {micros_between('times[i - 1]', 'times[i]')} <= {max_gap_us}"
    )
    block_times = derive(
        fixes.groupBy(block_keys).agg(
            *aliased_exprs(times="sort_array(collect_list(ts))")
        ),
        soon=f"aggregate(sequence(0, size(times) - 1), 0L, (mask, i) -> mask | shiftleft(bigint({within_max_gap}), i))",
    )
    runs = (
        spatial_join(fixes, areas.select("area_id", "ring"))
        .groupBy("area_id", *block_keys)
        .agg(
            *aliased_exprs(
                inside="bit_or(shiftleft(1L, bit))",
                lowest="min(bit)",
                highest="max(bit)",
            )
        )
        .join(block_times, block_keys)
        .transform(
            derive,
            stays="inside & shiftleft(inside, 1) & soon",
            bit="explode(sequence(lowest, highest))",
        )
        .filter("getbit(inside & ~stays, bit) = 1")
        .transform(
            derive,
            __onward="shiftright(stays, bit + 1)",
            n="bit_count(__onward ^ (__onward + 1))",
        )
        .selectExpr(
            "area_id",
            "ind",
            "times[bit] AS first_ts",
            "times[bit + n - 1] AS last_ts",
            "bigint(n) AS n_fixes",
            f"block * {BLOCK_FIXES} + bit AS position",
            f"bit = 0 OR bit + n = {BLOCK_FIXES} AS may_go_on",
        )
    )
    merged_runs = merge_spans(runs.filter("may_go_on"), ["area_id", "ind"], max_gap_us)
    return (
        runs.filter("NOT may_go_on")
        .drop("may_go_on")
        .unionByName(merged_runs)
        .drop("position")
    )


def habitat_use(tracks: DataFrame, areas: DataFrame) -> DataFrame:
    """Count fixes and individuals by habitat, age class and sun phase, with each habitat's share of those fixes.

    A fix counts once for each distinct habitat that contains it, or as ``unmapped`` if it is outside all areas.
    """
    group_keys = ["ind", "age_class", "sunpos"]
    fixes = with_age_class(filter_located(tracks)).select(*group_keys, "ts", "x", "y")
    # A null habitat is a placeholder for "any habitat". Subtracting its count from the total gives the unmapped count.
    mapped_counts = (
        AreaIndex(areas.selectExpr(f"{HABITAT_NAME} AS habitat", "ring"), any_of=True)
        .match(fixes)
        .selectExpr(*group_keys, "ts", "explode(array(habitat, NULL)) AS habitat")
        .groupBy(*group_keys, "habitat")
        .agg(
            *aliased_exprs(
                n="count(DISTINCT ts) * if(habitat IS NULL, -1, 1)", total="0L"
            )
        )
    )
    habitat_counts = (
        mapped_counts.unionByName(
            fixes.groupBy(group_keys).agg(
                *aliased_exprs(n="count(*)", total="count(*)")
            ),
            allowMissingColumns=True,
        )
        .groupBy(*group_keys, *aliased_exprs(habitat="nvl(habitat, 'unmapped')"))
        .agg(*aliased_exprs(n="sum(n)", total="sum(total)"))
        .groupBy("habitat", "age_class", "sunpos")
        .agg(
            *aliased_exprs(
                n_fixes="sum(n)", n_individuals="count_if(n > 0)", total="sum(total)"
            )
        )
    )
    shares = derive(
        habitat_counts,
        fix_share="n_fixes / sum(total) OVER (PARTITION BY age_class, sunpos)",
    )
    return shares.filter("n_fixes > 0").drop("total")


def presence_days(tracks: DataFrame, area_index: AreaIndex) -> DataFrame:
    """Return the first and last fix timestamps per area, individual and date, within the area's own year."""
    fixes = tracks.selectExpr(
        "ind",
        "ts",
        "x",
        "y",
        f"{utc_date('ts')} AS utc_date",
        "year(utc_date) AS area_year",
    )
    matches = area_index.match(fixes, on=["area_year"])
    return matches.groupBy("area_id", "ind", "utc_date").agg(
        *aliased_exprs(first_ts="min(ts)", last_ts="max(ts)")
    )


def area_presence(
    daily_presence: DataFrame, min_days: int = DEFAULTS.cooccur_min_days
) -> DataFrame:
    """Aggregate :func:`presence_days`; ``regular_since`` is the date on which the individual reached ``min_days``."""
    return daily_presence.groupBy("area_id", "ind").agg(
        *aliased_exprs(
            first_ts="min(first_ts)",
            last_ts="max(last_ts)",
            n_days="count(*)",
            regular_since=f"get(sort_array(collect_list(utc_date)), {min_days - 1})",
        )
    )
