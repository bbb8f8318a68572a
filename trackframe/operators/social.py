"""Social network analysis: proximity pairs, association strength and social groups."""

from pyspark.sql import DataFrame

from trackframe.functions.calendar import (
    HOUR_US,
    MINUTE_US,
    SECOND_US,
    micros_between,
    utc_date,
)
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.functions.geometry import distance_between
from trackframe.operators.graphs import connected_components
from trackframe.operators.joins import balanced_join, salted_self_join
from trackframe.operators.selections import filter_located
from trackframe.operators.spatial import PAIRING_WEIGHT, join_within_radius
from trackframe.sources.scratch import materialize

PROXIMITY_RADIUS_M = 25.0
ENCOUNTER_MINUTES = 10
LINK_MIN_DAYS = 3

# Few birds share a place and time, so large grid cells add few comparisons and avoid most cross-cell replication.
MEETING_CELL_RADII = 16

PAIR_KEYS = ("ind_a", "ind_b")

_HOUR_NO = f"(unix_micros(hour_ts) div {HOUR_US})"


def hourly_dyads(hourly: DataFrame, radius: float = PROXIMITY_RADIUS_M) -> DataFrame:
    """Find pairs of individuals within ``radius`` at the same hour, with the time lag between their original fixes."""
    positions = filter_located(hourly).select("hour_ts", "ind", "fix_ts", "x", "y")
    return (
        join_within_radius(
            positions, positions, radius, on=["hour_ts"], cell_radii=MEETING_CELL_RADII
        )
        .filter("a.ind < b.ind")
        .selectExpr(
            "a.ind AS ind_a",
            "b.ind AS ind_b",
            "hour_ts",
            "dist_m",
            f"abs({micros_between('a.fix_ts', 'b.fix_ts')}) / {SECOND_US} AS lag_s",
        )
    )


def time_together(dyads: DataFrame) -> DataFrame:
    """Count the hours and distinct UTC dates on which each pair was together."""
    return dyads.groupBy(*PAIR_KEYS).agg(
        *aliased_exprs(
            hours_together="count(*)",
            days_together=f"count(DISTINCT {utc_date('hour_ts')})",
        )
    )


def dyad_association(dyads: DataFrame, hourly: DataFrame) -> DataFrame:
    """Divide each pair's hours together by ``hours_both``, the number of hours in which both had a position.

    Each individual's tracked hours are encoded as 64-hour bitmasks, which are intersected only for pairs that met.
    """
    masks = materialize(
        filter_located(hourly)
        .groupBy("ind", *aliased_exprs(block=f"shiftright({_HOUR_NO}, 6)"))
        .agg(*aliased_exprs(mask=f"bit_or(shiftleft(1L, int({_HOUR_NO} & 63)))"))
    )
    # balanced_join reads its input twice, so materialize it to avoid recomputing the proximity join.
    pairs = materialize(time_together(dyads))
    with_mask_a = balanced_join(
        pairs, masks.toDF("ind_a", "block", "mask_a"), ["ind_a"], spread_by=["ind_b"]
    )
    with_both_masks = balanced_join(
        with_mask_a,
        masks.toDF("ind_b", "block", "mask_b"),
        ["ind_b", "block"],
        spread_by=["ind_a"],
    )
    overlap = with_both_masks.groupBy(pairs.columns).agg(
        *aliased_exprs(hours_both="sum(bit_count(mask_a & mask_b))")
    )
    return derive(overlap, association="hours_together / hours_both")


def dyad_bouts(dyads: DataFrame) -> DataFrame:
    """Group each pair's consecutive hours together into bouts (gaps and islands)."""
    return (
        derive(
            dyads,
            bout=f"{_HOUR_NO} - row_number() OVER (PARTITION BY ind_a, ind_b ORDER BY hour_ts)",
        )
        .groupBy(*PAIR_KEYS, "bout")
        .agg(
            *aliased_exprs(
                first_hour="min(hour_ts)",
                last_hour="max(hour_ts)",
                n_hours="count(*)",
                mean_dist_m="avg(dist_m)",
            )
        )
        .drop("bout")
    )


def find_social_groups(
    dyads: DataFrame, hourly: DataFrame, min_days: int = LINK_MIN_DAYS
) -> DataFrame:
    """Link pairs that met on at least ``min_days`` dates, and label each connected component with its lowest id."""
    edges = materialize(
        time_together(dyads)
        .filter(f"days_together >= {min_days}")
        .selectExpr("ind_a AS src", "ind_b AS dst")
    )
    degrees = edges.selectExpr("explode(array(src, dst)) AS ind").groupBy("ind").count()
    members = materialize(
        filter_located(hourly)
        .select("ind")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "ind"), "ind", "left"
        )
        .join(degrees, "ind", "left")
        .selectExpr(
            "ind", "nvl(component, ind) AS group_ind", "nvl(count, 0) AS n_links"
        )
    )
    group_sizes = members.groupBy("group_ind").agg(
        *aliased_exprs(group_size="count(*)")
    )
    return balanced_join(members, group_sizes, ["group_ind"], spread_by=["ind"]).select(
        "ind", "group_ind", "group_size", "n_links"
    )


def encounters(
    tracks: DataFrame,
    among: str = "true",
    radius: float = PROXIMITY_RADIUS_M,
    minutes: int = ENCOUNTER_MINUTES,
) -> DataFrame:
    """Find pairs of fixes from different individuals within ``radius`` metres and ``minutes`` of each other.

    Only pairs in which at least one fix satisfies the SQL predicate ``among`` are returned.

    Each fix is replicated to the space-time grid cells within tolerance in the positive direction of each axis. Two
    nearby fixes therefore share the cell of their larger ``x``, ``y`` and ``ts``, and only that cell emits the pair.
    """
    tolerance_us = minutes * MINUTE_US
    cell_size = double(MEETING_CELL_RADII * radius)
    space_bucket = f"floor(({{}}) / {cell_size})".format
    time_bucket = f"({{}}) div {4 * tolerance_us}".format
    padded_radius = double(radius * 1.000001)
    axes = {
        "_col": (space_bucket, "x", padded_radius),
        "_row": (space_bucket, "y", padded_radius),
        "_period": (time_bucket, "us", tolerance_us),
    }
    fixes = filter_located(tracks).selectExpr(
        f"struct(ind, unix_micros(ts) AS us, x, y, ({among}) AS is_wanted) AS fix"
    )
    for name, (bucket, axis, tolerance) in axes.items():
        fixes = derive(
            fixes,
            **{
                name: f"explode(sequence({bucket(f'fix.{axis}')}, {bucket(f'fix.{axis} + {tolerance}')}))"
            },
        )
    dedup_conditions = (
        f"{name} = {bucket(f'greatest(a.{axis}, b.{axis})')}"
        for name, (bucket, axis, _) in axes.items()
    )
    return (
        salted_self_join(
            fixes,
            list(axes),
            "fix",
            spread_by=["fix.ind", "fix.us"],
            weight=PAIRING_WEIGHT,
        )
        .filter(
            f"abs(a.us - b.us) <= {tolerance_us} AND a.ind < b.ind AND (a.is_wanted OR b.is_wanted)"
        )
        .filter(" AND ".join(dedup_conditions))
        .selectExpr(
            *(
                "a.ind AS ind_a",
                "timestamp_micros(a.us) AS ts_a",
                "b.ind AS ind_b",
                "timestamp_micros(b.us) AS ts_b",
            ),
            f"{distance_between('a', 'b')} AS dist_m",
        )
        .filter(f"dist_m <= {double(radius)}")
    )
