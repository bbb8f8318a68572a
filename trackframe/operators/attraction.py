"""Distinguish social attraction between two birds from shared use of the same sites at the same time of day."""

from pyspark.sql import DataFrame

from trackframe.functions import geometry
from trackframe.functions.calendar import DAY_US, month_start, utc_date
from trackframe.functions.expressions import derive, double, aliased_exprs
from trackframe.operators.joins import balanced_join
from trackframe.operators.selections import filter_located
from trackframe.operators.social import PAIR_KEYS, PROXIMITY_RADIUS_M, hourly_dyads
from trackframe.sources.scratch import materialize


def dyad_attraction(hourly: DataFrame, radius: float = PROXIMITY_RADIUS_M) -> DataFrame:
    """Compare each observed pair's ``hours_together`` with a null model's ``expected_hours`` and ``sd_hours``.

    The null model permutes one bird's positions across the days of a month on which both were located at the same
    hour. This preserves site preferences by season and time of day, and removes only synchrony. ``attraction`` is the
    observed-to-expected ratio: 1 for birds that share a roost every night, and higher for birds that move together.

    No random sampling is needed. The mean and variance over all permutations follow from the day-by-day matrix of
    positions within ``radius`` (Hoeffding, 1951). Values are integers until the final division, so a variance of 0 is
    exact. Each matrix is at most 31 x 31 and is computed only for pairs with at least one encounter.
    """
    date_expr = utc_date("hour_ts")
    positions = derive(
        filter_located(hourly).filter("hour_ts IS NOT NULL"),
        month=month_start(date_expr),
    )
    routines = (
        positions.repartition("ind", "month")
        .groupBy(
            "ind", "month", *aliased_exprs(time=f"pmod(unix_micros(hour_ts), {DAY_US})")
        )
        .agg(
            *aliased_exprs(
                days=f"bit_or(shiftleft(1L, day({date_expr})))",
                places=f"collect_list(struct(day({date_expr}) AS day, x, y))",
            )
        )
    )
    # Pack routines into one row per individual and month for the shuffle; compute bounding boxes only after the joins.
    routines_by_time = (
        "map_from_entries(collect_list(struct(time, struct(days, places))))"
    )
    monthly_routines = materialize(
        routines.groupBy("ind", "month").agg(*aliased_exprs(routines=routines_by_time))
    )

    pairs = materialize(
        hourly_dyads(hourly, radius)
        .groupBy(*PAIR_KEYS)
        .agg(*aliased_exprs(hours_together="count(*)"))
    )
    joined_a = balanced_join(
        _common_months(pairs, positions),
        monthly_routines.toDF("ind_a", "month", "a"),
        ["ind_a", "month"],
        spread_by=["ind_b"],
    )
    common_days_struct = "struct(r.days AS days, filter(r.places, p -> getbit(common_days, p.day) = 1) AS places)"
    pruned_routines = f"transform_values(map_filter(a, (t, r) -> r.days & common_days != 0), (t, r) -> {common_days_struct})"
    joined_both = balanced_join(
        derive(joined_a, a=pruned_routines),
        monthly_routines.toDF("ind_b", "month", "b"),
        ["ind_b", "month"],
        spread_by=["ind_a"],
    )
    zipped_routines = "map_values(map_zip_with(a, b, (t, own, other) -> struct(own AS a, other AS b)))"
    with_bbox_gap = derive(
        joined_both.selectExpr(
            *pairs.columns,
            f"inline(filter({zipped_routines}, r -> r.a.days & r.b.days != 0))",
        ),
        __a=geometry.bounds("a.places"),
        __b=geometry.bounds("b.places"),
        gap="greatest(__a.west - __b.east, __b.west - __a.east, __a.south - __b.north, __b.south - __a.north)",
    )
    moments = _with_permutation_moments(
        with_bbox_gap.filter(f"gap <= {double(radius)}"), radius
    )
    expected = moments.groupBy(pairs.columns).agg(
        *aliased_exprs(expected_hours="sum(mean)", sd_hours="sqrt(sum(variance))")
    )
    return derive(expected, attraction="hours_together / expected_hours")


def _common_months(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Return a row per pair and ``month`` with dates on which both were located, as the bitmask ``common_days``."""
    day_mask_expr = f"bit_or(shiftleft(1L, day({utc_date('hour_ts')})))"
    tracked_days = materialize(
        positions.groupBy("ind", "month").agg(*aliased_exprs(days=day_mask_expr))
    )
    joined_a = balanced_join(
        pairs,
        tracked_days.toDF("ind_a", "month", "days_a"),
        ["ind_a"],
        spread_by=["ind_b"],
    )
    joined_both = balanced_join(
        joined_a,
        tracked_days.toDF("ind_b", "month", "days_b"),
        ["ind_b", "month"],
        spread_by=["ind_a"],
    )
    pair_months = joined_both.selectExpr(
        *pairs.columns, "month", "days_a & days_b AS common_days"
    )
    return materialize(pair_months.filter("common_days != 0"))


def _with_permutation_moments(routines: DataFrame, radius: float) -> DataFrame:
    """Add the encounter count's ``mean`` and ``variance`` for routines ``a`` and ``b`` over ``n`` common days."""

    def encounter_counts_expr(points: str, other_points: str) -> str:
        return f"transform({points}, p -> size(filter({other_points}, q -> {geometry.distance_between('p', 'q')} <= {radius_expr})))"

    radius_expr = double(radius)
    common_day_positions = derive(
        routines,
        own="filter(a.places, p -> getbit(b.days, p.day) = 1)",
        other="filter(b.places, p -> getbit(a.days, p.day) = 1)",
    )
    return derive(
        common_day_positions,
        n="bit_count(a.days & b.days)",
        margins=f"concat({encounter_counts_expr('own', 'other')}, {encounter_counts_expr('other', 'own')})",
        total=f"{geometry.total('margins')} / 2",
        squares=geometry.total("transform(margins, count -> count * count)"),
        mean="total / n",
        variance="if(n = 1, 0D, (n * n * total - n * squares + total * total) / (n * n * (n - 1)))",
    )
