"""Daytime stop detection without predefined polygons, and clustering of stops into recurring sites."""

from functools import partial

from pyspark.sql import DataFrame

from trackframe.functions.calendar import (
    DAY_US,
    HOUR_US,
    MINUTE_US,
    floor_micros,
    micros_between,
    utc_date,
)
from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.functions.projection import Projection, unproject
from trackframe.kernels.anchors import mark_anchors
from trackframe.operators.areas import HABITAT_NAME
from trackframe.operators.clustering import dbscan
from trackframe.operators.selections import filter_by_sun_phase, filter_located
from trackframe.operators.spatial import AreaIndex
from trackframe.settings import DEFAULTS
from trackframe.sources.scratch import materialize


def detect_daytime_stops(
    tracks: DataFrame, radius_m: float = 30.0, min_minutes: int = 15
) -> DataFrame:
    """Return runs of daylight fixes that stay within ``radius_m`` of their first fix for at least ``min_minutes``.

    Runs do not span UTC dates, and the first fix outside the radius starts the next run. Fixes are partitioned by
    individual and day and streamed in batches, so neither a long track nor a dense day is held in memory.
    """
    fixes = filter_located(filter_by_sun_phase(tracks, "day")).selectExpr(
        "ind",
        f"{floor_micros('unix_micros(ts)', DAY_US)} AS day",
        "unix_micros(ts) AS micros",
        "x",
        "y",
    )
    return (
        fixes.repartition("ind", "day")
        .sortWithinPartitions("ind", "micros")
        .mapInArrow(
            partial(mark_anchors, radius=radius_m),
            f"{fixes.schema.toDDL()}, anchor bigint",
        )
        .groupBy("ind", "anchor")
        .agg(
            *aliased_exprs(
                last="max(micros)", n_fixes="count(*)", x="avg(x)", y="avg(y)"
            )
        )
        .filter(f"last - anchor >= {min_minutes * MINUTE_US}")
        .selectExpr(
            "ind",
            "timestamp_micros(anchor) AS first_ts",
            "timestamp_micros(last) AS last_ts",
            "n_fixes",
            "x",
            "y",
        )
    )


def with_stop_sites(
    stops: DataFrame,
    eps: float = DEFAULTS.cluster_dist_m,
    min_samples: int = DEFAULTS.cluster_min_days,
) -> DataFrame:
    """Cluster stops across all individuals with DBSCAN and add the cluster label as ``site_no`` (-1 for noise)."""
    clustered = dbscan(materialize(stops), eps, min_samples, order=["ind", "first_ts"])
    return clustered.selectExpr(*stops.columns, "c AS site_no")


def summarize_stop_sites(
    stops: DataFrame, projection: Projection = DEFAULTS.projection
) -> DataFrame:
    """Return the location and usage statistics of each site from :func:`with_stop_sites`.

    The location is the mean position of the site's stops. ``main_user`` is the individual that spent the most time
    there, with ties broken by name. ``main_share`` is its fraction of ``hours``: near 1 at a site used by one bird,
    and low at a communal site.
    """
    usage_by_individual = (
        _with_time_columns(stops)
        .filter("site_no >= 0")
        .groupBy("site_no", "ind")
        .agg(
            *aliased_exprs(
                n="count(*)",
                days="size(collect_set(date))",
                micros="sum(micros)",
                sum_x="sum(x)",
                sum_y="sum(y)",
            ),
            *aliased_exprs(since="min(date)", until="max(date)"),
        )
    )
    sites = usage_by_individual.groupBy("site_no").agg(
        *aliased_exprs(
            n_stops="sum(n)",
            n_individuals="count(*)",
            n_bird_days="sum(days)",
            hours=f"sum(micros) / {HOUR_US}",
            first_date="min(since)",
            last_date="max(until)",
            main_user="min(struct(-micros, ind)).ind",
            main_share="try_divide(max(micros), sum(micros))",
            x="sum(sum_x) / sum(n)",
            y="sum(sum_y) / sum(n)",
        )
    )
    return unproject(sites, projection)


def summarize_stop_revisits(stops: DataFrame) -> DataFrame:
    """Compute site fidelity metrics for each individual and stop site.

    ``time_share`` is the site's fraction of the bird's total stop time, including unclustered stops. Tags report
    intermittently, so ``return_rate`` considers only dates after the first visit on which the bird has any stop. It
    is the fraction of those dates with a revisit, or null if there are none. Gaps between visits are in calendar
    days. Stops last minutes, so elapsed time bounds an individual's row count regardless of sampling rate.
    """
    daily_visits = (
        _with_time_columns(stops)
        .groupBy("ind", "site_no", "date")
        .agg(*aliased_exprs(n="count(*)", micros="sum(micros)"))
    )
    visit_metrics = derive(
        daily_visits,
        n_later="dense_rank() OVER (PARTITION BY ind ORDER BY date DESC) - 1",
        all_micros="sum(micros) OVER (PARTITION BY ind)",
        gap_days="datediff(date, lag(date) OVER (PARTITION BY ind, site_no ORDER BY date))",
    )
    return (
        visit_metrics.filter("site_no >= 0")
        .groupBy("ind", "site_no")
        .agg(
            *aliased_exprs(
                n_stops="sum(n)",
                n_days="count(*)",
                hours=f"sum(micros) / {HOUR_US}",
                time_share="try_divide(sum(micros), max(all_micros))",
                return_rate="try_divide(count(gap_days), max(n_later))",
                median_gap_days="median(gap_days)",
                longest_gap_days="max(gap_days)",
            )
        )
    )


def summarize_stop_site_habitats(stops: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the stop count, hours and share of the site's total time for each site and habitat.

    A stop counts once for each habitat with a polygon containing it, so shares can sum to more than 1. Stops outside
    all polygons are ``unmapped``; heavily used unmapped sites are priorities for field surveys. ``stops`` is read
    three times.
    """
    stop_key = ["ind", "ts"]
    site_stops = _with_time_columns(stops).filter("site_no >= 0")
    habitat_index = AreaIndex(
        areas.selectExpr(f"{HABITAT_NAME} AS habitat", "ring"), any_of=True
    )
    stop_habitats = (
        habitat_index.match(site_stops.select(*stop_key, "x", "y"))
        .select(*stop_key, "habitat")
        .distinct()
    )
    return (
        site_stops.join(stop_habitats, stop_key, "left")
        .groupBy("site_no", *aliased_exprs(habitat="nvl(habitat, 'unmapped')"))
        .agg(*aliased_exprs(n_stops="count(*)", micros="sum(micros)"))
        .join(
            site_stops.groupBy("site_no").agg(*aliased_exprs(all_micros="sum(micros)")),
            "site_no",
        )
        .transform(
            derive,
            hours=f"micros / {HOUR_US}",
            time_share="try_divide(micros, all_micros)",
        )
        .drop("micros", "all_micros")
    )


def _with_time_columns(stops: DataFrame) -> DataFrame:
    """Add each stop's start time ``ts``, UTC ``date`` and duration in ``micros``."""
    return derive(
        stops,
        ts="first_ts",
        date=utc_date("first_ts"),
        micros=micros_between("first_ts", "last_ts"),
    )
