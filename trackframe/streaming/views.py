"""Materialized views that a :class:`~trackframe.streaming.feed.FixFeed` can maintain incrementally.

After every micro-batch, each view matches the output of the batch operators on the fixes received so far. Only
:class:`CleanTracks` removes spikes; the other views include fixes as soon as they arrive.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackframe.functions.calendar import (
    DAY_US,
    micros_between,
    month_start,
    night_date,
    utc_date,
    utc_year,
)
from trackframe.functions.expressions import derive, comma_join, aliased_exprs
from trackframe.operators.areas import area_presence, presence_days
from trackframe.operators.joins import balanced_join
from trackframe.operators.ranges import DAY_KEYS, daily_summary
from trackframe.operators.roosts import night_roosts
from trackframe.operators.selections import filter_located
from trackframe.operators.sequences import filter_by_individuals
from trackframe.operators.social import encounters
from trackframe.operators.spatial import AreaIndex
from trackframe.operators.spikes import drop_spikes
from trackframe.operators.tag_health import (
    to_status_records,
    build_daily_intervals,
    get_latest_status,
    flag_silent_tags,
    merge_intervals,
)
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import TRACKS_SCHEMA, columns
from trackframe.sources.scratch import materialize
from trackframe.streaming.feed import FIX_MONTH, TrackChanges, MaterializedView

FIX_KEY_COLUMNS = ["ind", "ts"]
TRACK_MONTH_KEY_COLUMNS = ["ind", "month"]
MONTH_BOUNDARIES_SCHEMA = columns("ind string, month date, rim array<timestamp>")
PRESENCE_DAYS_SCHEMA = columns(
    "area_id bigint, ind string, utc_date date, first_ts timestamp, last_ts timestamp"
)

# Sentinel for an unbounded segment, used when a track ends before an anchor fix is found.
_MAX_LONG = 2**63 - 1


class CleanTracks(MaterializedView):
    """The live tracks with spikes removed. A new fix can reclassify a stored neighbour as a spike, or restore one.

    A changed fix can affect its neighbour's speed check and, in turn, the distance check of the next fix that passes.
    The third clean fix on either side is therefore unaffected, and only the segment between those two anchor fixes
    is recomputed. Each month's changes get their own segment, so a late-arriving fix costs no more than an on-time
    one. A small auxiliary table of each individual's first and last three clean fixes per month is used to look up
    the anchors without scanning other months.
    """

    name, columns, key, period = "clean_tracks", TRACKS_SCHEMA, ("ind", "ts"), FIX_MONTH

    def __init__(
        self, spark: SparkSession, base_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, base_dir, settings)
        self._rims = KeyedTable(
            spark,
            f"{base_dir}/clean_track_rims",
            MONTH_BOUNDARIES_SCHEMA,
            TRACK_MONTH_KEY_COLUMNS,
        )

    def update(self, changes: TrackChanges) -> None:
        thresholds = self.settings.max_kmh, self.settings.max_km
        if changes.is_first:
            self.table.upsert(
                changes.version, drop_spikes(changes.changed, *thresholds)
            )
        else:
            self._update_rims(changes.tracks)
            segments, months = self._stretches(changes)
            filter_to_segments = partial(self._within, segments)
            fixes = filter_to_segments(
                changes.tracks.read(only=filter_to_segments, periods=months),
                split_by_segment=True,
            )
            recomputed_df = derive(
                drop_spikes(materialize(fixes), *thresholds),
                ind="substring(ind, instr(ind, ' ') + 1)",
            )
            self.table.replace(
                changes.version,
                self.table.read(only=filter_to_segments, periods=months),
                recomputed_df,
            )
        self._update_rims(changes.tracks)

    def _update_rims(self, tracks: KeyedTable) -> None:
        """Sync the month boundaries table with the clean table. A month with only spikes gets an empty ``rim`` array."""
        if self._rims.version == self.table.version:
            return
        changed_track_keys, changed_clean_keys = (
            table.changes(after=self._rims.version).select(FIX_KEY_COLUMNS)
            for table in (tracks, self.table)
        )
        affected_months = materialize(
            changed_track_keys.union(changed_clean_keys)
            .select("ind", *aliased_exprs(month=FIX_MONTH))
            .distinct()
        )
        clean_fixes = filter_located(
            self.table.read(periods=_collect_months(affected_months))
        ).select(*FIX_KEY_COLUMNS, *aliased_exprs(month=FIX_MONTH))
        clean_fixes = balanced_join(
            clean_fixes,
            affected_months,
            TRACK_MONTH_KEY_COLUMNS,
            "left_semi",
            spread_by=["ts"],
        )
        first_fixes, last_fixes = (
            _take_nearest_three(clean_fixes, TRACK_MONTH_KEY_COLUMNS, order)
            for order in ("ts", "ts DESC")
        )
        boundary_fixes = first_fixes.union(last_fixes).unionByName(
            affected_months, allowMissingColumns=True
        )
        self._rims.upsert(
            self.table.version,
            boundary_fixes.groupBy(TRACK_MONTH_KEY_COLUMNS).agg(
                *aliased_exprs(rim="collect_set(ts)")
            ),
        )

    def _stretches(self, changes: TrackChanges) -> tuple[DataFrame, set[date]]:
        """Return the disjoint segments to recompute (``_start`` to ``_end``, in epoch microseconds) and their months."""
        changes_by_month = changes.changed.groupBy(
            "ind", *aliased_exprs(month=FIX_MONTH)
        )
        changed_ranges = materialize(
            changes_by_month.agg(*aliased_exprs(first="min(ts)", last="max(ts)"))
        )
        clean_fixes = filter_located(
            self.table.read(periods=changes.nearby.months)
        ).select(*FIX_KEY_COLUMNS, *aliased_exprs(month=FIX_MONTH))
        month_boundaries = self._rims.read(
            only=lambda df: df.join(changed_ranges, "ind", "left_semi")
        )
        other_months = changed_ranges.join(
            month_boundaries.withColumnRenamed("month", "other"), "ind"
        ).filter("other != month")
        anchor_candidates = (
            balanced_join(
                clean_fixes, changed_ranges, TRACK_MONTH_KEY_COLUMNS, spread_by=["ts"]
            )
            .unionByName(
                other_months.selectExpr(*changed_ranges.columns, "explode(rim) AS ts")
            )
            .filter("ts < first OR ts > last")
        )
        nearest_fixes = _take_nearest_three(
            anchor_candidates,
            [*TRACK_MONTH_KEY_COLUMNS, "ts < first"],
            f"abs({micros_between('first', 'ts')})",
        )
        window_spec = "(PARTITION BY ind ORDER BY month)"
        segments = materialize(
            nearest_fixes.filter("steps_away = 3")
            .unionByName(changed_ranges, allowMissingColumns=True)
            .groupBy(TRACK_MONTH_KEY_COLUMNS)
            .agg(
                *aliased_exprs(
                    _start=f"nvl(unix_micros(min(if(ts < first, ts, NULL))), -{_MAX_LONG})",
                    _end=f"nvl(unix_micros(min(if(ts > last, ts, NULL))), {_MAX_LONG})",
                )
            )
            .transform(derive, is_apart=f"_start > lag(_end) OVER {window_spec}")
            .transform(derive, _stretch=f"count_if(is_apart) OVER {window_spec}")
            .groupBy("ind", "_stretch")
            .agg(*aliased_exprs(_start="min(_start)", _end="max(_end)"))
        )
        month_start_us, month_end_us = (
            f"unix_date({day}) * {DAY_US}" for day in ("month", "add_months(month, 1)")
        )
        overlapping_months = month_boundaries.join(segments, "ind").filter(
            f"{month_start_us} <= _end AND {month_end_us} > _start"
        )
        return segments, _collect_months(overlapping_months) | changes.nearby.months

    @staticmethod
    def _within(
        segments: DataFrame, tracks: DataFrame, split_by_segment: bool = False
    ) -> DataFrame:
        """Return the fixes within the segments.

        With ``split_by_segment``, prefix ``ind`` with the segment number so each segment is treated as its own track.
        """
        fixes_with_bounds = balanced_join(tracks, segments, ["ind"], spread_by=["ts"])
        segment_fixes = fixes_with_bounds.filter(
            "unix_micros(ts) BETWEEN _start AND _end"
        )
        return (
            derive(segment_fixes, ind="concat_ws(' ', _stretch, ind)")
            if split_by_segment
            else segment_fixes
        ).select(tracks.columns)


def _take_nearest_three(fixes: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Return the first three fixes of each group by ``order``, with their rank in ``steps_away``.

    Spark also applies the row number limit before the shuffle, so a long track is never sorted in a single task.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {comma_join(by)} ORDER BY {order})"
    return derive(fixes, steps_away=rank_expr).filter("steps_away <= 3")


def _collect_months(df: DataFrame) -> set[date]:
    return {month for (month,) in df.select("month").distinct().collect()}


class NightRoosts(MaterializedView):
    """The roost per individual and night. A row is deleted if its only fix is updated to a location where it was not dark."""

    name, key, period = "night_roosts", ("ind", "night"), "year(night)"
    columns = columns(
        "cohort string, ind string, night date, lat double, lon double, sunpos string, n bigint, std_m double, "
        "x double, y double"
    )

    def update(self, changes: TrackChanges) -> None:
        fixes = changes.fixes_in_periods(night=night_date("ts"))
        existing_df = self.table.read(periods=changes.nearby.years)
        stale_df = existing_df.join(
            changes.periods(night=night_date("ts")), list(self.key), "left_semi"
        )
        self.table.replace(
            changes.version, stale_df, night_roosts(fixes, self.settings.projection)
        )


class DailySummary(MaterializedView):
    """Each individual's daily fix counts and median battery level."""

    name, key, period = "daily_summary", DAY_KEYS, "year(utc_date)"
    columns = columns(
        "ind string, utc_date date, cohort string, age int, n_fixes bigint, npoints bigint, battery double"
    )

    def update(self, changes: TrackChanges) -> None:
        self.table.upsert(
            changes.version,
            daily_summary(changes.fixes_in_periods(utc_date=utc_date("ts"))),
        )


class TagStatus(MaterializedView):
    """Each individual's latest fix, position and battery level, and whether its tag has stopped reporting."""

    name, key = "tag_status", ("ind",)
    columns = columns(
        "ind string, last_ts timestamp, located_ts timestamp, lat double, lon double, battery_ts timestamp, "
        "battery double, silent boolean"
    )

    def update(self, changes: TrackChanges) -> None:
        existing_df = self.table.read()
        # If a fix referenced by the current status was updated, an older reading may become the latest again.
        # The full history is read only for those few individuals.
        referenced_fix_keys = existing_df.selectExpr(
            "ind", "explode(array(located_ts, battery_ts)) AS ts"
        )
        stale_individuals = materialize(
            changes.changed.join(
                referenced_fix_keys, FIX_KEY_COLUMNS, "left_semi"
            ).select("ind")
        )
        readings = to_status_records(changes.changed).unionByName(
            existing_df.join(stale_individuals, "ind", "left_anti").drop("silent")
        )
        if not stale_individuals.isEmpty():
            readings = readings.unionByName(
                to_status_records(
                    filter_by_individuals(changes.tracks.read(), stale_individuals)
                )
            )
        self.table.replace(
            changes.version,
            existing_df,
            flag_silent_tags(materialize(get_latest_status(readings))),
        )


class TrackingSessions(MaterializedView):
    """Continuous tracking sessions. Fixes that fill a gap merge two sessions, and the superseded rows are deleted."""

    name, key = "tracking_sessions", ("ind", "first_ts")
    columns = columns(
        "ind string, first_ts timestamp, last_ts timestamp, n_fixes bigint"
    )

    def update(self, changes: TrackChanges) -> None:
        previous_fixes = changes.nearby.read(changes.tracks, changes.seen)
        inserted_fixes = changes.changed.select(FIX_KEY_COLUMNS).join(
            previous_fixes, FIX_KEY_COLUMNS, "left_anti"
        )
        stale_df = self.table.read().join(
            changes.changed.select("ind").distinct(), "ind", "left_semi"
        )
        self.table.replace(
            changes.version,
            stale_df,
            merge_intervals(
                stale_df.unionByName(build_daily_intervals(inserted_fixes))
            ),
        )


class AreaPresence(MaterializedView):
    """Each individual's presence in each area during the area's year, and the date it became regular.

    Derived from an auxiliary table of daily presence. An area is valid for one year, so a batch reads only its own years.
    """

    name, key, period = "area_presence", ("area_id", "ind"), utc_year("first_ts")
    columns = columns(
        "area_id bigint, ind string, first_ts timestamp, last_ts timestamp, n_days bigint, regular_since date"
    )

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        areas: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> None:
        super().__init__(spark, base_dir, settings)
        self._areas = AreaIndex(
            areas.filter("area_year IS NOT NULL").select("area_id", "area_year", "ring")
        )
        self._days = KeyedTable(
            spark,
            f"{base_dir}/area_presence_days",
            PRESENCE_DAYS_SCHEMA,
            ["area_id", *DAY_KEYS],
            self.period,
        )

    def update(self, changes: TrackChanges) -> None:
        affected_days = changes.periods(utc_date=utc_date("ts"))
        daily_presence = presence_days(
            changes.fixes_in_periods(utc_date=utc_date("ts")), self._areas
        )
        self._days.replace(
            changes.version,
            self._matching(self._days, affected_days, changes),
            daily_presence,
        )

        affected_keys = self._days.changes(after=self.table.version).select(*self.key)
        recomputed_df = area_presence(
            self._matching(self._days, affected_keys, changes),
            self.settings.cooccur_min_days,
        )
        self.table.replace(
            changes.version,
            self._matching(self.table, affected_keys, changes),
            recomputed_df,
        )

    @staticmethod
    def _matching(
        table: KeyedTable, keys: DataFrame, changes: TrackChanges
    ) -> DataFrame:
        return table.read(
            only=lambda df: df.join(keys, keys.columns, "left_semi"),
            periods=changes.nearby.years,
        )


class Encounters(MaterializedView):
    """Pairs of fixes from different individuals that are close in space and time, regardless of arrival order."""

    name, key, period = (
        "encounters",
        ("ind_a", "ts_a", "ind_b", "ts_b"),
        month_start(utc_date("ts_a")),
    )
    columns = columns(
        "ind_a string, ts_a timestamp, ind_b string, ts_b timestamp, dist_m double"
    )

    def update(self, changes: TrackChanges) -> None:
        existing_df = self.table.read(periods=changes.nearby.months)
        unpivoted_df = existing_df.selectExpr(
            "*", "stack(2, ind_a, ts_a, ind_b, ts_b) AS (ind, ts)"
        )
        stale_df = (
            unpivoted_df.join(
                changes.changed.select(FIX_KEY_COLUMNS), FIX_KEY_COLUMNS, "left_semi"
            )
            .drop(*FIX_KEY_COLUMNS)
            .distinct()
        )
        candidate_fixes = changes.nearby.read(changes.tracks, with_version=True)
        recomputed_df = encounters(candidate_fixes, among=f"_version > {changes.seen}")
        self.table.replace(changes.version, stale_df, recomputed_df)
