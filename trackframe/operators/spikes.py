"""Step metrics between consecutive fixes, and detection of speed and distance outliers (spikes)."""

import math

from pyspark.sql import DataFrame

from trackframe.functions.calendar import hours_between
from trackframe.functions.expressions import (
    derive,
    double,
    with_pushdown_barrier,
    comma_join,
)
from trackframe.functions.geometry import distance_between
from trackframe.operators.sequences import (
    SplitTracks,
    add_or_fill_columns,
    with_neighbours,
)
from trackframe.settings import DEFAULTS

_FIX_COLUMNS = ("ts", "x", "y")


def _distance_km_sql(start: str, end: str) -> str:
    return f"({distance_between(start, end)} / 1000)"


def _speed_kmh_sql(start: str, end: str) -> str:
    return f"({_distance_km_sql(start, end)} / {hours_between(f'{start}.ts', f'{end}.ts')})"


def with_step_metrics(tracks: DataFrame) -> DataFrame:
    """Drop fixes without a position, then add ``step_km``, ``step_h`` and ``speed_kmh`` from the previous fix."""
    return derive(
        with_neighbours(tracks.filter("x IS NOT NULL"), _FIX_COLUMNS, {"_prev": -1}),
        __here="struct(ts, x, y)",
        step_km=_distance_km_sql("_prev", "__here"),
        step_h=hours_between("_prev.ts", "ts"),
        speed_kmh="step_km / step_h",
    ).drop("_prev")


def flag_spikes(
    tracks: SplitTracks,
    max_kmh: float = DEFAULTS.max_kmh,
    max_km: float = DEFAULTS.max_km,
) -> DataFrame:
    """Set ``removed_by`` to ``speed`` or ``distance`` where the steps to and from a fix both reach that threshold.

    The distance check runs on fixes that pass the speed check, and catches jumps across long time gaps. Fixes that
    have no position, or already have a ``removed_by``, are skipped when looking up neighbours.

    Both checks share one sort. Within a slice of a long track, they resolve every fix except the first and last
    overall and the first and last that pass the speed check.
    """
    too_fast = f"{_speed_kmh_sql('_prev', '_fix')} >= {double(max_kmh)} AND {_speed_kmh_sql('_fix', '_next')} >= {double(max_kmh)}"
    too_far = f"{_distance_km_sql('_prev_slow', '_fix')} >= {double(max_km)} AND {_distance_km_sql('_fix', '_next_slow')} >= {double(max_km)}"

    def add_check_columns(df: DataFrame, window: str, is_final_pass: bool) -> DataFrame:
        def add_lag_lead(
            input_df: DataFrame, fix_column: str, prev_column: str, next_column: str
        ) -> DataFrame:
            over_clause = f"IGNORE NULLS OVER {window}"
            return add_or_fill_columns(
                input_df,
                **{
                    prev_column: f"lag({fix_column}) {over_clause}",
                    next_column: f"lead({fix_column}) {over_clause}",
                },
            )

        speed_flagged = derive(
            add_lag_lead(df, "_fix", "_prev", "_next"), _fast=too_fast
        )
        # Track endpoints always pass. Slice endpoints stay unresolved until the final pass across slice boundaries.
        passes_speed = (
            "_fast IS NOT TRUE"
            if is_final_pass
            else "_prev IS NOT NULL AND _next IS NOT NULL AND NOT _fast"
        )
        return add_lag_lead(
            derive(speed_flagged, _slow=f"if({passes_speed}, _fix, NULL)"),
            "_slow",
            "_prev_slow",
            "_next_slow",
        )

    checked = tracks.transform(
        derive, _fix="if(x IS NOT NULL AND removed_by IS NULL, struct(ts, x, y), NULL)"
    ).window(
        add_check_columns,
        settled="_fix IS NULL OR _fast OR _prev_slow IS NOT NULL AND _next_slow IS NOT NULL",
    )
    passthrough_columns = [
        name for name in tracks.short.columns if name != "removed_by"
    ]
    removal_reason = f"CASE WHEN _fast THEN 'speed' WHEN {too_far} THEN 'distance' ELSE removed_by END"
    return checked.selectExpr(*passthrough_columns, f"{removal_reason} AS removed_by")


def drop_spikes(
    tracks: DataFrame,
    max_kmh: float = DEFAULTS.max_kmh,
    max_km: float = DEFAULTS.max_km,
) -> DataFrame:
    """Remove the fixes flagged by :func:`flag_spikes`."""
    split_tracks = SplitTracks.of(derive(tracks, removed_by="string(NULL)"))
    return (
        flag_spikes(split_tracks, max_kmh, max_km)
        .filter("removed_by IS NULL")
        .select(tracks.columns)
    )


def drop_speed_spikes(
    tracks: DataFrame, max_kmh: float = DEFAULTS.max_kmh
) -> DataFrame:
    """Remove fixes whose incoming and outgoing speeds are both at least ``max_kmh``."""
    return drop_spikes(tracks, max_kmh, math.inf)


def drop_distance_spikes(
    tracks: DataFrame, max_km: float = DEFAULTS.max_km
) -> DataFrame:
    """Remove fixes that are at least ``max_km`` from both the previous and the next fix."""
    return drop_spikes(tracks, math.inf, max_km)


def spike_runs(
    tracks: DataFrame,
    max_kmh: float = DEFAULTS.max_kmh,
    max_km: float = DEFAULTS.max_km,
    max_fixes: int = 3,
) -> DataFrame:
    """Return runs of up to ``max_fixes`` fixes whose entry and exit steps each reach the speed or distance threshold.

    Steps between consecutive outliers can look plausible, so the two-sided check in :func:`flag_spikes` misses them.
    """

    def is_jump_sql(start: str, end: str) -> str:
        return f"({_speed_kmh_sql(start, end)} >= {double(max_kmh)} OR {_distance_km_sql(start, end)} >= {double(max_km)})"

    lead_offsets = {f"ahead_{offset}": offset for offset in range(1, max_fixes + 1)}
    neighbours = with_neighbours(
        tracks.filter("x IS NOT NULL").select("ind", *_FIX_COLUMNS),
        _FIX_COLUMNS,
        {"before": -1} | lead_offsets,
    )
    run_starts = derive(
        neighbours.filter(is_jump_sql("before", "struct(ts, x, y)")),
        fixes=f"array(struct(ts, x, y), {comma_join(lead_offsets)})",
        n=f"int(array_position(transform(sequence(1, {max_fixes}), i -> {is_jump_sql('fixes[i - 1]', 'fixes[i]')}), true))",
    )
    return (
        with_pushdown_barrier(run_starts, "n")
        .filter("n > 0")
        .selectExpr(
            "ind",
            "ts AS first_ts",
            "fixes[n - 1].ts AS last_ts",
            "bigint(n) AS n_fixes",
            f"{_distance_km_sql('before', 'fixes[0]')} AS in_km",
            f"{_distance_km_sql('fixes[n - 1]', 'fixes[n]')} AS out_km",
            f"{_distance_km_sql('before', 'fixes[n]')} AS bridge_km",
        )
    )
