"""Estimate true positions from noisy GPS fixes.

Birds alternate between resting and flying, so a constant-velocity filter would bias a roost position towards the
next feeding site. Instead, each track is segmented into stays: runs in which consecutive fixes are statistically
indistinguishable. Within a stay the position drifts slowly, and a Kalman smoother combines all fixes, weighted by
precision. An in-flight fix forms its own stay and keeps its measured position.
"""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    lit,
    reverse,
)

from trackframe.functions.calendar import hours_between
from trackframe.functions.expressions import derive, double, comma_join, aliased_exprs
from trackframe.functions.geometry import distance_to, is_finite
from trackframe.kernels.stays import (
    UNINFORMATIVE_PRIOR,
    block_effects,
    evidence_at_blocks,
    evidence_at_fixes,
)
from trackframe.operators.joins import balanced_join, collect_hot_groups
from trackframe.operators.loading import apply_loading_rules
from trackframe.operators.selections import filter_by_sun_phase, filter_located
from trackframe.operators.sequences import TRACK_WINDOW, with_neighbours, with_position
from trackframe.settings import DEFAULTS, Settings
from trackframe.sources.scratch import materialize
from trackframe.tuning import HOT_KEY_ROWS, repartition_groups_across_cores

# Number of fixes per Kalman filter block. The block size does not affect the estimates.
BLOCK_FIXES = 65_536

MAX_GAP_H = 6

# Two fixes at the same location differ by more than this many standard errors with a probability of about 1 in 500.
SAME_PLACE_SIGMAS = 3.5

# Process noise for a resting bird, as variance per axis per hour.
DRIFT_M2_PER_H = 1.0

# Defaults for fixes with no dilution of precision, and for datasets with no night fixes to calibrate on.
UNKNOWN_HDOP = 2.0
NOMINAL_ERROR_M = 4.0

_NEIGHBOUR_COLUMNS = ("ts", "x", "y", "variance")
_FILTER_COLUMNS = ("variance", "weight", "drift_back", "drift_on")
_FORWARD = "transform(fixes, fix -> struct(fix.weight, fix.x, fix.y, fix.drift_on))"
_BACKWARD = (
    "transform(reverse(fixes), fix -> struct(fix.weight, fix.x, fix.y, fix.drift_back))"
)


def with_hdop(
    tracks: DataFrame, fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the located clean fixes with the ``hdop`` from their source events, or null if none is valid."""
    join_keys = ["ind", "ts", "lat", "lon"]
    valid_fixes = apply_loading_rules(fixes, settings).filter(
        f"hdop > 0 AND {is_finite('hdop')}"
    )
    min_hdop = valid_fixes.groupBy(join_keys).agg(*aliased_exprs(hdop="min(hdop)"))
    return (
        filter_located(tracks)
        .join(min_hdop, join_keys, "left")
        .select("ind", "ts", "sunpos", "x", "y", "hdop")
    )


def estimate_receiver_error(tracks: DataFrame) -> float:
    """Estimate the standard error per axis, in metres at ``hdop`` 1, from the scatter of consecutive night fixes."""
    night_fixes = with_neighbours(
        filter_by_sun_phase(tracks, "night"), ["ts", "x", "y", "hdop"], {"before": -1}
    )
    scaled_distance = f"{distance_to('before')} / hypot(hdop, before.hdop)"
    steps = night_fixes.filter(
        f"{hours_between('before.ts', 'ts')} <= {MAX_GAP_H} AND {scaled_distance} > 0"
    )
    # Round up to whole centimetres and cap at 100 m so the median handles at most 10,000 distinct values.
    (median_cm,) = steps.selectExpr(
        f"median(ceil(least({scaled_distance}, 100) * 100))"
    ).first()
    return median_cm / 100 / math.sqrt(math.log(4)) if median_cm else NOMINAL_ERROR_M


def smooth_tracks(
    tracks: DataFrame, error_m: float, block_size: int = BLOCK_FIXES
) -> DataFrame:
    """Add the smoothed position ``smooth_x``, ``smooth_y`` and its standard error per axis ``sigma_m``.

    ``n_effective`` is the effective sample size, relative to the current fix's precision. The earlier or later part
    of a stay is excluded if it is inconsistent with the fix, as happens after a slow walk.
    """
    measurements = derive(
        tracks,
        variance=f"pow({double(error_m)} * nvl(hdop, {double(UNKNOWN_HDOP)}), 2)",
    )
    long_track_ids = collect_hot_groups(
        tracks.groupBy("ind"), min(block_size, HOT_KEY_ROWS.of(tracks))
    )
    if long_track_ids is None:
        filtered = _filter_single_block(measurements, tracks.columns)
    else:
        short_tracks, long_tracks = (
            measurements.join(broadcast(long_track_ids), "ind", how)
            for how in ("left_anti", "left_semi")
        )
        filtered = _filter_single_block(short_tracks, tracks.columns).union(
            _filter_in_blocks(long_tracks, tracks.columns, block_size)
        )
    return derive(
        filtered.selectExpr("inline(arrays_zip(fixes, earlier, later))").select(
            "fixes.*", "earlier", "later"
        ),
        **_gated_estimate_exprs("earlier"),
        **_gated_estimate_exprs("later"),
        __precision="greatest(weight + __earlier + __later, 1 / variance)",
        smooth_x="x + (__earlier * __earlier_dx + __later * __later_dx) / __precision",
        smooth_y="y + (__earlier * __earlier_dy + __later * __later_dy) / __precision",
        sigma_m="sqrt(1 / __precision)",
        n_effective="variance * __precision",
    ).drop(*_FILTER_COLUMNS, "position", "earlier", "later")


def _filter_single_block(measurements: DataFrame, columns: list[str]) -> DataFrame:
    """Run the Kalman filter on tracks that fit in one block, with one shuffle and no intermediate materialization."""
    neighbour_struct = f"struct({comma_join(_NEIGHBOUR_COLUMNS)})"
    numbered = derive(
        repartition_groups_across_cores(measurements, ["ind"], measurements),
        before=f"lag({neighbour_struct}) OVER {TRACK_WINDOW}",
        after=f"lead({neighbour_struct}) OVER {TRACK_WINDOW}",
        position=f"row_number() OVER {TRACK_WINDOW} - 1L",
    )
    return _with_evidence(
        _blocks(_with_drift_and_weight(numbered).groupBy("ind"), columns)
    )


def _filter_in_blocks(
    measurements: DataFrame, columns: list[str], block_size: int
) -> DataFrame:
    """Run the Kalman filter on tracks of any length, distributing each track's blocks across tasks."""
    weighted = materialize(
        _with_drift_and_weight(
            with_neighbours(
                measurements, _NEIGHBOUR_COLUMNS, {"before": -1, "after": 1}
            )
        )
    )
    grouped = with_position(weighted).groupBy(
        "ind", *aliased_exprs(block=f"position div {block_size}")
    )
    blocks = materialize(_blocks(grouped, columns))
    return _with_evidence(
        blocks.join(_propagate_block_evidence(blocks), ["ind", "block"], "left")
    )


def _with_drift_and_weight(fixes: DataFrame) -> DataFrame:
    """Replace ``before`` and ``after`` with the drift variance to each neighbour, and add each fix's weight."""
    return derive(
        fixes,
        drift_back=_drift_variance("before"),
        drift_on=_drift_variance("after"),
        # Repeated readings from a stuck receiver add no information, so they get zero weight.
        weight="if(drift_back IS NOT NULL AND x = before.x AND y = before.y, 0, 1 / variance)",
    ).drop("before", "after")


def _blocks(grouped: GroupedData, columns: list[str]) -> DataFrame:
    fixes_expr = f"collect_list(struct(position, {comma_join(columns)}, {comma_join(_FILTER_COLUMNS)}))"
    return derive(
        grouped.agg(*aliased_exprs(fixes=fixes_expr)), fixes="sort_array(fixes)"
    )


def _with_evidence(blocks: DataFrame) -> DataFrame:
    """Compute each fix's forward (``earlier``) and backward (``later``) evidence, using any block-level priors."""
    evidence_udf = arrow_udf(evidence_at_fixes, "array<array<double>>")
    default_prior = array(*map(lit, UNINFORMATIVE_PRIOR))
    forward_prior, backward_prior = (
        coalesce(side, default_prior) if side in blocks.columns else default_prior
        for side in ("earlier", "later")
    )
    return blocks.select(
        "fixes",
        evidence_udf(expr(_FORWARD), forward_prior).alias("earlier"),
        reverse(evidence_udf(expr(_BACKWARD), backward_prior)).alias("later"),
    )


def _drift_variance(other: str) -> str:
    """Return SQL for the drift variance to a neighbouring fix, or null if that fix belongs to another stay."""
    hours = f"abs({hours_between('ts', f'{other}.ts')})"
    drift = f"{double(DRIFT_M2_PER_H)} * {hours}"
    is_near = f"{distance_to(other)} <= {double(SAME_PLACE_SIGMAS)} * sqrt(variance + {other}.variance + {drift})"
    return f"if({hours} <= {MAX_GAP_H} AND {is_near}, {drift}, NULL)"


def _propagate_block_evidence(blocks: DataFrame) -> DataFrame:
    """Compute each block's priors from its track's ``earlier`` and ``later`` blocks, using only 32 values per block."""
    effects_udf = arrow_udf(block_effects, "array<double>")
    priors_udf = arrow_udf(evidence_at_blocks, "array<array<double>>")
    long_track_ids = materialize(blocks.filter("block = 1").select("ind"))
    return (
        balanced_join(blocks, long_track_ids, ["ind"], "left_semi", spread_by=["block"])
        .select(
            "ind",
            "block",
            effects_udf(expr(_FORWARD)).alias("ahead"),
            effects_udf(expr(_BACKWARD)).alias("back"),
        )
        .groupBy("ind")
        .agg(
            *aliased_exprs(track="sort_array(collect_list(struct(block, ahead, back)))")
        )
        .select(
            "ind",
            "track.block",
            priors_udf("track.ahead").alias("earlier"),
            reverse(priors_udf(reverse("track.back"))).alias("later"),
        )
        .selectExpr("ind", "inline(arrays_zip(block, earlier, later))")
    )


def _gated_estimate_exprs(side: str) -> dict[str, str]:
    """Return expressions for one side's estimate: its offset from the fix, and its precision (0 if inconsistent)."""
    precision = f"{side}[0]"
    dx = f"__{side}_dx"
    dy = f"__{side}_dy"
    sigmas = f"hypot({dx}, {dy}) * sqrt({precision} / (1 + variance * {precision}))"
    return {
        dx: f"nvl(try_divide({side}[1], {precision}) - x, 0)",
        dy: f"nvl(try_divide({side}[2], {precision}) - y, 0)",
        f"__{side}": f"if({sigmas} <= {double(SAME_PLACE_SIGMAS)}, {precision}, 0D)",
    }
