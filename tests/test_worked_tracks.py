"""Test step metrics, audits, ranges and revisions against hand-computed results."""

import math
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import (
    LARGE_SCALE_CONF,
    day,
    create_df,
    hour,
    create_tracks_df,
    collect_rounded,
    session_settings,
    collect_tuples,
)
from trackframe.functions.projection import unproject
from trackframe.kernels.anchors import mark_anchors
from trackframe.operators import (
    gps_error,
    ranges,
    revisions,
    spikes,
    stops,
    summaries,
    tag_health,
)
from trackframe.operators.register_audit import audit_register
from trackframe.settings import DEFAULTS
from trackframe.sources.schemas import (
    FIX_ARCHIVE_SCHEMA,
    INPUT_SCHEMAS,
    REGISTER_SCHEMA,
    to_ddl,
)
from trackframe.sources.scratch import materialize


def test_step_metrics_skip_fixes_with_null_coordinates(spark):
    fixes = create_tracks_df(
        spark, [("A", 0, 0, 0), ("A", 1, None, None), ("A", 2, 3000, 4000)]
    )
    assert collect_tuples(
        spikes.with_step_metrics(fixes), "step_km", "step_h", "speed_kmh"
    ) == [(5, 2, 2.5), (None, None, None)]


def test_spike_runs_flag_two_consecutive_outliers_but_not_four(spark):
    positions = {"A": [0, 100_000, 100_000, 1000], "B": [0, *[100_000] * 4, 0]}
    fixes = create_tracks_df(
        spark,
        [
            (ind, h, x, 0)
            for ind, track in positions.items()
            for h, x in enumerate(track)
        ],
    )
    assert collect_tuples(spikes.spike_runs(fixes)) == [
        ("A", hour(1), hour(2), 2, 100, 99, 1)
    ]


def test_daily_and_monthly_summaries(spark):
    rows = [("A", 0, 0, 0, "night"), ("A", 10, 30, 40, "day"), ("A", 12, 60, 80, "day")]
    rows += [("A", 23.9, None, None, "twilight"), ("A", 24 * 70, 0, 0, "night")]
    fixes = create_tracks_df(spark, rows, cohort="2021", age=0).selectExpr(
        "* EXCEPT (battery)", "nvl(x, 90) AS battery"
    )
    assert collect_tuples(
        ranges.daily_summary(fixes), "utc_date", "n_fixes", "npoints", "battery"
    ) == [(day(0), 4, 3, 45), (day(70), 1, 1, 0)]
    assert collect_tuples(summaries.count_juvenile_fixes_by_phase(fixes)) == [
        ("A", day(0), 2, 1, 1),
        ("A", day(70), 0, 0, 1),
    ]
    assert collect_tuples(ranges.daytime_range(fixes)) == [
        ("A", day(0), 2, 50, 100),
        ("A", day(70), 0, None, None),
    ]
    assert collect_tuples(summaries.tracking_coverage(fixes)) == [
        ("A", date(2021, 6, 1), 4, 3, 1, 10, 45),
        ("A", date(2021, 7, 1), 0, 0, 0, None, None),
        ("A", date(2021, 8, 1), 1, 1, 1, 1668, 0),
    ]


def test_monthly_means_pool_years_and_profiles_include_untracked_individuals(spark):
    daily_rows = [(0, 1, 1000), (365, None, 4000), (1, 1, None), (2, 0, 500)]
    schema = "ind string, cohort string, utc_date date, age int, range_m double"
    daily_df = create_df(
        spark,
        schema,
        [("A", "2020", day(d), age, range_m) for d, age, range_m in daily_rows],
    )
    assert collect_tuples(ranges.monthly_range(daily_df)) == [
        ("adult", "A", 6, 2, 2.5),
        ("juvenile", "A", 6, 1, 0.5),
    ]
    register = create_df(
        spark, "ind string, cohort string", [("A", "2020"), ("B", None)]
    )
    metrics = create_df(
        spark, "ind string, communal_rate double, dist_m double", [("A", 0.5, 70)]
    )
    fixes = create_tracks_df(
        spark, [("A", 0, 0, 0), ("A", 5, 0, 0), ("stranger", 0, 0, 0)]
    )
    assert collect_tuples(
        summaries.build_individual_profiles(
            register, fixes, daily_df, metrics, metrics, metrics
        )
    ) == [
        ("A", "2020", 2, hour(0), hour(5), 4, 1000, 1, 0.5, 70),
        ("B", None, 0, None, None, 0, None, 0, None, None),
    ]


def test_longer_sampling_intervals_underestimate_range_of_straight_track(spark):
    fixes = create_tracks_df(spark, [("A", h, 100 * h, 0) for h in range(12)])
    sweep = ranges.range_interval_sweep(fixes, ranges.daily_range(fixes), [1, 4, 6])
    assert collect_rounded(sweep) == [
        ("A", 1, 1, 12, 1),
        ("A", 4, 1, 3, 0.7273),
        ("A", 6, 1, 2, 0.5455),
    ]


def test_survival_decreases_for_ended_tracks_but_not_censored_tracks(spark):
    weeks = {"A": (0, 1), "B": (99, 100), "C": (0, 3), "D": (0, 100)}
    fixes = create_tracks_df(
        spark,
        [(ind, 168 * week, 0, 0) for ind, span in weeks.items() for week in span],
        cohort="2021",
    )
    assert collect_rounded(
        tag_health.estimate_tag_survival(fixes),
        "week",
        "n_at_risk",
        "n_ended",
        "survival",
    ) == [(1, 4, 1, 0.75), (3, 2, 1, 0.375), (100, 1, 0, 0.375)]


def test_stop_requires_15_minutes_within_30_m_of_anchor_on_same_date(spark):
    track = [
        (8, 0),
        (8.25, 30),
        (9, 31),
        (9.2, 31),
        (10, 100),
        (20, 110),
        (23.9, 120),
        (24.1, 120),
    ]
    fixes = create_tracks_df(
        spark,
        [*(("A", h, x, 0) for h, x in track), ("A", 15, 900, 0, "twilight")],
        sunpos="day",
    )
    assert collect_tuples(stops.detect_daytime_stops(fixes)) == [
        ("A", hour(8), hour(8.25), 2, 15, 0),
        ("A", hour(10), hour(23.9), 3, 110, 0),
    ]


@pytest.mark.parametrize("buffer_rows", [1, 700, 10**6])
def test_vectorized_anchors_match_sequential_scan(buffer_rows):
    rng = np.random.default_rng(1)
    sizes = [1, 2, 3000, *[40] * 60]
    steps = rng.choice(
        [0, 6, 18, 24, 61], (sum(sizes), 2), p=[0.9, 0.07, 0.01, 0.01, 0.01]
    )
    x, y = (steps * rng.choice([-1.0, 1.0], steps.shape)).cumsum(axis=0).T
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    expected = [0]
    for i in range(1, len(group_ids)):
        same_anchor = (
            group_ids[i] == group_ids[anchor := expected[-1]]
            and math.hypot(x[i] - x[anchor], y[i] - y[anchor]) <= 30
        )
        expected.append(anchor if same_anchor else i)
    fixes = pa.table(
        {
            "ind": (group_ids // 2).astype(str),
            "day": (group_ids + 1) // 2,
            "micros": range(len(x)),
            "x": x,
            "y": y,
        }
    )
    result = pa.Table.from_batches(
        mark_anchors(fixes.to_batches(37), 30.0, buffer_rows)
    )
    assert result["anchor"].to_pylist() == expected


def test_stop_sites_are_clustered_across_individuals_and_numbered_by_first_stop(spark):
    positions = {"A": [500, 0, 2000], "B": [20, 530, 2010], "C": [40, 560, 591]}
    rows = [
        (ind, 8 + i + h, x, 0)
        for ind in positions
        for i, x in enumerate(positions[ind])
        for h in (0, 0.5)
    ]
    stops_with_sites = stops.with_stop_sites(
        stops.detect_daytime_stops(create_tracks_df(spark, rows, sunpos="day"))
    )
    # Only B's stops at 20 and 530 are core points (two neighbours within 30 m). The earlier one defines site 0.
    assert collect_tuples(stops_with_sites, "x", "site_no") == [
        (0, 0),
        (20, 0),
        (40, 0),
        (500, 1),
        (530, 1),
        (560, 1),
        (591, -1),
        (2000, -1),
        (2010, -1),
    ]


@pytest.mark.parametrize(("tuning", "times"), [({}, 1), (LARGE_SCALE_CONF, 30)])
def test_gps_errors_are_relative_to_each_stationary_tag_position(spark, tuning, times):
    stationary_readings = [
        (0, 0.5),
        (0, 0.9),
        (-3, 1.0),
        (4, 1.9),
        (-20, 1.2),
        (30, 1.5),
    ]
    stationary_readings += [(0, None), (-1, math.nan), (2, -1), (0, 99)]
    events = [
        ("A001", 11, "GPRS", 7, *reading) for reading in stationary_readings * times
    ] + [("A001", 11, None, None, 900, 10)] * 10
    # Excluded: a tag with too few events, an event at the exact loss time, an SMS fallback copy, and a tag never lost.
    events += [("A001", 11, "GPRS", 8, 0, 5)] * 9 + [
        ("A001", 10, "GPRS", 8, 0, 5),
        ("A001", 11, "SMS", 8, 0, 5),
    ]
    events += [("A001", 11, "GPRS", 8, None, 5)] + [("B002", 11, "GPRS", 9, 0, 5)] * 10
    schema = "event_id long, raw_id string, ts timestamp, protocol string, tag_id long, east double, hdop double"
    events_df = create_df(
        spark,
        schema,
        2
        * [
            (event_id, ind, hour(h), *rest)
            for event_id, (ind, h, *rest) in enumerate(events)
        ],
    )
    fixes = unproject(
        events_df.selectExpr("*", "6e5 + east AS x", "1.1e6 AS y", "0D AS battery"),
        DEFAULTS.projection,
    )
    register = create_df(
        spark,
        to_ddl(REGISTER_SCHEMA),
        [{"ind": "A001", "tag_lost": hour(10)}, {"ind": "B002"}],
    )
    with session_settings(spark, tuning):
        errors = materialize(
            gps_error.compute_stationary_tag_errors(
                materialize(fixes.drop("x", "y")), register
            )
        )
        actual = collect_tuples(gps_error.gps_error_profile(errors))
    expected = [
        (-1, 3 * times, 1, 1, 2, 1),
        (0, 2 * times, 1, 0, 0, 1),
        (1, 4 * times, 1, 12, 30, 0.75),
    ]
    assert actual == [
        pytest.approx(row, abs=1e-4)
        for row in [*expected, (10, 10 + times, 2, 0, 0, 1)]
    ]


def test_audit_reports_inconsistencies_and_suggests_match_for_mistyped_id(spark):
    events = [
        (1, "A001 old", -24 * 40, 7),
        (2, "A001 new", 0, 7),
        (2, "A001 new", 0, 7),
        (3, "A001 new", 11, 8),
        (4, "B002", 0, 7),
        (5, "a001", 0, 7),
        (6, "Z999", 0, None),
        (7, "[FRP", 0, 7),
        (8, None, 0, 7),
    ]
    schema = "event_id long, raw_id string, ts timestamp, tag_id long"
    fixes = create_df(
        spark,
        schema,
        [(event_id, raw_id, hour(h), tag_id) for event_id, raw_id, h, tag_id in events],
    )
    register_rows = [
        ("A001", 2021, "2021", day(0), hour(10)),
        {"ind": "B002"},
        {"ind": "C003"},
    ]
    assert collect_tuples(
        audit_register(fixes, create_df(spark, to_ddl(REGISTER_SCHEMA), register_rows))
    ) == [
        ("A001", True, 3, 2, 2, 1, 1, 1, None),
        ("B002", True, 1, 1, 1, 0, 0, 0, None),
        ("C003", True, 0, 0, 0, 0, 0, 0, None),
        ("Z999", False, 1, 1, 0, 0, 0, 0, None),
        ("a001", False, 1, 1, 1, 0, 0, 0, "A001"),
    ]


def test_only_newer_revisions_take_effect(spark):
    archive_rows = [
        {"event_id": 1, "revision_id": 5, "withdrawn": False},
        {"event_id": 2, "withdrawn": False},
    ]
    incoming = [(4, 1, False), (6, 2, False), (7, 2, True), (7, 2, True), (3, 9, False)]
    revision_rows = [
        dict(zip(("revision_id", "event_id", "withdrawn"), row)) for row in incoming
    ]
    effective = revisions.get_effective_revisions(
        create_df(spark, to_ddl(FIX_ARCHIVE_SCHEMA), archive_rows),
        create_df(spark, to_ddl(INPUT_SCHEMAS["fix_revisions"]), revision_rows),
    )
    assert collect_tuples(effective, "event_id", "revision_id", "withdrawn") == [
        (2, 7, True),
        (9, 3, False),
    ]


def test_only_latest_edit_takes_effect_and_no_ops_are_skipped(spark):
    register = create_df(
        spark,
        to_ddl(REGISTER_SCHEMA),
        [{"ind": "A", "cohort": "2020"}, {"ind": "B", "cohort": "2020"}],
    )
    incoming = [
        (1, "A", "2021"),
        (2, "A", "2020"),
        (4, "B", None),
        (3, "B", "2022"),
        (5, "C", "2024"),
    ]
    rows = [dict(zip(("edit_id", "ind", "cohort"), row)) for row in incoming]
    edits = create_df(spark, to_ddl(INPUT_SCHEMAS["register_edits"]), rows)
    assert collect_tuples(
        revisions.get_effective_edits(register, edits), "ind", "cohort"
    ) == [("B", None), ("C", "2024")]
