"""Tests for track loading, spike removal and resampling rules."""

import math

import pytest

from tests.rows import create_df, hour, session_settings, tracks, collect_tuples, utc
from trackframe import tuning
from trackframe.operators import loading, spikes
from trackframe.operators.resampling import resample_hourly
from trackframe.sources.schemas import FIX_SCHEMA, REGISTER_SCHEMA, to_ddl
from trackframe.sources.tables import InputError


def load(spark, fixes, individuals=()):
    rows = [
        {"raw_id": "A001 [1]", "ts": hour(i), "lat": 48.0, "lon": 2.0} | fix
        for i, fix in enumerate(fixes)
    ]
    return loading.load_tracks(
        create_df(spark, to_ddl(FIX_SCHEMA), rows),
        create_df(spark, to_ddl(REGISTER_SCHEMA), individuals),
    )


def test_drops_sms_non_study_and_null_key_fixes(spark):
    invalid_fixes = [
        {"protocol": "SMS"},
        {"raw_id": "[FRP-2]"},
        {"raw_id": None},
        {"ts": None},
    ]
    valid_fixes = [
        {"raw_id": "A", "protocol": "sms"},
        {"raw_id": " B001", "protocol": "SMS "},
        {"raw_id": "🐦é123"},
    ]
    assert collect_tuples(load(spark, invalid_fixes + valid_fixes), "ind") == [
        (" B00",),
        ("A",),
        ("🐦é12",),
    ]


def test_invalid_readings_become_null_and_deduplication_prefers_valid_ones(spark):
    unique_fixes = [
        {"lat": math.nan},
        {"lat": 90.0, "battery": math.inf},
        {"lon": 180.0, "battery": 5.0},
    ]
    duplicate_fixes = [
        {"lat": None},
        {"lat": 48.2},
        {"lat": 48.1},
        {"lat": 48.1, "battery": 70.0},
    ]
    tracks_df = load(
        spark, unique_fixes + [fix | {"ts": hour(9)} for fix in duplicate_fixes]
    )
    assert collect_tuples(tracks_df, "ts", "lat", "lon", "battery") == [
        (hour(0), None, None, None),
        (hour(1), None, None, None),
        (hour(2), 48.0, 180.0, 5.0),
        (hour(9), 48.1, 2.0, 70.0),
    ]


def test_register_adds_cohort_and_age_and_drops_fixes_after_tag_loss(spark):
    timestamps = [
        "2021-04-30 23:59:59",
        "2021-05-01",
        "2022-04-30",
        "2022-05-01",
        "2022-05-01 00:00:01",
    ]
    fixes = [{"ts": utc(ts)} for ts in timestamps] + [{"raw_id": "ZZZZ"}]
    entries = [
        {
            "ind": "A001",
            "birthyear": 2021,
            "cohort": "2021",
            "tag_lost": utc("2022-05-01"),
        }
    ]
    expected = [("2021", -1), ("2021", 0), ("2021", 0), ("2021", 1), (None, None)]
    assert collect_tuples(load(spark, fixes, entries), "cohort", "age") == expected

    register_df = create_df(spark, to_ddl(REGISTER_SCHEMA), entries)
    base_df = load(spark, fixes).drop("cohort", "age")
    enriched_df = loading.with_age(
        loading.with_cohort(loading.drop_lost_tags(base_df, register_df), register_df),
        register_df,
    )
    assert collect_tuples(enriched_df, "cohort", "age") == expected


def test_rejects_invalid_input_schema(spark):
    with pytest.raises(
        InputError, match="ts is string, but must be timestamp; lat is missing"
    ):
        loading.load_tracks(
            create_df(spark, "raw_id string, ts string", []),
            create_df(spark, to_ddl(REGISTER_SCHEMA), []),
        )


# One individual per case: (hours between fixes, eastings in kilometres, indices of the fixes to be dropped).
SPIKE_CASES = {
    "at the speed limit": (1, [0, 65, 0], [1]),
    "just below both limits": (1, [0, 59.9, 0], []),
    "two that vouch for each other": (1, [0, 70, 70, 0], []),
    "all at once": (1, [0, 70, 0, 70, 0], [1, 2, 3]),
    "slow but far": (24, [0, 60, 0], [1]),
    "ends always stay": (1, [900, 0, 0, 900], []),
    "across a fix without position": (0.25, [0, None, 40, None, 0], [2]),
    "hidden by a faster one": (2, [0, 0, 100, 900, 100, 0], [3]),
    "exposed by a faster one": (2, [0, 0, 100, 900, 0, 0], [2, 3]),
}


@pytest.mark.parametrize("slice_hours", [None, 1, 4])
def test_drops_spikes(spark, slice_hours):
    fixes = [
        {
            "ind": name,
            "ts": hour(i * gap_hours),
            "x": km and km * 1000.0,
            "y": None if km is None else 0.0,
            "age": i,
        }
        for name, (gap_hours, eastings_km, _) in SPIKE_CASES.items()
        for i, km in enumerate(eastings_km)
    ]
    expected = sorted(
        (fix["ind"], fix["age"])
        for fix in fixes
        if fix["age"] not in SPIKE_CASES[fix["ind"]][2]
    )
    slice_conf = (
        {tuning.HOT_KEY_ROWS.key: 1, tuning.SLICE_SECONDS.key: slice_hours * 3600}
        if slice_hours
        else {}
    )
    with session_settings(spark, slice_conf):
        assert (
            collect_tuples(spikes.drop_spikes(tracks(spark, fixes)), "ind", "age")
            == expected
        )


def test_speed_and_distance_filters_run_independently(spark):
    path = [(0, 0), (0.1, 10), (0.2, 0), (24, 60), (48, 0)]
    fixes_df = tracks(
        spark,
        [
            {"ind": "A", "ts": hour(offset), "x": km * 1000.0, "y": 0.0}
            for offset, km in path
        ],
    )
    assert max(
        collect_tuples(spikes.drop_speed_spikes(fixes_df).filter("x > 0"), "x")
    ) == (60_000,)
    assert collect_tuples(
        spikes.drop_distance_spikes(fixes_df).filter("x > 0"), "x"
    ) == [(10_000,)]


@pytest.mark.parametrize(
    ("limit", "times", "expected"),
    [
        (3, ["09:00", "10:30", "12:00"], {9: 0, 11: 1, 12: 2}),
        (3, ["09:50", "10:10"], {10: 1}),
        (3, ["10:15", "10:55"], {}),
        (3, ["10:09"], {10: 0}),
        (2, ["09:00", "10:24", "12:00"], {9: 0, 12: 2}),
        (12, ["09:00", "15:00"], {11: 0, 15: 1}),
    ],
)
def test_hourly_resampling_selects_nearest_fix(spark, limit, times, expected):
    fixes = [
        {"ind": "A", "ts": utc(f"2021-06-01 {time}"), "battery": float(i)}
        for i, time in enumerate(times)
    ]
    actual = collect_tuples(
        resample_hourly(tracks(spark, fixes), limit), "hour_ts", "battery"
    )
    assert actual == [(hour(offset), i) for offset, i in expected.items()]


def test_hourly_rows_are_deduplicated_per_individual(spark):
    fixes = [{"ind": ind, "ts": hour(offset)} for ind in "AB" for offset in (0, 30)]
    assert collect_tuples(resample_hourly(tracks(spark, fixes)), "ind", "hour_ts") == [
        ("A", hour(30)),
        ("B", hour(30)),
    ]
