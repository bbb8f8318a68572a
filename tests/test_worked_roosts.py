"""Test roost detection and derived metrics against hand-computed results."""

from tests.rows import (
    day,
    create_df,
    hour,
    create_tracks_df,
    collect_rounded,
    tracks,
    collect_tuples,
)
from trackframe.operators import communal, night_activity, roost_sites, roosts

OCTOBER_DAY_OFFSET = 125


def nights(spark, rows):
    """Create a DataFrame of 2021-cohort roosts on the Greenwich meridian from (individual, day, x) rows."""
    schema = "cohort string, ind string, night date, x double, y double, lat double, lon double"
    return create_df(
        spark, schema, [("2021", ind, day(d), x, 0, 48, 0) for ind, d, x in rows]
    )


def test_roost_is_nightly_median_position_with_std_in_metres(spark):
    def make_fix(hour_offset, lat, lon, x, y, **overrides):
        return (
            dict(
                ind="A",
                cohort="2021",
                sunpos="night",
                ts=hour(hour_offset),
                lat=lat,
                lon=lon,
                x=x,
                y=y,
            )
            | overrides
        )

    fixes = [
        make_fix(12, 48.0, 2.4, 0, 0),
        make_fix(23, 48.1, 2.0, 0, 8),
        make_fix(25, 48.3, 2.1, 6, 0),
        make_fix(35.9, 49.0, 2.9, 6, 8),
        make_fix(36, 48.5, 2.5, 1, 1),
        make_fix(24, 0, 0, 9, 9, sunpos="twilight"),
        make_fix(24, 0, 0, 9, 9, ind="B", cohort=None),
    ]
    # The sample variances are 12 and 64 / 3, so std_m is sqrt(100 / 3).
    assert collect_rounded(
        roosts.night_roosts(tracks(spark, fixes)), "night", "lat", "lon", "n", "std_m"
    ) == [(day(0), 48.2, 2.25, 4, 5.7735), (day(1), 48.5, 2.5, 1, None)]


def test_stay_ends_after_shift_over_30_m_or_missing_night(spark):
    roosts_df = nights(
        spark, [("A", 0, 0), ("A", 1, 30), ("A", 2, 60.5), ("A", 4, 60.5)]
    )
    assert collect_tuples(
        roosts.roost_shifts(roosts_df),
        "night",
        "gap_nights",
        "shift_m",
        "stay_no",
        "stay_nights",
    ) == [
        (day(0), None, None, 1, 2),
        (day(1), 1, 30, 1, 2),
        (day(2), 1, 30.5, 2, 1),
        (day(4), 2, 0, 3, 1),
    ]


def test_commute_uses_daytime_fixes_of_next_date(spark):
    fixes = [
        ("A", 10, 9, 9),
        ("A", 32, 30, 40),
        ("A", 33, 0, 500),
        ("A", 34, 500, 0),
        ("A", 35, 0, 100),
    ]
    fixes_df = create_tracks_df(
        spark, [*fixes, ("A", 44, 900, 0, "twilight")], sunpos="day"
    )
    commutes = roosts.roost_commutes(nights(spark, [("A", 0, 0)]), fixes_df)
    assert collect_tuples(commutes) == [("A", day(0), 4, 300, 500, hour(33))]


def test_site_includes_core_and_border_roosts_and_excludes_noise(spark):
    roosts_df = nights(
        spark, [("A", 0, 0), ("A", 1, 10), ("B", 1, 20), ("C", 1, 50), ("C", 2, 500)]
    )
    assert collect_tuples(
        roost_sites.roost_sites(roost_sites.assign_sites(roosts_df))
    ) == [(0, 4, 3, 2, 3, 20, 0)]


def test_arrival_and_departure_are_midpoints_of_adjacent_fixes(spark):
    fixes = create_tracks_df(
        spark,
        [
            ("A", h, x, 0)
            for h, x in [(14, 0), (18, 151), (20, 150), (27, 0), (28, 900)]
        ],
    )
    roost_times = night_activity.estimate_roost_times(
        nights(spark, [("A", 0, 0)]), fixes
    )
    assert collect_tuples(
        roost_times,
        "arrival_ts",
        "arrival_error_min",
        "departure_ts",
        "departure_error_min",
    ) == [(hour(19), 60, hour(27.5), 30)]
    # At 48 degrees north on 1 June, sunset starts at 19:48 and sunrise ends at 04:07.
    ((minutes_after_sunset, minutes_after_sunrise),) = collect_tuples(
        roost_times, "arrival_sun_min", "departure_sun_min"
    )
    assert -52 < minutes_after_sunset < -46 and -41 < minutes_after_sunrise < -35


def test_night_movement_compares_first_and_second_half_of_night(spark):
    fixes = create_tracks_df(
        spark,
        [("A", 22, 0, 0), ("A", 23, 20, 0), ("A", 24, 410, 0), ("A", 47, 0, 0)],
        sunpos="night",
    )
    movements = night_activity.detect_night_movements(
        nights(spark, [("A", 0, 200), ("A", 1, 0)]), fixes
    )
    assert collect_tuples(movements) == [
        ("A", day(0), 2, 1, 180, 400, True),
        ("A", day(1), 1, 0, 0, None, None),
    ]


def test_communal_rates_filter_neighbours_by_regular_use_and_radius(spark):
    regular_rows = [("B", OCTOBER_DAY_OFFSET + night, 20) for night in range(3)]
    roosts_df = nights(
        spark,
        [
            ("A", OCTOBER_DAY_OFFSET, 0),
            ("A", OCTOBER_DAY_OFFSET + 1, 1000),
            *regular_rows,
            ("B", OCTOBER_DAY_OFFSET + 3, 1005),
        ],
    )
    assert collect_tuples(
        communal.regular_communal_rate(roosts_df), "ind", "n_communal", "n_nights"
    ) == [("A", 1, 2), ("B", 0, 4)]
    assert collect_tuples(
        communal.communal_radius_sweep(roosts_df, [10, 25]),
        "ind",
        "radius_m",
        "communal_rate",
    ) == [("A", 10, 0.5), ("A", 25, 1), ("B", 10, 0.25), ("B", 25, 1)]


def test_site_fidelity_counts_returns_to_own_roosts_from_previous_winter(spark):
    first_winter = [
        ("A", OCTOBER_DAY_OFFSET, 0),
        ("A", OCTOBER_DAY_OFFSET + 1, 5),
        ("B", OCTOBER_DAY_OFFSET, 100),
    ]
    second_winter = [
        ("A", OCTOBER_DAY_OFFSET + 365 + night, x)
        for night, x in enumerate([0, 35, 36, 100])
    ]
    assert collect_tuples(
        communal.winter_site_fidelity(nights(spark, first_winter + second_winter))
    ) == [("A", 2022, 4, 2, 2, 0.5)]
