"""Check sun times, projections and ring geometry against published and hand-computed values."""

from datetime import UTC, datetime

import pytest

from tests.rows import create_df, collect_dicts, ring, square, collect_tuples, utc
from trackframe.functions import geometry
from trackframe.functions.projection import (
    Ellipsoid,
    LambertConic,
    from_epsg,
    project,
    unproject,
)
from trackframe.functions.solar import SUN_TIMES, with_sun_phase, with_sun_times

POSITION_SCHEMA = "ts timestamp, lat double, lon double"


def test_sun_times_match_published_values(spark):
    (row,) = collect_dicts(
        with_sun_times(
            create_df(spark, POSITION_SCHEMA, [(utc("2013-03-05"), 50.5, 30.5)])
        )
    )
    times = [
        datetime.fromtimestamp(row[name], UTC).strftime("%H:%M:%S")
        for name in SUN_TIMES
    ]
    assert times == ["03:24:31", "04:38:19", "15:43:34", "16:57:22"]


def test_sun_phase_defaults_to_twilight_when_not_day_or_night(spark):
    cases = [
        (utc("2013-03-05 03:24"), 50.5, 30.5, "night"),
        (utc("2013-03-05 03:25"), 50.5, 30.5, "twilight"),
        (utc("2013-03-05 04:39"), 50.5, 30.5, "day"),
        (utc("2013-03-05 16:58"), 50.5, 30.5, "night"),
        (utc("2024-06-21 12:00"), 80.0, 0.0, "twilight"),
        (utc("2024-06-21 12:00"), None, None, "twilight"),
    ]
    labelled = collect_dicts(
        with_sun_phase(create_df(spark, f"{POSITION_SCHEMA}, expected string", cases))
    )
    assert [row["sunpos"] for row in labelled] == [row["expected"] for row in labelled]


JAMAICA_PROJECTION = LambertConic(
    Ellipsoid(6378206.4, 6378206.4 * (1 - 1 / 294.9787)), 18, -77, 1, 250_000, 150_000
)


@pytest.mark.parametrize(
    ("projection", "lat", "lon", "x", "y"),
    [
        (
            JAMAICA_PROJECTION,
            17 + 55 / 60 + 55.8 / 3600,
            -(76 + 56 / 60 + 37.26 / 3600),
            255_966.58,
            142_493.51,
        ),
        (from_epsg(27571), 48.8440, 2.3611, 601_805.127, 1_127_059.443),
        (from_epsg(2154), 46.5, 3.0, 700_000.0, 6_600_000.0),
        (from_epsg(32631), 0.0, 0.0, 166_021.443, 0.0),
        (from_epsg(32631), 45.0, 3.0, 500_000.0, 4_982_950.400),
        (from_epsg(32731), -45.0, 3.0, 500_000.0, 5_017_049.600),
    ],
)
def test_projection_round_trip(spark, projection, lat, lon, x, y):
    projected = project(
        create_df(spark, "lat double, lon double", [(lat, lon)]), projection
    ).drop("lat", "lon")
    (point,) = collect_dicts(unproject(projected, projection))
    assert (point["x"], point["y"]) == pytest.approx((x, y), abs=0.01)
    assert (point["lat"], point["lon"]) == pytest.approx((lat, lon), abs=1e-7)


def test_filter_on_derived_column_does_not_inline_expression(spark):
    positions = spark.range(3).selectExpr(
        "timestamp_seconds(id) AS ts", "double(id) AS lat", "double(id) AS lon"
    )
    filtered = project(with_sun_phase(positions)).filter("sunpos = 'night' AND x > 0")
    assert len(filtered._jdf.queryExecution().optimizedPlan().toString()) < 20_000


def test_centroids(spark):
    l_shape = ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 3), (0, 3))
    shapes = [
        square(0, 0, 10),
        l_shape,
        [*l_shape[::-1], l_shape[-1]],
        ring((0, 0), (4, 2)),
        ring((3, 4)),
        ring((1, None)),
        [],
        None,
    ]
    centroids = geometry.with_centroid(
        create_df(spark, f"id int, hull {geometry.RING_TYPE}", enumerate(shapes))
    )
    assert [
        row[1:] for row in collect_tuples(centroids, "id", "area_m2", "x", "y")
    ] == [
        (100, 5, 5),
        (6, 1.5, 1),
        (6, 1.5, 1),
        (0, 2, 1),
        (0, 3, 4),
        *[(None, None, None)] * 3,
    ]


def test_distance_to_ring_uses_nearest_point_of_polygon(spark):
    cases = [
        (square(0, 0, 10), 13.0, 14.0, 5.0),
        (square(0, 0, 10), 5.0, -2.0, 2.0),
        (square(0, 0, 10), 5.0, 5.0, 0.0),
        (ring((0, 0), (10, 0)), 4.0, 0.0, 0.0),
        (ring((0, 0), (10, 0)), -4.0, 0.0, 4.0),
        (ring((0, 0)), 3.0, 4.0, 5.0),
    ]
    cases_df = create_df(
        spark, f"hull {geometry.RING_TYPE}, x double, y double, expected double", cases
    )
    results = collect_tuples(
        cases_df.selectExpr(
            "expected", geometry.distance_to_ring(geometry.edges("hull"), "x", "y")
        )
    )
    assert all(expected == distance for expected, distance in results)
