"""Test jobs end to end on a small synthetic study with hand-computed results."""

import pytest

from tests.flock import write_study_tables
from tests.rows import hour, collect_dicts, run, collect_tuples
from trackframe.plans.study import Study

# (lon, lat) coordinates of a roughly 11 x 7 m triangle, an interior point and a distant point.
CORNERS = [(2.3611, 48.844), (2.3612, 48.844), (2.3612, 48.8441)]
INSIDE, AWAY = (2.36118, 48.84402), (2.4, 48.9)

HOURS_PER_YEAR = 365 * 24

# (hours since 2021-06-01 00:00, position). YNG1 is the only juvenile and has a fix at each corner on three nights.
TRACKS = {
    "YNG1": [
        (24 * night + i / 2, corner)
        for night in range(3)
        for i, corner in enumerate(CORNERS)
    ],
    "STIL": [(12, INSIDE), (36, INSIDE), (HOURS_PER_YEAR + 12, INSIDE)],
    "LOOP": [(12, CORNERS[0]), (13, CORNERS[1]), (36, AWAY), (60, CORNERS[0])],
    "WINT": [(h, INSIDE) for h in (12, 36, 24 * 250 + 12)],
    "LONE": [(84, INSIDE)],
}


@pytest.fixture(scope="module")
def small_study(spark, tmp_path_factory) -> Study:
    fixes = [
        {"raw_id": ind, "ts": hour(h), "lon": lon, "lat": lat}
        for ind in TRACKS
        for h, (lon, lat) in TRACKS[ind]
    ]
    register = [{"ind": "YNG1", "birthyear": 2021, "cohort": "2021"}]
    return Study(
        spark,
        write_study_tables(
            tmp_path_factory.mktemp("small"), fixes=fixes, individuals=register
        ),
    )


def test_pooled_cooccurrence_requires_three_in_season_dates_across_years(small_study):
    # YNG1 and STIL qualify. LOOP is present on only two dates, and WINT's third date is in February.
    assert collect_tuples(
        run(small_study, "pooled_area_cooccurrence").drop("hull")
    ) == [(0, 9, 3, 2)]


def test_map_layers_preserve_all_points_of_stationary_and_closed_tracks(small_study):
    features = {
        (layer, ind, feature_no): (
            label,
            geometry_type,
            [tuple(point.values()) for point in coords],
        )
        for layer, ind, feature_no, label, geometry_type, coords in map(
            dict.values, collect_dicts(run(small_study, "export_map_layers"))
        )
    }
    label, geometry_type, vertices = features.pop(("candidates", "YNG1", 0))
    assert (label, geometry_type) == ("1", "Polygon")
    assert vertices == [
        pytest.approx(corner, abs=1e-7) for corner in [*CORNERS, CORNERS[0]]
    ]

    expected = {}
    for ind, track in TRACKS.items():
        points, phase = [point for _, point in track], (
            "night" if ind == "YNG1" else "day"
        )
        expected |= {
            ("fixes", ind, feature_no): (phase, "Point", [point])
            for feature_no, point in enumerate(points)
        }
        expected |= (
            {("tracks", ind, 0): (None, "LineString", points)} if ind != "LONE" else {}
        )
    for feature_no, night in enumerate(["2021-05-31", "2021-06-01", "2021-06-02"]):
        expected["roosts", "YNG1", feature_no] = (night, "Point", [(2.3612, 48.844)])
    assert features == expected
