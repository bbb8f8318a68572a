"""Test summaries of recurring stop sites against hand-computed results."""

import pytest

from tests.rows import day, create_df, hour, collect_rounded, square, collect_tuples
from trackframe.functions.geometry import RING_TYPE
from trackframe.functions.projection import project
from trackframe.operators.stops import (
    summarize_stop_revisits,
    summarize_stop_site_habitats,
    summarize_stop_sites,
)

STOPS_SCHEMA = "ind string, first_ts timestamp, last_ts timestamp, x double, y double, site_no long"
AREAS_SCHEMA = f"habitat string, ring {RING_TYPE}"

# (individual, day offset, UTC start hour, duration in hours, x, site number)
STAYS = [
    ("A", 0, 5, 1, 0, 0),
    ("A", 0, 18, 1, 0, 0),
    ("A", 1, 9, 2, 900, -1),
    ("A", 2, 9, 1, 10, 0),
    ("A", 30, 9, 1, 10, 0),
    ("A", 30, 12, 2, 500, 1),
    ("B", 2, 9, 1, 30, 0),
    ("B", 3, 9, 2, 500, 1),
    ("C", 3, 9, 2, 700, -1),
]


@pytest.fixture(scope="module")
def stops(spark):
    rows = [
        (ind, hour(24 * d + h), hour(24 * d + h + duration), x, 0, site)
        for ind, d, h, duration, x, site in STAYS
    ]
    return create_df(spark, STOPS_SCHEMA, rows)


def test_site_summary_reports_centre_and_individual_with_longest_dwell_time(stops):
    sites = summarize_stop_sites(stops)
    assert collect_tuples(sites.drop("lon", "lat")) == [
        (0, 5, 2, 4, 5, day(0), day(30), "A", 0.8, 10, 0),
        (1, 2, 2, 2, 4, day(3), day(30), "A", 0.5, 500, 0),
    ]
    reprojected = collect_tuples(project(sites.select("lon", "lat")), "x", "y")
    assert reprojected == [
        pytest.approx(point, abs=0.01) for point in [(10, 0), (500, 0)]
    ]


def test_revisits_are_evaluated_on_dates_when_individual_has_any_stop(stops):
    assert collect_rounded(summarize_stop_revisits(stops)) == [
        ("A", 0, 4, 3, 4, 0.5, 0.6667, 15, 28),
        ("A", 1, 1, 1, 2, 0.25, None, None, None),
        ("B", 0, 1, 1, 1, 0.3333, 0, None, None),
        ("B", 1, 1, 1, 2, 0.6667, None, None, None),
    ]


def test_stop_counts_once_per_containing_habitat_or_as_unmapped(
    spark, stops, as_if_huge
):
    polygons = [
        ("park", square(0, 0, 10)),
        (" Park", square(-5, -5, 10)),
        ("lake", square(10, -1, 5)),
        ("wood", None),
    ]
    assert collect_tuples(
        summarize_stop_site_habitats(stops, create_df(spark, AREAS_SCHEMA, polygons))
    ) == [
        (0, "lake", 2, 2, 0.4),
        (0, "park", 4, 4, 0.8),
        (0, "unmapped", 1, 1, 0.2),
        (1, "unmapped", 2, 4, 1),
    ]


def test_unclustered_stops_produce_empty_summaries(spark, stops):
    unclustered = stops.filter("site_no < 0")
    areas = create_df(spark, AREAS_SCHEMA, [])
    assert (
        collect_tuples(summarize_stop_sites(unclustered))
        == collect_tuples(summarize_stop_revisits(unclustered))
        == collect_tuples(summarize_stop_site_habitats(unclustered, areas))
        == []
    )
