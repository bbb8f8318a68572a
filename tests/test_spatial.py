"""Tests for spatial joins and the territory and roost rules built on them."""

import math
import random
from datetime import date
from itertools import combinations, product

import pytest

from tests import brute_force
from tests.rows import (
    LARGE_SCALE_CONF,
    create_df,
    hour,
    collect_dicts,
    ring,
    run,
    session_settings,
    square,
    tracks,
    collect_tuples,
)
from trackframe.functions.geometry import RING_TYPE
from trackframe.operators import communal, spatial, territories
from trackframe.operators.crowds import count_neighbours
from trackframe.operators.territory_reports import territory_overlaps

HULLS_SCHEMA = f"ind string, c int, area_year int, area_m2 double, hull {RING_TYPE}"


def holds(polygon, point) -> bool:
    edges = brute_force.sides(polygon)
    on_boundary = any(
        brute_force.turn(a, b, point) == 0 and min(a, b) <= point <= max(a, b)
        for a, b in edges
    )
    n_crossings = sum(
        (a[1] > point[1]) != (b[1] > point[1])
        and brute_force.turn(a, b, point) * (b[1] - a[1]) > 0
        for a, b in edges
    )
    return on_boundary or n_crossings % 2 == 1


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF], ids=["interpreted", "compiled"]
)
def test_spatial_join_includes_points_on_vertices_edges_and_cell_boundaries(
    spark, limits
):
    rng = random.Random(5)
    grid = [(32.0 * col, 32.0 * row) for col, row in product(range(-12, 13), repeat=2)]
    polygons = [rng.choices(grid, k=size) for size in (1, 2, 2, 3, 3, 4, 5, 6, 9, 40)]
    points = tracks(
        spark, [{"ind": "A", "ts": hour(0), "x": x, "y": y} for x, y in grid]
    )
    areas = create_df(
        spark,
        f"id int, ring {RING_TYPE}",
        [(i, ring(*polygon)) for i, polygon in enumerate(polygons)],
    )
    expected = [
        (i, *point)
        for i, polygon in enumerate(polygons)
        for point in grid
        if holds(polygon, point)
    ]
    with session_settings(spark, limits):
        assert (
            collect_tuples(spatial.spatial_join(points, areas), "id", "x", "y")
            == expected
        )


def test_radius_join_includes_pairs_at_exact_radius(spark):
    rng = random.Random(6)
    points = [
        (i % 2, i, 5.0 * rng.randint(-20, 20), 5.0 * rng.randint(-20, 20))
        for i in range(300)
    ]
    df = create_df(
        spark, "g int, id int, x double, y double", [*points, (0, -1, None, None)]
    )
    expected = [
        (a[1], b[1])
        for a in points
        for b in points
        if a[0] == b[0] and math.dist(a[2:], b[2:]) <= 25
    ]
    assert (
        collect_tuples(
            spatial.join_within_radius(df, df, 25, on=["g"]).selectExpr(
                "a.id AS a", "b.id AS b"
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "limits", [{}, LARGE_SCALE_CONF], ids=["whole tiles", "tiles in shares"]
)
def test_count_neighbours_in_dense_clusters_with_duplicate_points_and_ties(
    spark, limits
):
    rng = random.Random(8)
    coords = [(5.0 * rng.randint(-8, 8), 5.0 * rng.randint(-8, 8)) for _ in range(300)]
    coords += (
        [(rng.gauss(400, 15), rng.gauss(90, 15)) for _ in range(200)]
        + [(900.0, 900.0)] * 80
        + [(-3e3, 0.0)]
    )
    points = {f"{rng.choice('Aé🐦ｚ')}{i}": coord for i, coord in enumerate(coords)}
    rows = [(0, ind, *coord) for ind, coord in points.items()] + [
        (1, "other night", 0.0, 0.0),
        (0, "lost", None, None),
    ]
    with session_settings(spark, limits):
        actual = collect_tuples(
            count_neighbours(
                create_df(spark, "night int, ind string, x double, y double", rows),
                25,
                ["night"],
            )
        )
    assert len(actual) == len(points) + 1 and actual[-1] == (
        1,
        "other night",
        0,
        None,
        None,
    )
    for _, ind, n_near, nearest, distance_m in actual[:-1]:
        distances = sorted(
            (math.dist(points[ind], coord), other)
            for other, coord in points.items()
            if other != ind
        )
        neighbours = [pair for pair in distances if pair[0] <= 25]
        assert (n_near, distance_m, nearest) == pytest.approx(
            (len(neighbours), *neighbours[0]) if neighbours else (0, None, None)
        )


def expected_overlaps(hulls: dict) -> dict:
    overlaps = {
        (a, b): brute_force.intersection_area(hulls[a], hulls[b])
        for a, b in combinations(sorted(hulls), 2)
    }
    return {pair: area for pair, area in overlaps.items() if area > 0.01}


def test_overlaps_of_crossing_nested_touching_and_identical_hulls(spark):
    rng = random.Random(7)
    hulls = {
        f"R{n:02}": brute_force.hull(
            [(rng.randint(0, 9) * 70.0, rng.randint(0, 9) * 70.0) for _ in range(4)]
        )
        for n in range(14)
    }
    hulls |= {"same": hulls["R00"], "west": [(-9.0, 0.0), (0.0, 0.0), (0.0, 600.0)]}
    hulls = {ind: hull for ind, hull in hulls.items() if len(hull) > 2}
    rows = [
        (ind, 0, 2021, brute_force.intersection_area(hull, hull), ring(*hull))
        for ind, hull in hulls.items()
    ]
    actual = collect_dicts(
        territory_overlaps(
            create_df(
                spark,
                HULLS_SCHEMA,
                [*rows, ("line", 0, 2021, 0.0, ring((0, 0), (600, 600)))],
            )
        )
    )
    assert {
        (row["ind_a"], row["ind_b"]): row["overlap_m2"] for row in actual
    } == pytest.approx(expected_overlaps(hulls))
    assert len(actual) == len(expected_overlaps(hulls))
    (identical,) = (
        row for row in actual if (row["ind_a"], row["ind_b"]) == ("R00", "same")
    )
    assert identical["overlap_share"] == pytest.approx(1)


def test_study_overlaps_match_brute_force(study):
    hulls = {
        row["ind"]: [(v["x"], v["y"]) for v in row["hull"]]
        for row in collect_dicts(study.table("natal_territories"))
    }
    actual = {
        (a, b): area
        for a, b, area in collect_tuples(
            run(study, "territory_overlaps"), "ind_a", "ind_b", "overlap_m2"
        )
    }
    assert actual == pytest.approx(
        expected_overlaps({ind: hull for ind, hull in hulls.items() if len(hull) > 2})
    )


def test_cooccurrence_counts_regular_users_by_distinct_dates_in_area_year(spark):
    visits = {
        "owner": [0, 24, 48],
        "twice": [0, 1, 2, 24],
        "next year": [8760, 8784, 8808],
    }
    fixes = tracks(
        spark,
        [
            {"ind": ind, "ts": hour(hr), "x": 10.0, "y": 10.0}
            for ind in visits
            for hr in visits[ind]
        ],
    )
    areas = create_df(
        spark,
        HULLS_SCHEMA,
        [
            ("owner", 0, 2021, 100.0, square(0, 0, 10)),
            ("owner", 1, 2021, 1.0, square(50, 0, 1)),
        ],
    )
    assert collect_tuples(
        territories.with_cooccurrence(areas, fixes), "c", "cooccur"
    ) == [(0, 1), (1, 0)]
    assert collect_tuples(
        territories.with_cooccurrence(areas, fixes, same_year=False), "c", "cooccur"
    ) == [(0, 2), (1, 0)]


def test_area_without_regular_users_ranks_like_owner_only_area(spark):
    counts = [(0, 0, 3), (1, 1, 9), (2, 4, 30), (3, 1, 3)]
    areas = [
        {"ind": "A", "c": c, "cooccur": n_users, "ndays": n_days}
        for c, n_users, n_days in counts
    ]
    ranked = territories.rank_candidates(
        create_df(
            spark,
            f"{HULLS_SCHEMA}, npoints bigint, ndays bigint, cooccur bigint",
            areas,
        )
    )
    assert collect_tuples(ranked, "c", "area_rank") == [(0, 2), (1, 1), (2, 4), (3, 3)]


def test_communal_roosts(spark):
    def polar_offset(distance_m, angle=0.0):
        return distance_m * math.cos(angle), distance_m * math.sin(angle)

    winter = date(2022, 1, 1)
    # The neighbour's id (None for the subject itself), cohort, night and offset, then the subject's expected flag.
    cases = [
        ("B", "2019", winter, polar_offset(24), 1),
        ("B", "2019", winter, polar_offset(26), 0),
        ("B", "2019", winter, polar_offset(25), 1),
        ("B", "2019", winter, polar_offset(24.99, math.pi / 64), 0),
        (None, "2021", winter, polar_offset(1), 0),
        ("B", "RURAL", winter, polar_offset(1), 0),
        ("B", "2019", date(2021, 8, 31), polar_offset(1), 0),
        ("B", "2019", date(2021, 9, 1), polar_offset(1), 1),
        ("B", "2019", date(2022, 3, 31), polar_offset(1), 1),
        ("B", "2019", date(2022, 4, 1), polar_offset(1), 0),
    ]
    roosts = [("late", "2021", date(2022, 4, 1), 0.0, 0.0)]
    for i, (ind, cohort, night, (dx, dy), _) in enumerate(cases):
        roosts += [(f"S{i}", "2021", date(2021, 7, 1), 1000.0 * i, 0.0)]
        roosts += [(ind or f"S{i}", cohort, night, 1000.0 * i + dx, dy)]
    flagged = communal.communal_by_season(
        create_df(
            spark, "ind string, cohort string, night date, x double, y double", roosts
        )
    )
    assert collect_tuples(flagged.select("ind", "communal").distinct()) == [
        (f"S{n}", case[-1]) for n, case in enumerate(cases)
    ]
