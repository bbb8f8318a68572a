"""Test area, habitat and territory operators against hand-computed and brute-force results."""

import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.rows import (
    day,
    create_df,
    hour,
    create_tracks_df,
    collect_dicts,
    ring,
    collect_rounded,
    run,
    square,
    collect_tuples,
)
from trackframe.functions.geometry import RING_TYPE
from trackframe.kernels import cover
from trackframe.kernels.cover import covered_areas, union_sides
from trackframe.operators import (
    areas,
    habitats,
    home_ranges,
    spatial,
    summaries,
    territory_reports,
)
from trackframe.operators.habitats import habitat_selection
from trackframe.operators.territories import with_cooccurrence

AREAS_SCHEMA = f"area_id long, habitat string, area_year int, ring {RING_TYPE}"
RANKED_AREAS_SCHEMA = (
    f"ind string, area_rank int, area_year int, cooccur long, hull {RING_TYPE}"
)

HOURS_PER_YEAR = 365 * 24


@pytest.fixture
def park(spark):
    return create_df(spark, AREAS_SCHEMA, [(1, "park", 2021, square(0, 0, 100))])


def test_visits_span_block_boundaries_and_gaps_of_exactly_24_hours(spark, park):
    # The gap between fixes 61 and 62 is exactly 24 hours; the gap between 123 and 124 is slightly longer.
    hours = [*range(62), *range(85, 147), *(170.01 + h for h in range(4))]
    fixes = create_tracks_df(
        spark, [("A", h, 101 if i in (9, 126) else 100, 0) for i, h in enumerate(hours)]
    )
    assert collect_tuples(
        areas.area_visits(fixes, park), "first_ts", "last_ts", "n_fixes"
    ) == [
        (hour(0), hour(8), 9),
        (hour(10), hour(146), 114),
        (hour(170.01), hour(171.01), 2),
        (hour(173.01), hour(173.01), 1),
    ]


def test_cooccurrence_requires_three_distinct_dates_per_individual(spark, park):
    hours = {"A": [0, 24, 48], "B": [0, 1, 2, 24], "C": [0, 24, HOURS_PER_YEAR]}
    fixes = create_tracks_df(
        spark,
        [
            *((ind, h, 100, 100) for ind in hours for h in hours[ind]),
            ("B", 48, 101, 100),
        ],
    )
    assert collect_tuples(
        areas.area_cooccurrence(fixes, park), "cooccur_year", "cooccur_all"
    ) == [(1, 2)]


def test_habitat_use_counts_fix_once_per_containing_habitat(spark):
    polygons = [
        (1, " Park", None, square(0, 0, 9)),
        (2, "park", None, square(0, 0, 5)),
        (3, "", None, square(0, 0, 2)),
    ]
    fixes = create_tracks_df(
        spark,
        [("A", 0, 1, 1), ("A", 1, 4, 4), ("B", 0, 9, 9), ("B", 1, 50, 0)],
        sunpos="day",
    )
    result = areas.habitat_use(fixes, create_df(spark, AREAS_SCHEMA, polygons))
    assert collect_tuples(
        result, "habitat", "n_fixes", "n_individuals", "fix_share"
    ) == [("park", 3, 2, 0.75), ("unknown", 1, 1, 0.25), ("unmapped", 1, 1, 0.25)]


def test_nearest_site_uses_boundary_distance_and_breaks_ties_by_lowest_id(spark, park):
    sites = create_df(
        spark,
        "site_id long, x double, y double",
        [(3, 130, 140), (2, 50, -50), (1, -51, 50)],
    )
    assert collect_tuples(spatial.find_nearest_site(park, sites)) == [(1, 2, 50)]


def test_home_range_excludes_farthest_five_percent_of_fixes(spark):
    points = [(0, 0), (10, 0), (10, 10), (0, 10), *[(5, 5)] * 15, (5, 110)]
    fixes = create_tracks_df(
        spark, [("A", h, *point) for h, point in enumerate(points)]
    )
    assert collect_tuples(home_ranges.home_range_polygons(fixes)) == [
        ("A", 2021, 20, 19, 100, 600, square(0, 0, 10))
    ]
    cells = summaries.build_space_use_grid(fixes.withColumnRenamed("ts", "hour_ts"))
    assert collect_tuples(cells, "cell_x", "cell_y", "n_hours", "n_dates") == [
        (0, 0, 19, 1),
        (0, 1, 1, 1),
    ]


def test_habitat_selection_computes_availability_from_polygon_union(spark):
    corners = [(0, 0), (100, 0), (100, 100), (0, 100)]
    fixes = create_tracks_df(
        spark,
        [*(("A", h, *point) for h, point in enumerate(corners)), ("lone", 0, 5, 5)],
    )
    polygons = [
        (1, "park", None, square(-10, -10, 50)),
        (2, "Park ", None, square(20, 20, 40)[::-1]),
        (3, "park", None, square(-10, -10, 50)),
        (4, "lake", None, square(101, 0, 50)),
        (5, "wood", None, []),
    ]
    # Within the home range, the park covers two 40 x 40 squares minus their 20 x 20 overlap.
    assert collect_rounded(
        habitat_selection(fixes, create_df(spark, AREAS_SCHEMA, polygons), tile_m=32)
    ) == [
        ("A", 2021, "lake", 0, 0, 0, None),
        ("A", 2021, "park", 1, 0.25, 0.28, 0.8929),
    ]


def inside(points: np.ndarray, vertices: list[tuple]) -> np.ndarray:
    odd_crossings = np.zeros(len(points), bool)
    for (x1, y1), (x2, y2) in brute_force.sides(vertices):
        west_of_edge = (
            (x2 - x1) * (points[:, 1] - y1) - (y2 - y1) * (points[:, 0] - x1)
        ) * (y2 - y1) > 0
        odd_crossings ^= west_of_edge & ((y1 > points[:, 1]) != (y2 > points[:, 1]))
    return odd_crossings


@pytest.mark.parametrize("seed", range(6))
def test_covered_area_of_self_intersecting_rings_matches_grid_estimate(seed):
    rng = np.random.default_rng(seed)
    tile = {"tile_x": 0, "tile_y": 0}
    rings = [
        rng.uniform(-30, 130, (7, 2)).round(-(seed % 2)).tolist() for _ in range(4)
    ]
    hull = brute_force.hull([tuple(point) for point in rng.uniform(-30, 130, (9, 2))])
    union = union_sides(
        pa.Table.from_pylist(
            [tile | {"habitat": "park", "ring": ring(*coords)} for coords in rings]
        ),
        100,
    )
    home_range = pa.Table.from_pylist(
        [tile | {"ind": "A", "life_year": 2021, "hull": ring(*hull)}]
    )
    grid = np.mgrid[0.093:100:0.2, 0.1:100:0.2].reshape(2, -1).T
    expected = (
        inside(grid, hull) & np.any([inside(grid, coords) for coords in rings], axis=0)
    ).sum() * 0.04
    assert covered_areas(home_range, union, 100)["covered_m2"].to_pylist() == [
        pytest.approx(expected, rel=0.005)
    ]


def generate_irregular_polygons(count: int) -> list[list[list[float]]]:
    """Generate random 12-vertex polygons clustered at the centre of the first map tile, some extending beyond it."""
    rng = np.random.default_rng(7)
    angles = np.sort(rng.uniform(0, 2 * np.pi, (count, 12)))
    radii = rng.uniform(20, 120, (count, 12, 1))
    return (
        rng.normal(512, 130, (count, 1, 2))
        + radii * np.stack([np.cos(angles), np.sin(angles)], axis=2)
    ).tolist()


def test_cascaded_union_scales_near_linearly_with_polygon_count():
    edges_read = []
    for count in (100, 400):
        rings = [
            {"tile_x": 0, "tile_y": 0, "ring": ring(*coords)}
            for coords in generate_irregular_polygons(count)
        ]
        with mock.patch.object(cover, "_x_at", wraps=cover._x_at) as x_at_spy:
            union_sides(pa.Table.from_pylist(rings), 1024)
        edges_read.append(sum(len(call.args[0]) for call in x_at_spy.call_args_list))
    assert edges_read[1] < 6 * edges_read[0]


def test_dense_tile_union_is_split_across_tasks_and_matches_grid_estimate(spark):
    polygons = generate_irregular_polygons(2000)
    corners = [(0, 0), (1000, 0), (1000, 900), (0, 900)]
    areas_df = create_df(
        spark,
        AREAS_SCHEMA,
        [(i, "park", None, ring(*coords)) for i, coords in enumerate(polygons)],
    )
    fixes = create_tracks_df(
        spark, [("A", h, *point) for h, point in enumerate(corners)]
    )
    grid = np.moveaxis(np.mgrid[1:1000:2, 1:900:2], 0, 2)
    covered = np.zeros((500, 450), bool)
    for coords in polygons:
        bbox = tuple(
            slice(max(int(min(axis)) // 2, 0), max(int(max(axis)) // 2 + 1, 0))
            for axis in zip(*coords)
        )
        covered[bbox] |= inside(grid[bbox].reshape(-1, 2), coords).reshape(
            covered[bbox].shape
        )
    with mock.patch.object(habitats, "UNIONS_PER_TASK", 3):
        assert (
            habitats.build_habitat_unions(areas_df.select("habitat", "ring"))
            .where("tile_x | tile_y = 0")
            .count()
            == 8
        )
    assert collect_tuples(habitat_selection(fixes, areas_df), "available_share") == [
        (pytest.approx(covered.mean(), rel=1e-3),)
    ]


def test_any_of_index_skips_other_polygons_of_habitat_when_one_covers_cell(spark):
    polygons = [("park", square(-offset, -offset, 400)) for offset in range(100)] + [
        ("lake", square(10, 10, 20))
    ]
    areas_df = create_df(spark, f"habitat string, ring {RING_TYPE}", polygons)
    fixes = create_tracks_df(
        spark,
        [("A", 0, 20, 20), ("B", 0, -99, -99), ("C", 0, 400, 400), ("D", 0, 401, 0)],
    )
    matches = spatial.AreaIndex(areas_df, any_of=True).match(fixes)
    assert collect_tuples(matches, "ind", "habitat") == [
        ("A", "lake"),
        ("A", "park"),
        ("B", "park"),
        ("C", "park"),
    ]


def test_study_available_shares_match_monte_carlo_estimate(study):
    shares = {
        row[:3]: row[3]
        for row in collect_tuples(
            run(study, "habitat_selection").drop("n_used", "used_share")
        )
    }
    area_rows = collect_dicts(
        study.input("areas").selectExpr(f"{areas.HABITAT_NAME} AS habitat", "ring")
    )
    valid_areas = [
        area
        for area in area_rows
        if area["ring"] and not any(None in v.values() for v in area["ring"])
    ]
    home_range_rows = collect_dicts(
        run(study, "home_range_polygons")
        .where("area_m2 >= 1")
        .orderBy("ind", "life_year")
    )
    assert len(shares) == len(home_range_rows) * len(
        {area["habitat"] for area in valid_areas}
    )
    for home_range in home_range_rows[::20]:
        hull = [tuple(vertex.values()) for vertex in home_range["hull"]]
        points = np.random.default_rng(0).uniform(
            np.min(hull, axis=0), np.max(hull, axis=0), (20_000, 2)
        )
        points = points[inside(points, hull)]
        habitat_masks = {}
        for area in valid_areas:
            mask = inside(points, [tuple(vertex.values()) for vertex in area["ring"]])
            habitat_masks[area["habitat"]] = (
                habitat_masks.get(area["habitat"], False) | mask
            )
        for habitat, mask in habitat_masks.items():
            share = shares[home_range["ind"], home_range["life_year"], habitat]
            assert mask.mean() == pytest.approx(
                share, abs=5 * math.sqrt(share / len(points))
            )


def test_territory_reports_for_juvenile_candidate_areas(spark):
    ranked = create_df(
        spark,
        RANKED_AREAS_SCHEMA,
        [("A", 1, 2021, 1, square(0, 0, 10)), ("A", 2, 2021, 2, square(10, 0, 10))],
    )
    owner_rows = [
        ("A", 0, 5, 5, "night"),
        ("A", 47.9, 10, 5, "night"),
        ("A", 48, 99, 0, "night"),
    ]
    owner_rows += [("A", 12, 5, 5, "day"), ("A", 13, 99, 0, "day")]
    visitor_rows = [
        ("B", 0, 10, 10, "day"),
        ("B", 1, 1, 1, "day"),
        ("C", 24, 1, 1, "day"),
        ("C", HOURS_PER_YEAR, 1, 1, "day"),
    ]
    fixes = create_tracks_df(spark, owner_rows + visitor_rows, age=0)
    night_fixes = fixes.where("sunpos = 'night'").withColumnRenamed("ts", "shifted_ts")

    labelled = territory_reports.label_points(
        territory_reports.days_since_first(night_fixes), ranked
    )
    assert collect_tuples(labelled, "days_since_first", "area_rank") == [
        (0, 1),
        (1, 1),
        (1, 2),
        (2, None),
    ]
    visitor_fixes = territory_reports.filter_visitor_fixes(
        territory_reports.join_fixes_to_candidates(fixes, ranked)
    )
    assert collect_tuples(visitor_fixes, "area_rank", "ind") == [
        (1, "B"),
        (1, "B"),
        (1, "C"),
        (2, "B"),
    ]
    counts = territory_reports.visitor_counts(fixes, ranked)
    assert collect_tuples(counts) == [
        ("A", "A", 4, 2),
        ("A", "B", 3, 2),
        ("A", "C", 1, 1),
    ]
    assert collect_tuples(territory_reports.count_candidates(night_fixes, ranked)) == [
        ("A", 3, 2, 1)
    ]
    assert collect_tuples(
        territory_reports.candidate_review(ranked, night_fixes, fixes, fixes)
    ) == [
        ("A", 1, 1, 2, 0, 1, 1, 0, 2, 0.5, 3, 2, 2),
        ("A", 2, 2, 1, 1, 1, 0, 0, 1, 0, 1, 1, 1),
    ]


def test_dispersal_counts_nights_within_30_m_of_territory_as_home(spark):
    territory = create_df(
        spark, RANKED_AREAS_SCHEMA, [("A", 1, 2021, 1, square(0, 0, 10))]
    )
    roost_rows = [("A", day(d), x, 5) for d, x in [(0, 5), (1, 40), (2, 41), (30, 510)]]
    roosts = create_df(spark, "ind string, night date, x double, y double", roost_rows)
    assert collect_tuples(
        territory_reports.compute_natal_dispersal(territory, roosts)
    ) == [("A", day(0), 3, 2, day(1), 30, 31), ("A", day(30), 1, 0, None, 500, 500)]


def test_kernel_density_estimate_of_two_distances(spark):
    # The bandwidth is sqrt(2) * 2 ** -0.2 = 1.2311, and the grid extends three bandwidths past the min and max.
    density = territory_reports.estimate_distance_density(
        create_df(spark, "dist_m double", [(9000,), (11_000,)]), n_points=3
    )
    assert collect_rounded(density) == [
        (0, 5.3066, 0.0018),
        (1, 10, 0.233),
        (2, 14.6934, 0.0018),
    ]


def test_preaggregated_counts_match_spatial_join_with_10x_fewer_rows(spark, as_if_huge):
    rng = np.random.default_rng(4)
    individuals = [f"B{i}" for i in range(30)]
    points = {
        ind: rng.normal(rng.normal([60, 30], 12), 8, (100, 2)).tolist()
        for ind in individuals
    }
    fixes = create_tracks_df(
        spark,
        [
            (ind, 2 * i, *point)
            for ind in individuals
            for i, point in enumerate(points[ind])
        ],
    )
    hulls = [
        (ind, ring(*brute_force.hull(list(map(tuple, points[ind])))))
        for ind in individuals
    ]
    areas_df = create_df(spark, f"owner string, hull {RING_TYPE}", hulls)
    index = spatial.AreaIndex(areas_df, "hull")
    matches = index.match(fixes).toArrow().to_pandas()
    matches_by_pair = matches.assign(
        date=matches.ts.dt.tz_convert(None).dt.date
    ).groupby(["owner", "ind"])

    partial_counts = index.tally(fixes).toPandas()
    assert (
        partial_counts.groupby(["owner", "ind"]).n_fixes.sum().to_dict()
        == matches_by_pair.size().to_dict()
    )
    assert 10 * len(partial_counts) < len(matches)
    regular_user_counts = (matches_by_pair.date.nunique() >= 3).groupby("owner").sum()
    cooccurrence = with_cooccurrence(areas_df, fixes, same_year=False, key=["owner"])
    assert (
        dict(collect_tuples(cooccurrence, "owner", "cooccur"))
        == regular_user_counts.to_dict()
    )
