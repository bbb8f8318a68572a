"""Check the guarantees of jobs whose results are approximate or not unique."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.rows import create_df, hour, collect_dicts, run, tracks, collect_tuples
from trackframe.kernels.resamples import draws_below
from trackframe.operators import home_ranges, ranges, trajectories
from trackframe.operators.territory_reports import estimate_distance_density


@pytest.fixture(scope="module")
def located(study):
    return run_sql("steps", study.input_dir).to_pandas().sort_values(["ind", "ts"])


def test_rectangles_enclose_daily_fixes_and_match_daily_range(study, located):
    rectangles = run(study, "range_rectangles")
    range_cols = ["ind", "utc_date", "range_m"]
    assert_same_rows(
        rectangles.select(range_cols),
        run_sql("daily_range", study.input_dir).select(range_cols).drop_null(),
    )
    daily_fixes = dict(list(located.groupby(["ind", located.ts.dt.date])))
    for box in collect_dicts(rectangles):
        points = daily_fixes[box["ind"], box["utc_date"]]
        assert box["length_m"] >= box["width_m"] and (
            len(points) > 2 or box["width_m"] == 0
        )
        for start, end in brute_force.sides(
            [(corner["x"], corner["y"]) for corner in box["corners"]]
        ):
            cross_products = brute_force.turn(
                start, end, (points.x.values, points.y.values)
            )
            assert cross_products.min() >= -1e-3 * math.dist(start, end)


def test_simplified_tracks_match_reference_implementation(study, located):
    retained_ts = (
        run(study, "simplify_trajectories").toArrow().to_pandas().groupby("ind").ts
    )
    for ind, track in located.groupby("ind"):
        expected = track.ts.iloc[
            brute_force.simplify_path(list(zip(track.x, track.y, strict=True)), 25)
        ]
        assert sorted(retained_ts.get_group(ind).dt.tz_convert(None)) == list(expected)


def test_adjacent_trajectory_chunks_share_endpoints(spark):
    sizes = {"lone": 1, "exact": 4, "longer": 5}
    fixes = tracks(
        spark,
        [
            {"ind": ind, "ts": hour(n), "x": 10.0 * n, "y": 0.0}
            for ind in sizes
            for n in range(sizes[ind])
        ],
    )
    chunks = collect_tuples(
        trajectories.trajectories(fixes, piece_steps=3),
        "ind",
        "piece_no",
        "n_points",
        "start_ts",
        "length_m",
    )
    assert chunks == [
        ("exact", 0, 4, hour(0), 30),
        ("longer", 0, 4, hour(0), 30),
        ("longer", 1, 2, hour(3), 10),
    ]
    simplified = collect_tuples(trajectories.simplify_trajectories(fixes), "ind", "x")
    assert simplified == [
        ("exact", 0),
        ("exact", 30),
        ("lone", 0),
        ("longer", 0),
        ("longer", 40),
    ]


def test_long_stationary_track_simplifies_to_endpoints(spark):
    jitter = spark.range(350_000).selectExpr(
        "'A' AS ind", "timestamp_seconds(id) AS ts", "5 * sin(id) AS x", "0D AS y"
    )
    assert collect_tuples(
        trajectories.simplify_trajectories(jitter).selectExpr("unix_seconds(ts)")
    ) == [(0,), (349_999,)]


def test_track_exceeding_task_size_matches_whole_track_simplification(
    spark, as_if_huge
):
    walk = [
        tuple(point)
        for point in np.random.default_rng(3)
        .normal(0, 20, (200, 2))
        .cumsum(axis=0)
        .tolist()
    ]
    fixes = tracks(
        spark,
        [{"ind": "A", "ts": hour(n), "x": x, "y": y} for n, (x, y) in enumerate(walk)],
    )
    expected = [(hour(n),) for n in brute_force.simplify_path(walk, 25)]
    assert collect_tuples(trajectories.simplify_trajectories(fixes), "ts") == expected


def test_approx_distinct_counts_are_within_ten_percent(study, located):
    cells = located.assign(
        cell_x=located.x // 1000, cell_y=located.y // 1000, day=located.ts.dt.date
    )
    estimates = {
        row[:3]: row[3:]
        for row in collect_tuples(run(study, "approx_cell_individuals"))
    }
    exact_counts = {
        key: (
            len(fixes),
            fixes.ind.nunique(),
            len(set(zip(fixes.ind, fixes.day, strict=True))),
        )
        for span in (cells.ts.dt.year.astype(str), "all")
        for key, fixes in cells.assign(span=span).groupby(["cell_x", "cell_y", "span"])
    }
    assert estimates.keys() == exact_counts.keys()
    for key, expected in exact_counts.items():
        assert estimates[key][0] == expected[0] and estimates[key] == pytest.approx(
            expected, rel=0.1
        )


def test_approx_speed_quantiles_are_within_rank_error(study, located):
    steps = located.dropna(subset="speed_kmh")
    speeds = steps.groupby(
        [np.where(steps.age == 0, "juvenile", "adult"), "sunpos"]
    ).speed_kmh
    estimates = collect_tuples(run(study, "approx_speed_quantiles"))
    assert {row[:2]: row[2] for row in estimates} == speeds.size().to_dict()
    for age_class, sunpos, _, *quantiles in estimates:
        values = speeds.get_group((age_class, sunpos))
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert (
                values.quantile(q - 0.001, "lower") - 1e-6
                <= estimate
                <= values.quantile(q + 0.001, "higher") + 1e-6
            )


def test_site_scores_match_page_rank_of_nightly_moves(study):
    roosts = sorted(
        run_sql("roosts_at_sites", study.input_dir).to_pylist(),
        key=lambda row: (row["ind"], row["night"]),
    )
    moves = Counter(
        (a["site_no"], b["site_no"])
        for a, b in pairwise(roosts)
        if a["ind"] == b["ind"]
        and (b["night"] - a["night"]).days == 1
        and a["site_no"] != b["site_no"]
    )
    sites, moves_in, moves_out, scores = zip(
        *collect_tuples(run(study, "roost_site_rank")), strict=True
    )
    assert set(sites) == {roost["site_no"] for roost in roosts}
    assert list(moves_in) == [
        sum(n for edge, n in moves.items() if edge[1] == site) for site in sites
    ]
    assert list(moves_out) == [
        sum(n for edge, n in moves.items() if edge[0] == site) for site in sites
    ]
    assert scores == pytest.approx(brute_force.page_rank(len(sites), moves), abs=1e-10)


def test_seasonal_means_are_exact_and_intervals_are_deterministic(study):
    monthly = (
        run_sql("monthly_range", study.input_dir)
        .to_pandas()
        .dropna()
        .groupby(["age_class", "month_no"])
    )
    profile = run(study, "seasonal_movement")
    assert_same_rows(profile, run(study, "seasonal_movement"))
    assert profile.count() == monthly.ngroups
    for age_class, month_no, n, mean, low, high in collect_tuples(profile):
        values = monthly.get_group((age_class, month_no)).mean_range_km.values
        means = np.random.default_rng(0).choice(values, (20_000, n)).mean(axis=1)
        bounds = np.percentile(means, [0.5, 6, 94, 99.5]) + [-1e-9, 1e-9, -1e-9, 1e-9]
        assert (n, mean) == (len(values), pytest.approx(values.mean()))
        if n == 1:
            assert (low, high) == (None, None)
        else:
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_blockwise_resampling_interval_matches_normal_approximation(spark):
    values = np.random.default_rng(8).normal(5, 1, 3000)
    rows = [("adult", f"A{i}", 1, value) for i, value in enumerate(values)] + [
        ("adult", "B", 2, 1.0)
    ]
    monthly = create_df(
        spark,
        "age_class string, ind string, month_no int, mean_range_km double",
        [*rows, ("adult", "C", 3, None)],
    )
    large_group, singleton = collect_tuples(
        ranges.seasonal_profile(monthly, block_size=300),
        "month_no",
        "ci_low_km",
        "ci_high_km",
    )
    assert large_group[2] - large_group[1] == pytest.approx(
        2 * 1.96 * values.std() / math.sqrt(len(values)), rel=0.1
    )
    assert singleton == (2, None, None)


def test_block_size_two_matches_standard_bootstrap(spark):
    values = np.random.default_rng(9).exponential(3, 40)
    rows = [("adult", f"A{i}", 1, value) for i, value in enumerate(values)]
    monthly = create_df(
        spark, "age_class string, ind string, month_no int, mean_range_km double", rows
    )
    ((low, high),) = collect_tuples(
        ranges.seasonal_profile(monthly, block_size=2), "ci_low_km", "ci_high_km"
    )
    bounds = np.percentile(
        np.random.default_rng(0).choice(values, (50_000, 40)).mean(axis=1),
        [0.5, 6, 94, 99.5],
    )
    assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_separately_computed_block_counts_are_jointly_multinomial():
    boundaries = [0, 1, 4, 5, 11, 37]
    draws = np.diff(
        [draws_below(end, 37, seed=1, n_resamples=40_000) for end in boundaries], axis=0
    )
    probs = np.diff(boundaries) / 37
    assert draws.min() >= 0 and set(draws.sum(axis=0)) == {37}
    assert draws.mean(axis=1) == pytest.approx(37 * probs, abs=0.05)
    assert np.cov(draws) == pytest.approx(
        37 * (np.diag(probs) - np.outer(probs, probs)), abs=0.2
    )


def reference_home_range(points: np.ndarray) -> list[float]:
    xs, ys = (np.arange(axis.min() - 500, axis.max() + 500, 10.0) for axis in points.T)
    kernel_x, kernel_y = (
        np.exp(-0.5 * ((axis[:, None] - grid) / 100) ** 2)
        for axis, grid in zip(points.T, (xs, ys), strict=True)
    )
    cumulative_mass = np.sort((kernel_x.T @ kernel_y).ravel())[::-1].cumsum()
    return list(
        np.searchsorted(cumulative_mass / cumulative_mass[-1], [0.5, 0.95]) * 100.0
    )


def test_kernel_home_ranges_match_fine_grid_reference(spark):
    rng = np.random.default_rng(9)
    points_by_ind = {
        "on a tile corner": np.zeros((1, 2)),
        "repeated": np.full((40, 2), 737.5),
        "roost and strays": np.vstack(
            [rng.normal(0, 10, (300, 2)), rng.normal(0, 1500, (200, 2))]
        ),
    }
    rows = [
        {"ind": ind, "x": x, "y": y}
        for ind in points_by_ind
        for x, y in points_by_ind[ind]
    ]
    actual = collect_tuples(
        home_ranges.kernel_home_range(tracks(spark, [*rows, {"ind": "unlocated"}]))
    )
    assert [row[:2] for row in actual] == [
        (ind, len(points)) for ind, points in points_by_ind.items()
    ]
    assert actual[0][2:] == pytest.approx((43_552, 188_227), rel=0.01)
    for ind, _, *areas in actual:
        assert areas == pytest.approx(
            reference_home_range(points_by_ind[ind]), rel=0.01
        )


def test_every_located_individual_has_core_area_smaller_than_home_range(study):
    hour_counts = (
        run_sql("resample_hourly", study.input_dir)
        .to_pandas()
        .dropna(subset="x")
        .groupby("ind")
        .size()
    )
    actual = collect_tuples(run(study, "kernel_home_range"))
    assert {ind: n for ind, n, _, _ in actual} == hour_counts.to_dict()
    assert all(43_000 < core_area < home_area for _, _, core_area, home_area in actual)


@pytest.mark.parametrize("distances", [[], [5.0], [5.0, 5.0]])
def test_density_is_empty_with_fewer_than_two_distinct_distances(spark, distances):
    assert estimate_distance_density(
        create_df(spark, "dist_m double", [(dist_m,) for dist_m in distances])
    ).isEmpty()
