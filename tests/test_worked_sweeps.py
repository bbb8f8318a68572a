"""Test parameter sweeps against hand-computed results."""

import pytest

from tests.rows import (
    create_df,
    create_tracks_df,
    collect_rounded,
    run,
    square,
    collect_tuples,
)
from trackframe.functions.geometry import RING_TYPE
from trackframe.operators.resampling import resample_limit_sweep
from trackframe.operators.territories import (
    regular_use_sweep,
    compute_territory_confidence,
    sweep_cluster_distances,
)
from trackframe.settings import Settings


def test_resample_sweep_drops_hours_without_fix_within_tolerance(spark):
    # A's fixes are 0, 15, 30 and 0 minutes from the nearest hour. The 02:30 fix matches only the later hour.
    rows = [
        ("A", 0, 1, 0),
        ("A", 1.25, 2, 0),
        ("A", 2.5, 3, 0),
        ("A", 5, 4, 0),
        ("B", 0.5, 5, 0),
    ]
    fixes = create_tracks_df(spark, rows).selectExpr(
        "* EXCEPT (battery)", "x AS battery"
    )
    assert collect_tuples(resample_limit_sweep(fixes)) == [
        ("A", 10, 2, 0.5, 0),
        ("A", 20, 3, 0.75, 300),
        ("A", 30, 4, 1, 675),
        ("B", 10, 0, None, None),
        ("B", 20, 0, None, None),
        ("B", 30, 0, None, None),
    ]


def test_large_cluster_distance_merges_exclusive_and_shared_roosts(spark):
    # A roosts in two squares 40 m apart, and B is a regular user of the western one.
    points = [
        (0, 0),
        (10, 0),
        (10, 10),
        (0, 10),
        (5, 5),
        (50, 0),
        (60, 0),
        (60, 10),
        (50, 10),
    ]
    owner_rows = [("A", 24 * night, x, y) for night, (x, y) in enumerate(points)] + [
        ("C", 0, 900, 900)
    ]
    night_fixes = create_tracks_df(spark, owner_rows).withColumnRenamed(
        "ts", "shifted_ts"
    )
    season_fixes = create_tracks_df(
        spark, owner_rows + [("B", 24 * d, 4, 4) for d in range(3)]
    )
    settings = Settings(
        cluster_min_days=3, cluster_min_core_points=3, cooccur_min_days=3
    )
    assert collect_rounded(
        sweep_cluster_distances(night_fixes, season_fixes, settings=settings)
    ) == [
        ("A", 15, 2, 4, 1, 100, 55, 5),
        ("A", 30, 2, 4, 1, 100, 55, 5),
        ("A", 60, 1, 9, 2, 600, 30, 5),
        *(
            ("C", distance, 0, None, None, None, None, None)
            for distance in (15, 30, 60)
        ),
    ]


@pytest.fixture(scope="module")
def candidates(spark):
    clusters = [
        ("A", 0, 9, 0),
        ("A", 1, 4, 100),
        ("B", 0, 5, 200),
        ("B", 2, 5, 300),
        ("C", 0, 3, 400),
    ]
    rows = [
        (ind, cluster_id, 2021, 9, ndays, square(min_x, 0, 10))
        for ind, cluster_id, ndays, min_x in clusters
    ]
    return create_df(
        spark,
        f"ind string, c long, area_year int, npoints long, ndays long, hull {RING_TYPE}",
        rows,
    )


@pytest.fixture(scope="module")
def visits(spark):
    # In A's first area, A has fixes on nine dates, V two on each of three dates, and W on eight dates the next year.
    owner_rows = [("A", 24 * d, 5, 5) for d in range(9)] + [("A", 1, None, None)]
    visitor_rows = [("V", 12 * half_day, 10, 5) for half_day in range(6)] + [
        ("W", 24 * (365 + d), 5, 5) for d in range(8)
    ]
    return create_tracks_df(spark, owner_rows + visitor_rows)


def test_visitor_demotes_area_only_at_thresholds_it_meets(candidates, visits):
    assert collect_tuples(
        regular_use_sweep(candidates, visits, [4, 3, 3]).filter("ind = 'A'")
    ) == [
        ("A", 3, 1, 1, 4, 1),
        ("A", 3, 2, 0, 9, 2),
        ("A", 4, 1, 0, 9, 1),
        ("A", 4, 2, 1, 4, 1),
    ]
    all_years_sweep = regular_use_sweep(candidates, visits, [3, 8, 9], same_year=False)
    assert collect_tuples(
        all_years_sweep.filter("ind = 'A' AND c = 0"), "min_days", "cooccur"
    ) == [(3, 3), (8, 2), (9, 1)]


def test_confidence_reports_deciding_criterion_and_agreement_across_thresholds(
    candidates, visits
):
    sweep = regular_use_sweep(candidates, visits)
    assert collect_tuples(
        compute_territory_confidence(sweep.filter("min_days = 3"), sweep)
    ) == [
        ("A", 1, 2, 1, -5, "users", 0.6),
        ("B", 0, 2, 0, 0, "tie", 1),
        ("C", 0, 1, None, None, "only", 1),
    ]
    assert collect_tuples(
        compute_territory_confidence(sweep.filter("min_days = 5"), sweep)
    )[0] == ("A", 0, 2, 0, 5, "nights", 0.4)


def test_regular_use_sweep_handles_empty_fixes_or_areas(candidates, visits):
    assert (
        collect_tuples(regular_use_sweep(candidates, visits.limit(0), [1]), "cooccur")
        == [(1,)] * 5
    )
    assert collect_tuples(regular_use_sweep(candidates.limit(0), visits)) == []


def test_regular_use_sweep_matches_study_ranking_at_configured_threshold(study):
    columns = ("ind", "area_rank", "c", "cooccur")
    sweep = run(study, "regular_use_sweep")
    baseline = sweep.filter(f"min_days = {study.settings.cooccur_min_days}")
    assert collect_tuples(baseline, *columns) == collect_tuples(
        study.table("ranked_candidates"), *columns
    )
