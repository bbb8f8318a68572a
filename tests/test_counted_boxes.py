"""Counted boxes give the counts of testing every fix against every area, from a small part of the tests."""

from collections import Counter
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.rows import (
    LARGE_SCALE_CONF,
    create_df,
    create_tracks_df,
    ring,
    session_settings,
    square,
    collect_tuples,
)
from trackframe.functions.geometry import RING_TYPE
from trackframe.kernels import arrays
from trackframe.kernels.counted_boxes import AreaEdges, count_in_areas
from trackframe.operators import spatial, territory_reports
from trackframe.operators.territories import with_cooccurrence

RANKED_AREAS_SCHEMA = (
    f"ind string, area_rank int, area_year int, cooccur long, hull {RING_TYPE}"
)

LATTICE_POINT = st.tuples(st.integers(0, 8), st.integers(0, 8))


def count_fixes_in_polygons(fixes: list[tuple], outlines: list[list[tuple]]) -> Counter:
    """The fixes of each bird in each outline, all in one cell."""
    edges = [
        [
            dict(
                zip(
                    ("y1", "x1", "y2", "x2"),
                    map(float, sum(sorted(end[::-1] for end in side), ())),
                )
            )
            for side in sides
        ]
        for sides in (pairwise([*vertices, vertices[0]]) for vertices in outlines)
    ]
    cell = {
        "points": [
            [{"x": float(x), "y": float(y), "ind": ind} for ind, (x, y) in fixes]
        ],
        "areas": [
            [{"area": number, "edges": each} for number, each in enumerate(edges)]
        ],
    }
    totals = Counter()
    for batch in count_in_areas([pa.record_batch(cell)], ["ind"]):
        for row in batch.to_pylist():
            totals[row["area"], row["ind"]] += row["count"]
    return totals


def holds(vertices: list[tuple], x: int, y: int) -> bool:
    """The even-odd rule with a ray to the north, in whole numbers."""
    inside = False
    for (x1, y1), (x2, y2) in map(sorted, pairwise([*vertices, vertices[0]])):
        turn = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if turn == 0 and (x1, y1) <= (x, y) <= (x2, y2):
            return True
        inside ^= x1 <= x < x2 and turn < 0
    return inside


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from("ABC"), LATTICE_POINT), min_size=40, max_size=150
    ),
    st.lists(st.lists(LATTICE_POINT, min_size=1, max_size=7), min_size=1, max_size=12),
)
def test_points_on_vertices_and_edges_of_tangled_and_degenerate_rings(fixes, outlines):
    expected = Counter(
        (area, ind)
        for area, each in enumerate(outlines)
        for ind, at in fixes
        if holds(each, *at)
    )
    with mock.patch.object(arrays, "PORTION_ROWS", 50):
        assert count_fixes_in_polygons(fixes, outlines) == expected


def test_a_hull_at_a_roost_tests_only_its_border():
    rng, tests_per_hull = np.random.default_rng(1), []
    hulls = [
        brute_force.hull(list(map(tuple, rng.normal(0, 8, (100, 2)).tolist())))
        for _ in range(100)
    ]
    for n_fixes in (10_000, 160_000):
        fixes = [
            (f"B{number % 100}", place)
            for number, place in enumerate(rng.normal(0, 8, (n_fixes, 2)).tolist())
        ]
        with (
            mock.patch.object(
                AreaEdges, "hold", autospec=True, side_effect=AreaEdges.hold
            ) as points,
            mock.patch.object(
                AreaEdges, "touch", autospec=True, side_effect=AreaEdges.touch
            ) as boxes,
        ):
            assert count_fixes_in_polygons(fixes, hulls).total() > 0.85 * n_fixes * len(
                hulls
            )
        tests_per_hull.append(
            sum(
                len(call.args[1])
                for call in points.call_args_list + boxes.call_args_list
            )
            / 100
        )
    # Sixteen times the fixes put four times as many along a border, and a few more where they were sparse before.
    assert tests_per_hull[0] < 1000 and tests_per_hull[1] < 6 * tests_per_hull[0]


def test_sums_are_handed_on_in_bounded_chunks():
    chunks = [
        (np.arange(start, start + 6) % 40, np.full(6, 2)) for start in range(0, 120, 3)
    ]
    handed_on = list(arrays.sum_by_key(chunks, max_keys=8))
    totals = np.zeros(40, np.int64)
    for keys, sums in handed_on:
        totals[keys] += sums
    assert (totals == 12).all() and max(len(keys) for keys, _ in handed_on) <= 22


@pytest.mark.parametrize("tuning", [{}, LARGE_SCALE_CONF])
def test_a_crowded_roost_with_a_hot_bird_gives_the_counts_of_single_matches(
    spark, tuning
):
    rng = np.random.default_rng(2)
    sizes = {"hot": 1200} | {f"B{number}": 100 for number in range(24)}
    places = {
        ind: rng.normal([64, 60], 9, (size, 2)).round().tolist()
        for ind, size in sizes.items()
    }
    fixes = create_tracks_df(
        spark,
        [(ind, 5 * n, *at) for ind in places for n, at in enumerate(places[ind])],
        age=0,
    )
    hulls = [
        (ind, 1, 2021, 1, ring(*brute_force.hull(list(map(tuple, places[ind][:20])))))
        for ind in places
    ]
    hulls += [
        ("hot", 2, 2021, 1, square(-900, -900, 2000)),
        ("B0", 2, 2020, 1, square(0, 0, 99)),
    ]
    ranked = create_df(spark, RANKED_AREAS_SCHEMA, hulls)
    matches = (
        territory_reports.join_fixes_to_candidates(fixes, ranked).toArrow().to_pandas()
    )
    pairs = matches.groupby(["owner_ind", "ind"]).area_rank.agg(["size", "nunique"])
    dated = matches.assign(date=matches.ts.dt.tz_convert(None).dt.date)
    area = ["owner_ind", "area_rank"]
    visits = (
        dated.query("ind != owner_ind")
        .groupby(area)
        .agg({"ts": "size", "ind": "nunique", "date": "nunique"})
    )
    regulars = (dated.groupby([*area, "ind"]).date.nunique() >= 21).groupby(area).sum()
    months = dated.groupby(
        [*area, "ind", dated.date.map(lambda date: date.replace(day=1))]
    ).size()
    assert 1 < regulars.min() < regulars.max()

    with (
        session_settings(spark, tuning),
        mock.patch.multiple(spatial, AREAS_PER_SHARE=9, AREAS_PER_BLOCK=13),
    ):
        counts = territory_reports.visitor_counts(fixes, ranked)
        assert collect_tuples(counts) == list(
            pairs.reset_index().itertuples(index=False)
        )
        timeline = territory_reports.visitor_timeline(fixes, ranked)
        assert collect_tuples(timeline, *area, "ind", "month_start", "n_fixes") == [
            (*key, n) for key, n in months.items()
        ]
        review = territory_reports.candidate_review(
            ranked, fixes.withColumnRenamed("ts", "shifted_ts"), fixes, fixes
        )
        found = collect_tuples(
            review,
            "ind",
            "area_rank",
            "n_visitor_fixes",
            "n_visitors",
            "n_visitor_days",
        )
        users = with_cooccurrence(
            ranked.drop("cooccur").where("area_year = 2021"),
            fixes,
            21,
            key=["ind", "area_rank"],
        )
        assert collect_tuples(users, "ind", "area_rank", "cooccur") == list(
            regulars.reset_index().itertuples(index=False)
        )
    assert found == sorted(
        [*visits.reset_index().itertuples(index=False), ("B0", 2, 0, 0, 0)]
    )
