"""Test territory visitor and tenure reports against hand-computed results."""

from datetime import date

import pytest

from tests.rows import create_df, square, tracks, collect_tuples, utc
from trackframe.functions.geometry import RING_TYPE
from trackframe.operators.territory_reports import (
    find_mutual_visits,
    territory_tenure,
    visitor_counts,
    visitor_timeline,
)
from trackframe.plans import natal

AT_A = (5, 5)
ON_BORDER_OF_A = (10, 3)
AT_B = (105, 5)
ELSEWHERE = (900, 900)
NOWHERE = (None, None)

FIXES = [
    ("A", "2021-05-31 23:59", AT_A, "night"),
    ("A", "2021-05-20 12:00", ELSEWHERE, "day"),
    ("A", "2021-06-01 00:00", AT_A, "night"),
    ("B", "2021-06-02 12:00", ON_BORDER_OF_A, "day"),
    ("C", "2021-06-02 12:00", AT_A, "day"),
    ("C", "2021-06-02 20:30", AT_A, "twilight"),
    ("A", "2021-07-05 12:00", AT_B, "day"),
    ("A", "2021-08-05 12:00", ELSEWHERE, "day"),
    ("C", "2021-08-06 01:00", AT_A, "night"),
    ("B", "2021-08-07 01:00", AT_A, "night"),
    ("A", "2021-09-01 12:00", NOWHERE, "twilight"),
    ("C", "2021-09-02 01:00", AT_A, "night"),
    ("A", "2022-06-01 01:00", AT_A, "night"),
]


def month(month_no: int) -> date:
    return date(2021, month_no, 1)


@pytest.fixture(scope="module")
def season(spark):
    return tracks(
        spark,
        [
            dict(ind=ind, ts=utc(ts), x=x, y=y, sunpos=phase)
            for ind, ts, (x, y), phase in FIXES
        ],
    )


@pytest.fixture(scope="module")
def ranked(spark):
    hulls = [("A", 1, 2021, square(0, 0, 10)), ("B", 1, 2021, square(100, 0, 10))]
    return create_df(
        spark, f"ind string, area_rank int, area_year int, hull {RING_TYPE}", hulls
    )


def test_timeline_counts_by_utc_month_and_phase_within_area_year(season, ranked):
    assert collect_tuples(visitor_timeline(season, ranked).drop("area_rank")) == [
        ("A", "A", month(5), 1, 0, 0, 1),
        ("A", "A", month(6), 1, 0, 0, 1),
        ("A", "B", month(6), 1, 1, 0, 0),
        ("A", "B", month(8), 1, 0, 0, 1),
        ("A", "C", month(6), 2, 1, 1, 0),
        ("A", "C", month(8), 1, 0, 0, 1),
        ("A", "C", month(9), 1, 0, 0, 1),
        ("B", "A", month(7), 1, 1, 0, 0),
    ]


def test_tenure_classifies_each_month_and_is_unknown_without_owner_locations(
    season, ranked
):
    assert collect_tuples(territory_tenure(season, ranked).drop("area_rank")) == [
        ("A", month(5), 2, 1, 0, 0, None, "exclusive"),
        ("A", month(6), 1, 1, 3, 2, "C", "shared"),
        ("A", month(7), 1, 0, 0, 0, None, "vacant"),
        ("A", month(8), 1, 0, 2, 2, "B", "taken"),
        ("A", month(9), 0, 0, 1, 1, "C", "unknown"),
        ("B", month(6), 1, 0, 0, 0, None, "vacant"),
        ("B", month(7), 0, 0, 1, 1, "A", "unknown"),
        ("B", month(8), 1, 0, 0, 0, None, "vacant"),
    ]


def test_mutual_visits_include_only_reciprocal_pairs(season, ranked):
    assert collect_tuples(find_mutual_visits(visitor_counts(season, ranked))) == [
        ("A", "B", 1, 2, 0.5)
    ]


def test_tenure_is_empty_without_fixes_or_areas(season, ranked):
    assert (
        collect_tuples(territory_tenure(season.limit(0), ranked))
        == collect_tuples(territory_tenure(season, ranked.limit(0)))
        == []
    )


def test_owner_filter_returns_matching_rows_unchanged(study):
    job = natal.visitor_counts
    dirs = {"input_dir": study.input_dir, "output_dir": study.output_dir}
    rows = collect_tuples(job(study.spark, **dirs))
    owner = next(owner for owner, ind, *_ in rows if owner != ind)
    assert collect_tuples(job(study.spark, individuals=[owner], **dirs)) == [
        row for row in rows if row[0] == owner
    ]
