"""Tests for distributed DBSCAN against a brute-force reference, and for the areas derived from its clusters."""

import numpy as np
import pytest

from tests import brute_force
from tests.rows import create_df, hour, collect_dicts, ring, collect_tuples
from trackframe.operators.clustering import (
    cluster_areas,
    summarise_clusters,
    dbscan,
    dbscan_by,
)

NIGHTS_SCHEMA = "ind string, shifted_ts timestamp, x double, y double"


def generate_cluster_points(seed: int) -> np.ndarray:
    """A crowd on a tile corner, two crowds just out of each other's reach, a long chain, a lattice and noise."""
    rng = np.random.default_rng(seed)
    chain = np.column_stack([np.arange(200) * 14.0 - 1200, 400 + np.arange(200) * 3.0])
    parts = [
        rng.normal(0, 9, (1500, 2)),
        rng.uniform(0, 12, (300, 2)) + (1040, -500),
        rng.uniform(0, 12, (300, 2)) + (1082.01, -500),
        chain,
        rng.integers(0, 90, (300, 2)) * 6.0 + (800, -1300),
        np.full((70, 2), -700.0),
        rng.uniform(-300, 300, (400, 2)),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("min_samples", [1, 3, 5])
def test_pooled_labels_match_reference_implementation(spark, min_samples):
    points = generate_cluster_points(min_samples)
    points_df = create_df(
        spark, NIGHTS_SCHEMA, [("A", hour(i), *point) for i, point in enumerate(points)]
    )
    _, labels, core_flags = zip(
        *collect_tuples(dbscan(points_df, 30, min_samples), "shifted_ts", "c", "core"),
        strict=True,
    )
    assert (list(labels), list(core_flags)) == brute_force.dbscan(
        points, 30, min_samples
    )


def test_individuals_are_clustered_independently(spark):
    points = {
        "A": generate_cluster_points(10)[:900],
        "B": generate_cluster_points(11)[:900],
        "C": np.zeros((1, 2)),
    }
    rows = [
        (ind, hour(i), *point) for ind in points for i, point in enumerate(points[ind])
    ]
    actual = collect_tuples(
        dbscan_by(create_df(spark, NIGHTS_SCHEMA, [*rows, ("D", hour(0), None, None)])),
        "ind",
        "shifted_ts",
        "c",
        "core",
    )
    expected = [
        label
        for ind in points
        for label in zip(*brute_force.dbscan(points[ind], 30, 3), strict=True)
    ]
    assert [row[2:] for row in actual] == [*expected, (-1, False)]


def test_shared_border_point_is_assigned_to_earlier_cluster(spark):
    rows = [
        ("A", hour(i), float(x), 0.0)
        for i, x in enumerate([80, 79, 78, 70, 40, 10, 2, 1, 0])
    ]
    labelled_df = dbscan_by(create_df(spark, NIGHTS_SCHEMA, rows), min_samples=4)
    assert collect_tuples(
        labelled_df.filter("x IN (10, 40, 70)"), "x", "c", "core"
    ) == [
        (10, 1, True),
        (40, 0, False),
        (70, 0, True),
    ]


def test_areas_require_min_days_and_core_points_and_hulls_exclude_border_points(spark):
    def make_cluster_rows(cluster_id, points, days):
        return [
            ("A", hour(24 * (i % days) + i / 60), float(x), float(y), cluster_id, True)
            for i, (x, y) in enumerate(points)
        ]

    rows = [
        *make_cluster_rows(0, [(5, 5)] * 9, days=3),
        *make_cluster_rows(1, [(5, 5)] * 8, days=3),
        *make_cluster_rows(2, [(5, 5)] * 9, days=2),
        *make_cluster_rows(3, [(i, 2 * i) for i in range(9)], days=2),
        ("A", hour(72), 30.0, 0.0, 3, False),
        *make_cluster_rows(-1, [(5, 5)] * 9, days=3),
    ]
    labelled_df = create_df(spark, f"{NIGHTS_SCHEMA}, c int, core boolean", rows)
    assert collect_tuples(
        summarise_clusters(labelled_df), "c", "npoints", "ndays", "ncore"
    ) == [(0, 9, 3, 9), (3, 10, 3, 9)]
    hulls = {
        area["c"]: (area["hull"], area["area_m2"])
        for area in collect_dicts(cluster_areas(labelled_df))
    }
    assert hulls == {0: (ring((5, 5)), 0), 3: (ring((0, 0), (8, 16)), 0)}
