"""Peak memory for convex hulls stays bounded as the number of points per task grows."""

import tracemalloc

import numpy as np

from tests.comparison import assert_same_rows
from trackframe.kernels.arrays import pack_points
from trackframe.kernels.hulls import convex_hulls
from trackframe.operators.hulls import aggregate_hulls


def test_hull_peak_memory_does_not_scale_with_batch_size():
    peak_bytes = []
    for n_sets in (200, 800):
        point_sets = pack_points(
            np.full(n_sets, 500),
            *np.random.default_rng(0).normal(size=(2, 500 * n_sets))
        )
        tracemalloc.start()
        hulls = convex_hulls(point_sets)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert len(hulls) == n_sets and hulls[-3:].equals(convex_hulls(point_sets[-3:]))
    assert peak_bytes[1] < 1.5 * peak_bytes[0]


def test_pruning_points_in_all_groups_preserves_hulls_and_counts(spark):
    points = spark.range(3000).selectExpr(
        "id % 4 AS g", "round(9 * sin(id)) AS x", "round(9 * cos(id * id)) AS y"
    )
    pruned, unpruned = (
        aggregate_hulls(
            points, ["g"], {"hull": "x < y"}, large_groups=large, n="count(*)"
        )
        for large in (True, False)
    )
    assert_same_rows(pruned, unpruned)
