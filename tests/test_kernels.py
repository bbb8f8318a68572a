"""Check NumPy kernels against brute force. Small lattices make duplicate, collinear and equidistant points common."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.rows import ring
from trackframe.kernels import density_clusters, hulls, lines, markov

LATTICE_POINT = st.tuples(st.integers(-6, 6), st.integers(-6, 6))
POINT_SETS = st.lists(
    st.lists(LATTICE_POINT, min_size=1, max_size=25), min_size=1, max_size=5
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None, derandomize=True)


def to_list_array(point_sets: list[list[tuple]]) -> pa.Array:
    return pa.array(
        [ring(*points) for points in point_sets],
        pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})),
    )


@HYPOTHESIS_SETTINGS
@given(POINT_SETS)
def test_convex_hulls_match_brute_force(point_sets):
    actual = hulls.convex_hulls(to_list_array([[], *point_sets])).to_pylist()
    assert actual == [[], *(ring(*brute_force.hull(points)) for points in point_sets)]


@HYPOTHESIS_SETTINGS
@given(POINT_SETS)
def test_minimum_bounding_rectangles_match_brute_force(point_sets):
    boxes = hulls.smallest_rectangles(
        hulls.convex_hulls(to_list_array(point_sets))
    ).to_pylist()
    for points, box in zip(point_sets, boxes, strict=True):
        diagonal = math.hypot(box["length_m"], box["width_m"])
        assert diagonal == pytest.approx(brute_force.min_rectangle_diagonal(points))
        assert diagonal >= brute_force.diameter(points) - 1e-9
        corners = [(corner["x"], corner["y"]) for corner in box["corners"]]
        assert math.dist(corners[0], corners[2]) == pytest.approx(diagonal)
        assert all(
            brute_force.turn(*side, point) >= -1e-9
            for side in brute_force.sides(corners)
            for point in points
        )


def test_rectangle_ties_are_broken_by_shortest_diagonal():
    (box,) = hulls.smallest_rectangles(
        to_list_array([[(0, 0), (4, 0), (1, 3)]])
    ).to_pylist()
    assert box["length_m"] ** 2 + box["width_m"] ** 2 == pytest.approx(24.4)


def test_path_simplification_matches_brute_force():
    rng = np.random.default_rng(1)
    paths = [
        list(map(tuple, rng.normal(0, 20, (size, 2)).cumsum(axis=0)))
        for size in (1, 2, 3, 50, 400)
    ]
    paths.append([(0.0, 0.0), (90.0, 0.0), (0.0, 0.0), (0.0, 0.0)])
    assert lines.simplify_path_indices(to_list_array(paths), 25).to_pylist() == [
        brute_force.simplify_path(path, 25) for path in paths
    ]


def make_grid_table(points: np.ndarray, eps: float) -> pa.Table:
    col, row = np.floor(points / (eps * density_clusters.CELL_SIDE)).astype(np.int64).T
    tile_columns = {
        "_tile_col": col // density_clusters.TILE_CELLS,
        "_tile_row": row // density_clusters.TILE_CELLS,
    }
    point_columns = {
        "id": np.arange(len(points)),
        "x": points[:, 0],
        "y": points[:, 1],
        "_eps": np.full(len(points), eps),
    }
    return pa.table(point_columns | {"_col": col, "_row": row} | tile_columns)


@pytest.mark.parametrize("decimals", [0, 9])
def test_pruning_dense_cell_preserves_neighbour_counts_up_to_min_samples(decimals):
    rng = np.random.default_rng(2)
    cell_points = rng.uniform(0, 16, (3000, 2)).round(decimals)
    query_points = rng.uniform(-35, 50, (4000, 2)).round(decimals)
    retained_ids = density_clusters.prune_dense_cells(
        make_grid_table(cell_points, 30.0), [], ["id"], 3
    )["id"].to_numpy()
    within_eps = ((query_points[:, None] - cell_points[None]) ** 2).sum(axis=2) <= 900
    assert 0 in retained_ids and len(retained_ids) < 400
    np.testing.assert_array_equal(
        within_eps[:, retained_ids].sum(axis=1).clip(max=3),
        within_eps.sum(axis=1).clip(max=3),
    )


def test_tile_clustering_is_independent_of_batch_size():
    rng = np.random.default_rng(3)
    points = np.vstack(
        [rng.normal(centre, 25, (1500, 2)) for centre in (300, 1400, 2600)]
    )
    batches = make_grid_table(points, 30.0).to_batches(max_chunksize=200)
    single_batch, multi_batch = (
        pa.Table.from_batches(
            density_clusters.cluster_tiles(
                batches, ["_tile_col", "_tile_row"], ["id"], 3, batch_size
            )
        )
        for batch_size in (10**6, 200)
    )
    assert single_batch.sort_by("id").equals(multi_batch.sort_by("id"))


def test_state_posteriors_match_path_enumeration():
    model = markov.TwoStateModel(
        [1.0, 4.0], [1.0, 1.5], [0.7, 0.3], [[0.8, 0.2], [0.4, 0.6]]
    )
    sequences = [[0.5, 2.5, 4.0, 2.0, 1.0, 3.0, 2.4], [2.5], [5.0, 2.2, 2.6]]

    def compute_path_weight(values: list[float], path: tuple[int, ...]) -> float:
        transition_probs = [
            model.initial[path[0]],
            *(model.transitions[a][b] for a, b in zip(path, path[1:], strict=False)),
        ]
        emission_likelihoods = [
            math.exp(
                -0.5 * ((value - model.means[state]) / model.deviations[state]) ** 2
            )
            / model.deviations[state]
            for value, state in zip(values, path, strict=True)
        ]
        return math.prod(transition_probs + emission_likelihoods)

    expected = []
    for values in sequences:
        paths = list(product((0, 1), repeat=len(values)))
        expected.extend(
            np.average(
                paths,
                axis=0,
                weights=[compute_path_weight(values, path) for path in paths],
            )
        )
    is_sequence_start = np.concatenate(
        [np.arange(len(values)) == 0 for values in sequences]
    )
    assert markov.pairwise_posteriors(
        np.concatenate(sequences), is_sequence_start, model
    ).sum(axis=0)[1] == pytest.approx(expected)
