"""Compute the intersection area of a polygon and a union of rings within one map tile.

A region is stored as its non-horizontal edges ``x1, y1, x2, y2, sign`` with ``y1 < y2``, where the sign is 1 if the
region lies east of the edge and -1 if it lies west. Coordinates are relative to the tile's south-west corner.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import expand_ranges, run_starts, unpack_points

# Maximum number of cells of an edge-by-edge or edge-by-level matrix to process at a time.
_CELLS_PER_BATCH = 2**20

# Intersections grow quadratically with the edge count, so larger inputs are first unioned in two halves.
_EDGES_PER_BATCH = 128


def union_sides(areas: pa.Table, side: float) -> pa.Table:
    """Union the rings of one tile. Return the first row with ``ring`` replaced by the union's flattened ``sides``."""
    edges, ring = _edges(areas["ring"].combine_chunks(), *_tile_origin(areas, side))
    in_tile = (edges[:, 3] > 0) & (edges[:, 1] < side)
    return _with_sides(
        areas.drop_columns("ring"), [_union(edges[in_tile], ring[in_tile], side)]
    )


def merge_unions(unions: pa.Table, side: float) -> pa.Table:
    """Merge partial unions. Return the first row with ``sides`` replaced by the edges of the merged union."""
    sides = unions["sides"].combine_chunks()
    region = np.repeat(np.arange(len(sides)), sides.value_lengths().to_numpy() // 5)
    return _with_sides(
        unions.drop_columns("sides"),
        [_union(sides.flatten().to_numpy().reshape(-1, 5), region, side)],
    )


def split_into_bands(union: pa.Table, side: float) -> pa.Table:
    """Clip the ``sides`` of one row to ``n_bands`` horizontal bands of its tile, returning one row per ``band``."""
    sides = union["sides"][0].values.to_numpy().reshape(-1, 5)
    bands = []
    for south, north in pairwise(np.linspace(0, side, union["n_bands"][0].as_py() + 1)):
        band_edges = sides[(sides[:, 1] < north) & (sides[:, 3] > south)]
        low = np.maximum(band_edges[:, 1], south)
        high = np.minimum(band_edges[:, 3], north)
        bands.append(
            np.column_stack(
                [
                    _x_at(band_edges, low),
                    low,
                    _x_at(band_edges, high),
                    high,
                    band_edges[:, 4],
                ]
            )
        )
    return _with_sides(union.drop_columns("sides"), bands).append_column(
        "band", pa.array(range(len(bands)))
    )


def covered_areas(ranges: pa.Table, habitats: pa.Table, side: float) -> pa.Table:
    """Compute ``covered_m2``, the intersection area of each counter-clockwise ``hull`` and ``habitat`` in a tile.

    On a horizontal line, the overlap of two regions is ``-sum(sign_a * sign_b * distance) / 2`` over all pairs with
    one edge from each. The distance is linear in y, so it integrates in closed form. This is only needed for hulls
    whose boundary intersects the tile; the others cover either all or none of each habitat in it.
    """
    covered = np.zeros((len(habitats), len(ranges)))
    if covered.size:
        hulls = ranges["hull"].combine_chunks()
        origin = _tile_origin(ranges, side)
        (edges, hull), (contains, disjoint) = _edges(hulls, *origin), _classify_tile(
            hulls, *origin, side
        )
        keep = ~(contains | disjoint)[hull] & (edges[:, 3] > 0) & (edges[:, 1] < side)
        edges, hull = edges[keep], hull[keep]
        for totals, sides in zip(covered, habitats["sides"]):
            sides = sides.values.to_numpy().reshape(-1, 5)
            totals[contains] = (
                -np.sum(
                    sides[:, 4]
                    * (sides[:, 0] + sides[:, 2])
                    * (sides[:, 3] - sides[:, 1])
                )
                / 2
            )
            for edge_idx, side_idx, low, high in _side_by_side(edges, sides):
                start, end = (
                    _x_at(edges[edge_idx], level) - _x_at(sides[side_idx], level)
                    for level in (low, high)
                )
                span = np.maximum(np.abs(start) + np.abs(end), np.finfo(float).tiny)
                mean_distance = (
                    np.where(start * end < 0, (start**2 + end**2) / span, span) / 2
                )
                terms = (
                    edges[edge_idx, 4]
                    * sides[side_idx, 4]
                    * mean_distance
                    * (high - low)
                )
                totals -= np.bincount(hull[edge_idx], terms, len(totals)) / 2
    habitat, row = np.nonzero(covered)
    pairs = (
        ranges.select(["ind", "life_year"])
        .take(row)
        .append_column("habitat", habitats["habitat"].take(habitat))
    )
    return pairs.append_column("covered_m2", pa.array(covered[habitat, row]))


def _classify_tile(
    hulls: pa.Array, west: float, south: float, side: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per hull, whether the tile is inside every edge's half-plane and whether it is fully outside any."""
    starts, sizes, x, y = unpack_points(hulls)
    hull, vertex = expand_ranges(starts, sizes)
    next_vertex = starts[hull] + (vertex + 1 - starts[hull]) % sizes[hull]
    dx, dy = x[next_vertex] - x, y[next_vertex] - y
    cross = dx * (south + side / 2 - y) - dy * (west + side / 2 - x)
    extent = (np.abs(dx) + np.abs(dy)) * side / 2
    n_clipping, n_separating = (
        np.bincount(hull[cross < limit], minlength=len(sizes))
        for limit in (extent, -extent)
    )
    return n_clipping == 0, n_separating > 0


def _with_sides(rows: pa.Table, regions: list[np.ndarray]) -> pa.Table:
    flattened = pa.array([sides.ravel() for sides in regions], pa.list_(pa.float64()))
    return rows.take([0] * len(regions)).append_column("sides", flattened)


def _union(edges: np.ndarray, region: np.ndarray, side: float) -> np.ndarray:
    """Return the union's edges, given edges sorted by region. Divide and conquer drops interior edges early."""
    if len(edges) > _EDGES_PER_BATCH and region[0] < region[-1]:
        in_first_half = region <= (region[0] + region[-1]) // 2
        halves = [
            _union(edges[half], region[half], side)
            for half in (in_first_half, ~in_first_half)
        ]
        edges, region = np.concatenate(halves), np.repeat(
            [0, 1], [len(half) for half in halves]
        )
    levels = np.unique(
        np.concatenate([edges[:, 1], edges[:, 3], *_crossing_levels(edges, side)]).clip(
            0, side
        )
    )
    step = max(_CELLS_PER_BATCH // max(len(edges), 1), 1)
    sides = [
        _union_boundary(edges, region, levels[i : i + step + 1], side)
        for i in range(0, len(levels) - 1, step)
    ]
    return np.concatenate([np.zeros((0, 5)), *sides])


def _tile_origin(rows: pa.Table, side: float) -> tuple[float, float]:
    return rows["tile_x"][0].as_py() * side, rows["tile_y"][0].as_py() * side


def _edges(rings: pa.Array, west: float, south: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-horizontal edges, signed assuming counter-clockwise rings, and each edge's ring index."""
    starts, sizes, x, y = unpack_points(rings)
    ring, vertex = expand_ranges(starts, sizes)
    next_vertex = starts[ring] + (vertex + 1 - starts[ring]) % sizes[ring]
    x, y = x - west, y - south
    sign = np.sign(y[vertex] - y[next_vertex])
    low, high = np.where(sign > 0, [next_vertex, vertex], [vertex, next_vertex])
    return (
        np.column_stack([x[low], y[low], x[high], y[high], sign])[sign != 0],
        ring[sign != 0],
    )


def _x_at(edges: np.ndarray, level: np.ndarray) -> np.ndarray:
    return edges[:, 0] + (edges[:, 2] - edges[:, 0]) * (
        (level - edges[:, 1]) / (edges[:, 3] - edges[:, 1])
    )


def _side_by_side(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, in chunks, the edge pairs whose y ranges overlap: both indices and the bounds of the overlap."""
    step = max(_CELLS_PER_BATCH // max(len(second), 1), 1)
    for offset in range(0, len(first), step):
        chunk = first[offset : offset + step]
        i, j = np.nonzero(
            (chunk[:, 1, None] < second[:, 3]) & (chunk[:, 3, None] > second[:, 1])
        )
        yield i + offset, j, np.maximum(chunk[i, 1], second[j, 1]), np.minimum(
            chunk[i, 3], second[j, 3]
        )


def _crossing_levels(edges: np.ndarray, side: float) -> Iterator[np.ndarray]:
    """Yield the y coordinates at which edges inside the tile intersect each other or the tile's vertical sides."""
    tile_edges = edges[
        (np.maximum(edges[:, 0], edges[:, 2]) > 0)
        & (np.minimum(edges[:, 0], edges[:, 2]) < side)
    ]
    candidates = np.concatenate(
        [tile_edges, [[0, 0, 0, side, 0], [side, 0, side, side, 0]]]
    )
    for i, j, low, high in _side_by_side(tile_edges, candidates):
        start, end = (
            _x_at(tile_edges[i], level) - _x_at(candidates[j], level)
            for level in (low, high)
        )
        crosses = (start * end < 0) & (i < j)
        yield low[crosses] + (high - low)[crosses] * start[crosses] / (start - end)[
            crosses
        ]


def _union_boundary(
    edges: np.ndarray, ring: np.ndarray, levels: np.ndarray, side: float
) -> np.ndarray:
    """Find the union's boundary with one scanline through the middle of each slab, within which edge order is fixed."""
    midpoints = (levels[:-1] + levels[1:]) / 2
    first = np.searchsorted(midpoints, edges[:, 1])
    last = np.searchsorted(midpoints, edges[:, 3])
    edge, slab = expand_ranges(first, last - first)
    x = _x_at(edges[edge], midpoints[slab]).clip(0, side)
    sign = np.empty(len(x))
    sign[np.lexsort((x, ring[edge], slab))] = np.tile([1, -1], len(x) // 2)
    scan_order = np.lexsort((-sign, x, slab))
    boundary = np.sort(
        scan_order[np.cumsum(sign[scan_order]) == (sign[scan_order] > 0)]
    )

    edge = edge[boundary]
    slab = slab[boundary]
    sign = sign[boundary]
    x = x[boundary]
    starts = run_starts(edge, slab - np.arange(len(slab)), sign, x == 0, x == side)
    low = levels[slab[starts]]
    high = levels[slab[np.roll(starts, -1)] + 1]
    sides = edges[edge[starts]]
    return np.column_stack(
        [
            _x_at(sides, low).clip(0, side),
            low,
            _x_at(sides, high).clip(0, side),
            high,
            sign[starts],
        ]
    )
