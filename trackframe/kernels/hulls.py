"""Convex hulls and their minimum bounding rectangles."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import (
    POINTS_PER_BATCH,
    buffer_batches,
    group_codes,
    pack_points,
    portions,
    run_starts,
    unpack_points,
)

# Rectangle areas within these tolerances count as tied: an acute triangle has three rectangles of exactly equal area.
TIE_RELATIVE_TOLERANCE = 1e-9
TIE_TOLERANCE_M2 = 1e-6

# Pruning a group with fewer points than this would cost more than shuffling them.
MIN_POINTS_TO_PRUNE = 64


def lower_hull_mask(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Mark the vertices of each group's lower hull, given distinct points sorted by ``(group, x, y)``.

    A point where the chain does not turn left cannot be a vertex, so each pass removes all such points until none
    remain. Reversing the input order gives the upper hull.
    """
    on_chain = np.ones(len(x), dtype=bool)
    chain = np.arange(len(x))
    while len(chain) > 2:
        chain_group = group[chain]
        dx = np.diff(x[chain])
        dy = np.diff(y[chain])
        non_convex = 1 + np.flatnonzero(
            (chain_group[:-2] == chain_group[2:])
            & (dx[:-1] * dy[1:] <= dy[:-1] * dx[1:])
        )
        on_chain[chain[non_convex]] = False
        chain = chain[on_chain[chain] & np.isin(chain_group, chain_group[non_convex])]
    return on_chain


def hull_vertices(group: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the indices of each group's hull vertices, counter-clockwise from the smallest ``(x, y)``."""
    order = np.lexsort((y, x, group))
    order = order[run_starts(group[order], x[order], y[order])]
    lower, upper = (
        idx[lower_hull_mask(group[idx], x[idx], y[idx])] for idx in (order, order[::-1])
    )
    ring = np.concatenate([lower, upper[~np.isin(upper, lower)]])
    return ring[np.argsort(group[ring], kind="stable")]


def unflag_inner_points(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], flags: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Clear each flag on points inside the convex hull of their group's flagged points. No rows are dropped."""
    for table in buffer_batches(batches, POINTS_PER_BATCH):
        group = group_codes(table, keys)
        x = table["x"].to_numpy()
        y = table["y"].to_numpy()
        in_large_group = np.bincount(group)[group] >= MIN_POINTS_TO_PRUNE
        for flag in flags:
            flagged = table[flag].to_numpy()
            rows = np.flatnonzero(flagged & in_large_group)
            keep_flag = flagged & ~in_large_group
            keep_flag[rows[hull_vertices(group[rows], x[rows], y[rows])]] = True
            table = table.set_column(
                table.schema.get_field_index(flag),
                table.schema.field(flag),
                pa.array(keep_flag),
            )
        yield from table.to_batches()


def convex_hulls(point_sets: pa.Array) -> pa.Array:
    """Return the convex hull of each list of points, without duplicate or collinear vertices."""
    sizes = point_sets.value_lengths().fill_null(0).to_numpy()
    chunks = [point_sets[rows] for rows in portions(sizes, POINTS_PER_BATCH)]
    return pa.concat_arrays([_convex_hulls(chunk) for chunk in chunks or [point_sets]])


def _convex_hulls(point_sets: pa.Array) -> pa.Array:
    _, sizes, x, y = unpack_points(point_sets)
    group = np.repeat(np.arange(len(sizes)), sizes)
    vertices = hull_vertices(group, x, y)
    return pack_points(
        np.bincount(group[vertices], minlength=len(sizes)), x[vertices], y[vertices]
    )


def smallest_rectangles(hulls: pa.Array) -> pa.Array:
    """Return the side lengths and corners of each hull's minimum-area bounding rectangle.

    Such a rectangle has a side along an edge of the hull (Freeman and Shapira, 1975), so each edge is tried.
    Ties are broken by the shortest diagonal.
    """
    starts, sizes, x, y = unpack_points(hulls)
    sides = np.zeros(len(sizes), dtype=complex)
    corners = np.zeros((len(sizes), 4), dtype=complex)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        vertices = starts[rows, None] + np.arange(size)
        sides[rows], corners[rows] = _min_bounding_rectangle(
            x[vertices] + 1j * y[vertices]
        )
    return pa.StructArray.from_arrays(
        [
            np.maximum(sides.real, sides.imag),
            np.minimum(sides.real, sides.imag),
            pack_points(
                np.full(len(sizes), 4), corners.real.ravel(), corners.imag.ravel()
            ),
        ],
        names=["length_m", "width_m", "corners"],
    )


def _min_bounding_rectangle(hulls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the rectangles of hulls with the same vertex count, one hull per row.

    Points are complex numbers so that they can be rotated by multiplication.
    """
    origin = hulls[:, :1]
    local = hulls - origin
    if hulls.shape[1] <= 2:
        return np.abs(local[:, -1]), hulls[:, [0, -1, -1, 0]]
    direction = np.roll(local, -1, axis=1) - local
    direction /= np.abs(direction)
    low, span = np.empty_like(local), np.empty_like(local)
    for edge in range(hulls.shape[1]):
        rotated = local * direction[:, edge, None].conj()
        low[:, edge] = rotated.real.min(axis=1) + 1j * rotated.imag.min(axis=1)
        span[:, edge] = np.ptp(rotated.real, axis=1) + 1j * np.ptp(rotated.imag, axis=1)
    area = span.real * span.imag
    tied = (
        area
        <= area.min(axis=1, keepdims=True) * (1 + TIE_RELATIVE_TOLERANCE)
        + TIE_TOLERANCE_M2
    )
    best = np.where(tied, np.abs(span), np.inf).argmin(axis=1, keepdims=True)
    direction, low, span = (
        np.take_along_axis(values, best, axis=1) for values in (direction, low, span)
    )
    corners = low + np.hstack([0 * span, span.real, span, 1j * span.imag])
    return span[:, 0], origin + corners * direction
