"""Grid-based DBSCAN within map tiles, with cells so small that all their points are neighbours (Gan and Tao, 2015).

Rows contain ``x``, ``y``, the neighbourhood radius ``_eps``, their cell ``_col``, ``_row`` and, after the shuffle,
their tile ``_tile_col``, ``_tile_row``.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import (
    POINTS_PER_BATCH,
    buffer_batches,
    expand_ranges,
    group_codes,
    run_starts,
)
from trackframe.kernels.graphs import component_roots
from trackframe.kernels.hulls import MIN_POINTS_TO_PRUNE, lower_hull_mask

# Cell width as a fraction of eps, and the resulting maximum distance to a neighbour in cells.
CELL_SIDE = 0.55
NEIGHBOUR_RADIUS_CELLS = 2

# A point within this many cell widths of a cell is a neighbour of every point in it: 1.25 * 0.55 * sqrt(2) < 1.
THINNING_MARGIN = 0.25

# Tile width in cells. Each tile also gets a halo covering its neighbouring cells and their neighbours.
TILE_CELLS = 64
HALO = 2 * NEIGHBOUR_RADIUS_CELLS

_STRIDE = TILE_CELLS + 2 * (HALO + NEIGHBOUR_RADIUS_CELLS)
_NEIGHBOUR_OFFSETS = [
    col * _STRIDE + row
    for col in range(-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS + 1)
    for row in range(-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS + 1)
]


def prune_dense_cells(
    table: pa.Table, keys: Sequence[str], order: Sequence[str], min_samples: int
) -> pa.Table:
    """Sort by ``order`` and prune each dense cell to its first point and its outer points.

    All points in a dense cell are core points of one cluster, so an outside point depends only on the
    ``min_samples`` nearest of them. For a query point beyond a line, the nearest point is always a vertex of the
    lower hull of the points lifted to (position along the line, squared distance from the line's origin). The outer
    points are the first ``min_samples`` layers of that hull, for a line on each side of the cell.
    """
    table = table.sort_by([(name, "ascending") for name in order])
    cell = group_codes(table, [*keys, "_col", "_row"])
    keep = np.bincount(cell)[cell] < max(MIN_POINTS_TO_PRUNE, min_samples)
    dense = np.flatnonzero(~keep)
    keep[np.unique(cell, return_index=True)[1]] = True
    side = table["_eps"].to_numpy() * CELL_SIDE
    u, v = (
        table[axis].to_numpy() / side - table[index].to_numpy()
        for axis, index in (("x", "_col"), ("y", "_row"))
    )
    for coord, depth in ((u, v), (u, 1 - v), (v, u), (v, 1 - u)):
        lifted = coord**2 + (depth + THINNING_MARGIN) ** 2
        pending = dense[np.lexsort((lifted[dense], coord[dense], cell[dense]))]
        for _ in range(min_samples):
            lowest = np.flatnonzero(run_starts(cell[pending], coord[pending]))
            layer = lowest[
                lower_hull_mask(
                    cell[pending[lowest]],
                    coord[pending[lowest]],
                    lifted[pending[lowest]],
                )
            ]
            keep[pending[layer]] = True
            pending = np.delete(pending, layer)
    return table.filter(keep)


def thin_batches(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    order: Sequence[str],
    min_samples: int,
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`prune_dense_cells` to a partition before it is shuffled."""
    for table in buffer_batches(batches, POINTS_PER_BATCH):
        yield from prune_dense_cells(table, keys, order, min_samples).to_batches()


def cluster_tiles(
    batches: Iterable[pa.RecordBatch],
    tile_keys: Sequence[str],
    order: Sequence[str],
    min_samples: int,
    buffer_rows: int = POINTS_PER_BATCH,
) -> Iterator[pa.RecordBatch]:
    """Cluster a partition sorted by tile. Tiles are pruned as they stream in to avoid materialising them in full.

    Yields the first core point of each cell, each border point once per adjacent cluster, and each noise point once.
    ``core`` flags the core points, and the cell ``_anchor_col``, ``_anchor_row`` identifies the cluster.
    """
    pending, pruned_size = None, 0
    for table in buffer_batches(batches, buffer_rows):
        # Prune a large tile again only after it has doubled, which keeps the work proportional to its row count.
        if pending is not None and pending.num_rows >= 2 * pruned_size:
            tile = group_codes(pending, tile_keys)
            yield from _cluster(
                pending.filter(tile != tile[-1]), tile_keys, order, min_samples
            )
            pending = prune_dense_cells(
                pending.filter(tile == tile[-1]), tile_keys, order, min_samples
            )
            pruned_size = pending.num_rows
        pending = table if pending is None else pa.concat_tables([pending, table])
    if pending is not None:
        yield from _cluster(pending, tile_keys, order, min_samples)


class _Grid:
    """Grid index over selected points of several tiles, keyed by cell ID."""

    def __init__(self, table: pa.Table, cell: np.ndarray, members: np.ndarray) -> None:
        self.x, self.y, self.eps = (
            table[name].to_numpy() for name in ("x", "y", "_eps")
        )
        self.members = members[np.argsort(cell[members], kind="stable")]
        self.cells = cell[self.members]

    def neighbours(
        self, points: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the neighbours of ``points[i]`` in ``cells[i]``. Return ``i`` and the neighbour's index per match."""
        start, end = (
            np.searchsorted(self.cells, cells, side) for side in ("left", "right")
        )
        probe, member_idx = expand_ranges(start, end - start)
        point = points[probe]
        other = self.members[member_idx]
        within_eps = (self.x[point] - self.x[other]) ** 2 + (
            self.y[point] - self.y[other]
        ) ** 2 <= self.eps[point] ** 2
        return probe[within_eps], other[within_eps]

    def linked_cells(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs of cells that contain neighbouring points, each cell represented by its first point."""
        cells, starts, sizes = np.unique(
            self.cells, return_index=True, return_counts=True
        )
        targets = cells[:, None] + np.array(
            [offset for offset in _NEIGHBOUR_OFFSETS if offset > 0]
        )
        source, offset_idx = np.nonzero(np.isin(targets, cells))
        target = np.searchsorted(cells, targets[source, offset_idx])
        linked = np.zeros(len(source), dtype=bool)
        pending = np.arange(len(source))
        rank = 0
        # Test one point per source cell at a time, since the first is nearly always enough to link two dense cells.
        while len(pending):
            matched, _ = self.neighbours(
                self.members[starts[source[pending]] + rank], cells[target[pending]]
            )
            linked[pending[matched]] = True
            rank += 1
            pending = pending[~linked[pending] & (sizes[source[pending]] > rank)]
        return (
            self.members[starts[source[linked]]],
            self.members[starts[target[linked]]],
        )


def _cluster(
    table: pa.Table, tile_keys: Sequence[str], order: Sequence[str], min_samples: int
) -> list[pa.RecordBatch]:
    if table.num_rows == 0:
        return []
    table = prune_dense_cells(table, tile_keys, order, min_samples)
    col, row = (
        table[f"_{axis}"].to_numpy()
        - table[f"_tile_{axis}"].to_numpy() * TILE_CELLS
        + HALO
        + NEIGHBOUR_RADIUS_CELLS
        for axis in ("col", "row")
    )
    cell = (group_codes(table, tile_keys) * _STRIDE + col) * _STRIDE + row

    grid = _Grid(table, cell, np.arange(len(cell)))
    _, cell_index, cell_sizes = np.unique(cell, return_inverse=True, return_counts=True)
    is_core = cell_sizes[cell_index] >= min_samples
    sparse = grid.members[~is_core[grid.members]]
    is_core[sparse] = min_samples <= sum(
        np.bincount(
            grid.neighbours(sparse, cell[sparse] + offset)[0], minlength=len(sparse)
        )
        for offset in _NEIGHBOUR_OFFSETS
    )

    core_grid = _Grid(table, cell, np.flatnonzero(is_core))
    is_first = run_starts(core_grid.cells)
    first_cores = core_grid.members[is_first]
    anchor = np.full(len(cell), -1)
    anchor[core_grid.members] = component_roots(len(cell), *core_grid.linked_cells())[
        first_cores
    ][np.cumsum(is_first) - 1]

    non_core = sparse[~is_core[sparse]]
    probe, neighbour = np.hstack(
        [
            core_grid.neighbours(non_core, cell[non_core] + offset)
            for offset in _NEIGHBOUR_OFFSETS
        ]
    )
    border, border_anchor = np.unique([non_core[probe], anchor[neighbour]], axis=1)
    core_or_noise = np.concatenate([first_cores, np.setdiff1d(non_core, border)])
    rows = np.concatenate([core_or_noise, border])
    anchors = np.concatenate([anchor[core_or_noise], border_anchor])

    result = table.take(rows).append_column("core", pa.array(is_core[rows]))
    for axis in ("col", "row"):
        result = result.append_column(
            f"_anchor_{axis}",
            table[f"_{axis}"].take(pa.array(anchors, mask=anchors < 0)),
        )
    return result.to_batches()
