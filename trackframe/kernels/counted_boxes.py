"""Count points in many overlapping areas with a k-d tree of bounding boxes, avoiding a point-to-area join.

A box is included or excluded as a whole unless an edge of the area intersects it, so only points near the boundary
are tested. The tree is built lazily: a box is split only while the boundaries of several areas intersect it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import (
    POINTS_PER_BATCH,
    buffer_batches,
    expand_ranges,
    expand_ranges_chunked,
    group_codes,
    pack_lists,
    portions,
    run_starts,
    sum_by_key,
    unpack_points,
)

# Splitting a smaller box, or one that fewer boundaries intersect, costs more than testing its points.
LEAF_POINTS = 4
MIN_EDGES = 3

# An edge within this many metres of a box counts as intersecting it. This is far larger than any rounding error.
MARGIN_M = 1e-6

# A boundary intersects roughly sqrt(n_points) boxes.
_OPEN_BOXES_PER_BATCH = 2**17

# Parallel arrays of container index (box or area), point label and point count.
Counts = tuple[np.ndarray, np.ndarray, np.ndarray]


class AreaEdges:
    """The edges ``x1, y1, x2, y2`` of areas, with ``y1 <= y2``. An area without edges contains every point."""

    def __init__(self, edges: pa.ListArray) -> None:
        self._sizes = edges.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._ends = [
            edges.flatten().field(name).to_numpy() for name in ("x1", "y1", "x2", "y2")
        ]

    def hold(self, areas: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Test whether each point is on its area's boundary or inside it (even-odd rule), as in ``geometry.holds``."""
        crossings = np.zeros(len(areas), np.int64)
        on_edge = self._sizes[areas] == 0
        for pair, (x1, y1, x2, y2) in self._level_with(
            areas, points[:, 1], points[:, 1]
        ):
            x, y = points[pair].T
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            is_west = x < np.minimum(x1, x2)
            in_x_range = ~is_west & (x <= np.maximum(x1, x2))
            np.add.at(
                crossings, pair[(is_west | in_x_range & (cross > 0)) & (y < y2)], 1
            )
            on_edge[pair[in_x_range & (cross == 0)]] = True
        return on_edge | (crossings % 2 == 1)

    def touch(self, areas: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Test whether any edge of each area intersects the corresponding box."""
        intersects = np.zeros(len(areas), bool)
        low = low - MARGIN_M
        high = high + MARGIN_M
        for pair, (x1, y1, x2, y2) in self._level_with(areas, low[:, 1], high[:, 1]):
            (west, south), (east, north) = low[pair].T, high[pair].T
            cross = (x2 - x1) * (south - y1 + (north - y1)) - (y2 - y1) * (
                west - x1 + (east - x1)
            )
            extent = np.abs(x2 - x1) * (north - south) + (y2 - y1) * (east - west)
            is_hit = (
                (np.abs(cross) <= extent)
                & (np.minimum(x1, x2) <= east)
                & (np.maximum(x1, x2) >= west)
            )
            intersects[pair[is_hit]] = True
        return intersects

    def _level_with(
        self, areas: np.ndarray, south: np.ndarray, north: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
        """Yield, in chunks, the edges of each area whose y range overlaps ``[south, north]``."""
        for pair, edge in expand_ranges_chunked(
            self._starts[areas], self._sizes[areas]
        ):
            overlapping = np.flatnonzero(
                (self._ends[1][edge] <= north[pair])
                & (self._ends[3][edge] >= south[pair])
            )
            yield pair[overlapping], [
                coords[edge[overlapping]] for coords in self._ends
            ]


def group_tree_inputs(
    batches: Iterable[pa.RecordBatch],
    keys: Sequence[str],
    buffer_rows: int = POINTS_PER_BATCH // 4,
) -> Iterator[pa.RecordBatch]:
    """Group ``point`` and ``area`` rows, sorted by ``keys``, into one row of ``points`` and ``areas`` per key.

    Keys missing either are dropped. Apart from the incomplete last group, only ``buffer_rows`` rows are buffered.
    """
    pending = []
    for table in buffer_batches(batches, buffer_rows):
        table = pa.concat_tables([*pending, table])
        tree_ids = group_codes(table, keys)
        if last_start := int(np.searchsorted(tree_ids, tree_ids[-1])):
            yield _build_tree_batch(table[:last_start], tree_ids[:last_start])
        pending = [table[last_start:]]
    for table in pending:
        yield _build_tree_batch(table, np.zeros(table.num_rows, np.int64))


def _build_tree_batch(rows: pa.Table, tree_ids: np.ndarray) -> pa.RecordBatch:
    is_point = rows["point"].is_valid().to_numpy()
    has_both = np.isin(
        tree_ids, np.intersect1d(tree_ids[is_point], tree_ids[~is_point])
    )
    columns = {}
    for name, mask in (("point", has_both & is_point), ("area", has_both & ~is_point)):
        sizes = np.unique(tree_ids[mask], return_counts=True)[1]
        columns[f"{name}s"] = pack_lists(
            sizes, rows[name].combine_chunks().filter(mask)
        )
    return pa.record_batch(columns)


def count_in_areas(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Count each row's ``points`` in each of its ``areas``, which are structs of ``area`` and ``edges``.

    Each field in ``by`` is a separate grouping set, with the other fields null. Counts are partial, so rows with
    the same key must be summed.
    """
    for points, areas in _iter_chunks(batches):
        fields = [_dictionary_encode(points.flatten().field(name)) for name in by]
        offsets = np.cumsum([0, *(len(field.dictionary) for field in fields)])
        labels = np.column_stack(
            [field.indices.to_numpy() + start for field, start in zip(fields, offsets)]
        )
        for area, label, counts in _count_points_in_areas(points, areas, labels):
            columns = {
                name: field.dictionary.take(
                    pa.array(label - start, mask=(label < start) | (label >= end))
                )
                for name, field, start, end in zip(by, fields, offsets, offsets[1:])
            }
            yield pa.record_batch(
                {
                    "area": areas.flatten().field("area").take(area),
                    **columns,
                    "count": counts,
                }
            )


def _dictionary_encode(values: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode values of any type, including structs, which Arrow cannot encode natively."""
    if not pa.types.is_struct(values.type):
        return values.dictionary_encode(null_encoding="encode")
    codes = group_codes(pa.Table.from_struct_array(values), values.type.names)
    return pa.DictionaryArray.from_arrays(
        codes, values.take(np.unique(codes, return_index=True)[1])
    )


def dates_in_areas(
    batches: Iterable[pa.RecordBatch], by: Sequence[str], enough: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`count_in_areas`, but list the distinct ``date`` values per area and ``by`` group.

    A group with at least ``enough`` dates yields a single null date instead, so a box only needs to track that many
    dates per individual.
    """

    def limit_dates(box: np.ndarray, label: np.ndarray, counts: np.ndarray) -> Counts:
        keep = _positions_in_runs(box, group_ids[label])[0] < enough
        return box[keep], label[keep], counts[keep]

    for points, areas in _iter_chunks(batches):
        fixes = pa.Table.from_struct_array(points.flatten())
        keys = group_codes(fixes, by) << 32 | group_codes(fixes, ["date"])
        keys, first_rows, labels = np.unique(
            keys, return_index=True, return_inverse=True
        )
        group_ids = keys >> 32
        for area, label, _ in _count_points_in_areas(
            points, areas, labels[:, None], limit_dates
        ):
            area, label = np.divmod(np.sort(area << 32 | label), 2**32)
            position, n_dates = _positions_in_runs(area, group_ids[label])
            keep = (position == 0) | (n_dates < enough)
            fix_idx = first_rows[label[keep]]
            area_ids = areas.flatten().field("area").take(area[keep])
            dates = fixes["date"].take(pa.array(fix_idx, mask=n_dates[keep] >= enough))
            rows = (
                fixes.select(by)
                .take(fix_idx)
                .add_column(0, "area", area_ids)
                .append_column("date", dates)
            )
            yield from rows.to_batches()


def _positions_in_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's position in its run of equal rows, and the length of that run."""
    sizes = np.diff(np.flatnonzero(run_starts(*columns)), append=len(columns[0]))
    run, position = expand_ranges(np.zeros_like(sizes), sizes)
    return position, sizes[run]


def _iter_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.ListArray, pa.ListArray]]:
    for batch in batches:
        n_points, n_areas = (
            batch[name].value_lengths().to_numpy() for name in ("points", "areas")
        )
        for rows in portions(n_areas * np.sqrt(n_points), _OPEN_BOXES_PER_BATCH):
            yield batch["points"][rows], batch["areas"][rows]


def _count_points_in_areas(
    points: pa.ListArray,
    areas: pa.ListArray,
    labels: np.ndarray,
    prune: Callable[..., Counts] | None = None,
) -> Iterator[Counts]:
    """Yield label counts per area, given one row of ``labels`` per point. ``prune`` may filter the per-box counts."""
    (_, sizes, *axes), n_labels = unpack_points(points), labels.max() + 1
    roots = np.repeat(np.arange(len(areas)), areas.value_lengths().to_numpy())
    partials = _traverse_boxes(
        np.column_stack(axes),
        labels,
        sizes,
        AreaEdges(areas.flatten().field("edges")),
        roots,
        prune,
    )
    for keys, counts in sum_by_key(
        (area * n_labels + label, count) for area, label, count in partials
    ):
        yield *np.divmod(keys, n_labels), counts


def _traverse_boxes(
    points: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    edges: AreaEdges,
    box: np.ndarray,
    prune: Callable | None,
) -> Iterator[Counts]:
    """Yield partial counts per area, starting from its root ``box``. ``sizes`` gives the number of points per box."""
    area = np.arange(len(box))
    while len(area):
        starts = np.cumsum(sizes) - sizes
        low = np.minimum.reduceat(points, starts)
        high = np.maximum.reduceat(points, starts)
        intersects = (low < high).any(axis=1)[box] & edges.touch(
            area, low[box], high[box]
        )
        contained = np.flatnonzero(~intersects)[
            edges.hold(area[~intersects], points[starts[box[~intersects]]])
        ]
        yield from _box_counts(
            area[contained], box[contained], starts, sizes, labels, prune
        )

        split = (sizes > LEAF_POINTS) & (
            np.bincount(box[intersects], minlength=len(sizes)) >= MIN_EDGES
        )
        at_leaf = np.flatnonzero(intersects & ~split[box])
        descend = intersects & split[box]
        for pair, point in expand_ranges_chunked(
            starts[box[at_leaf]], sizes[box[at_leaf]]
        ):
            is_inside = edges.hold(query_areas := area[at_leaf[pair]], points[point])
            matched_labels = labels[point[is_inside]].ravel()
            yield query_areas[is_inside].repeat(
                labels.shape[1]
            ), matched_labels, np.ones(len(matched_labels), np.int64)

        order, sizes = _split_boxes(
            points, starts[split], sizes[split], low[split], high[split]
        )
        points, labels = points[order], labels[order]
        area = area[descend].repeat(2)
        box = (2 * np.cumsum(split)[box[descend], None] - [2, 1]).ravel()


def _box_counts(
    area: np.ndarray,
    box: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    prune: Callable | None,
) -> Iterator[Counts]:
    """Count the labels of each box once, and yield those counts for every area that contains the box."""
    boxes, box = np.unique(box, return_inverse=True)
    box_idx, point = expand_ranges(starts[boxes], sizes[boxes])
    entries, counts = np.unique(
        box_idx[:, None] << 32 | labels[point], return_counts=True
    )
    box_idx = entries >> 32
    label = entries & 0xFFFFFFFF
    if prune:
        box_idx, label, counts = prune(box_idx, label, counts)
    n_entries = np.bincount(box_idx)
    for pair, entry in expand_ranges_chunked(
        (np.cumsum(n_entries) - n_entries)[box], n_entries[box]
    ):
        yield area[pair], label[entry], counts[entry]


def _split_boxes(
    points: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split boxes at the midpoint of their longer axis. Return point indices ordered by child, and the child sizes."""
    box, point = expand_ranges(starts, sizes)
    axis = (high - low).argmax(axis=1)[box]
    coord = points[point, axis]
    child = 2 * box + (coord - low[box, axis] > high[box, axis] - coord)
    return point[np.argsort(child, kind="stable")], np.bincount(child)
