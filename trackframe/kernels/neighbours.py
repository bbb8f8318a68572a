"""Radius counts and nearest-neighbour search with k-d trees (Bentley, 1975), without materialising all pairs."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trackframe.kernels.arrays import pack_lists, run_starts, unpack_points

# In dense data each probe has on the order of a hundred active boxes, so probes are processed in batches.
PROBES_PER_BATCH = 1024


class _TreeLevel(NamedTuple):
    """The bounding boxes at one depth of all trees. A box with one distinct position is a leaf, with ``child`` -1."""

    size: np.ndarray
    low: np.ndarray
    high: np.ndarray
    child: np.ndarray
    first_two: np.ndarray


def _build_trees(points: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build a k-d tree per group by repeated median splits on the longer axis. Equal points keep their order."""
    levels, members = [], np.arange(len(points))
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        box = np.repeat(np.arange(len(sizes)), sizes)
        low = np.minimum.reduceat(points[members], starts)
        high = np.maximum.reduceat(points[members], starts)
        splits = (low < high).any(axis=1)
        first_two = members[np.column_stack([starts, starts + (sizes > 1)])]
        levels.append(
            _TreeLevel(
                sizes,
                low,
                high,
                np.where(splits, 2 * np.cumsum(splits) - 2, -1),
                first_two,
            )
        )
        coord = points[members, (high - low).argmax(axis=1)[box]]
        members = members[np.lexsort((coord, box))][splits[box]]
        sizes = np.column_stack([sizes[splits] // 2, (sizes[splits] + 1) // 2]).ravel()
    return levels


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(vectors[:, 0] ** 2 + vectors[:, 1] ** 2)


def _search_trees(
    levels: list[_TreeLevel], queries: np.ndarray, box: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the points within ``radius`` of each query point, and collect its nearest-neighbour candidates.

    A box entirely within the radius is counted as a whole, and expanded only if it may contain the nearest neighbour.
    The far corner of any box with two or more points bounds that distance, since one of them is not the query itself.
    """
    counts = np.zeros(len(queries), dtype=np.int64)
    bound = np.full(len(queries), float(radius))
    query = np.arange(len(queries))
    uncounted = np.ones(len(queries), dtype=bool)
    candidates = []
    for level in levels:
        below = level.low[box] - queries[query]
        above = queries[query] - level.high[box]
        size = level.size[box]
        min_dist = _norm(np.maximum(below, above).clip(min=0))
        max_dist = _norm(np.minimum(below, above))
        np.add.at(counts, query, size * (uncounted & (max_dist <= radius)))
        np.minimum.at(bound, query[size > 1], max_dist[size > 1])
        uncounted &= (min_dist <= radius) & (max_dist > radius)
        in_bound = min_dist <= bound[query]
        is_leaf = level.child[box] < 0
        candidates.append(
            [
                query[in_bound & is_leaf].repeat(2),
                level.first_two[box[in_bound & is_leaf]].ravel(),
            ]
        )
        descend = (uncounted | in_bound) & ~is_leaf
        query = query[descend].repeat(2)
        uncounted = uncounted[descend].repeat(2)
        box = (level.child[box[descend], None] + [0, 1]).ravel()
    return counts, *np.hstack(candidates)


def search_neighbours(
    point_sets: pa.Array, probes: pa.Array, radius: float
) -> pa.Array:
    """For each probe, count its row's points within ``radius`` and find the nearest one with a different ``label``.

    Each point set must be non-empty and sorted by label. Ties are broken by the smallest label.
    """
    (_, sizes, *point_xy), (_, probe_sizes, *probe_xy) = unpack_points(
        point_sets
    ), unpack_points(probes)
    points = np.column_stack(point_xy)
    queries = np.column_stack(probe_xy)
    labels = point_sets.flatten().field("label")
    probe_labels = probes.flatten().field("label")
    rank, probe_rank = np.split(
        pc.rank(
            pa.concat_arrays([labels, probe_labels]), tiebreaker="dense"
        ).to_numpy(),
        [len(labels)],
    )

    levels = _build_trees(points, sizes)
    root = np.repeat(np.arange(len(sizes)), probe_sizes)
    counts = np.zeros(len(queries), dtype=np.int64)
    nearest = np.full(len(queries), -1)
    nearest_m = np.zeros(len(queries))
    for start in range(0, len(queries), PROBES_PER_BATCH):
        batch = slice(start, start + PROBES_PER_BATCH)
        counts[batch], query, point = _search_trees(
            levels, queries[batch], root[batch], radius
        )
        labels_differ = rank[point] != probe_rank[start + query]
        query = start + query[labels_differ]
        point = point[labels_differ]
        distance = _norm(queries[query] - points[point])
        order = np.lexsort((rank[point], distance, query))
        best = order[run_starts(query[order])]
        nearest[query[best]], nearest_m[query[best]] = point[best], distance[best]

    unmatched = nearest < 0
    fields = [
        probe_labels,
        counts,
        labels.take(pa.array(nearest, mask=unmatched)),
        pa.array(nearest_m, mask=unmatched),
    ]
    return pack_lists(
        probe_sizes,
        pa.StructArray.from_arrays(fields, ["label", "n", "nearest", "nearest_m"]),
    )
