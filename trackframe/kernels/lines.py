"""Line simplification (Douglas and Peucker, 1973)."""

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import (
    expand_ranges,
    pack_lists,
    run_starts,
    unpack_points,
)


def simplify_path_indices(paths: pa.Array, tolerance: float) -> pa.Array:
    """Return the vertex indices to keep per path, so that all others are within ``tolerance`` of the simplified line.

    The pending segments of all paths are split at once, so the loop runs once per recursion level.
    """
    starts, sizes, x, y = unpack_points(paths)
    first, last = starts, starts + sizes - 1
    keep = np.zeros(len(x), dtype=bool)
    keep[first] = keep[last] = True
    while (has_interior := last - first > 1).any():
        first, last = first[has_interior], last[has_interior]
        segment, vertex = expand_ranges(first + 1, last - first - 1)
        dx, dy = ((axis[last] - axis[first])[segment] for axis in (x, y))
        px, py = (axis[vertex] - axis[first][segment] for axis in (x, y))
        projection = np.clip(
            (px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-100), 0, 1
        )
        distance = np.sqrt(
            np.square(px - projection * dx) + np.square(py - projection * dy)
        )
        max_distance = np.maximum.reduceat(
            distance, np.flatnonzero(run_starts(segment))
        )[segment]
        splits = np.flatnonzero((distance == max_distance) & (distance > tolerance))
        splits = splits[run_starts(segment[splits])]
        keep[vertex[splits]] = True
        first, last = np.append(first[segment[splits]], vertex[splits]), np.append(
            vertex[splits], last[segment[splits]]
        )
    path, index = expand_ranges(np.zeros_like(starts), sizes)
    return pack_lists(
        np.bincount(path[keep], minlength=len(sizes)), pa.array(index[keep], pa.int32())
    )
