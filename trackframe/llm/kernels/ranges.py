"""Range lookup of keys against sorted boundaries."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa


def make_range_lookup_udf(boundaries: Sequence[int], values: pa.Array) -> Callable:
    """Build an Arrow UDF that maps a key to ``values[i]``, where ``i`` is the number of boundaries at or below it."""
    bin_edges = np.array(boundaries, np.int64)

    def look_up(keys: pa.Array) -> pa.Array:
        return values.take(np.searchsorted(bin_edges, keys.to_numpy(), side="right"))

    return look_up
