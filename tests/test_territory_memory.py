"""Check that the clustering and point-in-area counting kernels buffer only a small part of a partition at a time."""

import numpy as np
import pyarrow as pa
import pytest

from trackframe.kernels import counted_boxes, density_clusters


def test_clustering_yields_output_before_consuming_half_the_partition():
    n_rows = 400_000
    row_ids = np.arange(n_rows)
    zeros = np.zeros(n_rows, np.int64)
    columns = {
        "ind": row_ids // 20,
        "ts": row_ids,
        "x": zeros + 1.0,
        "y": zeros + 1.0,
        "_eps": zeros + 30.0,
    }
    table = pa.table(
        columns | dict.fromkeys(["_col", "_row", "_tile_col", "_tile_row"], zeros)
    )
    for kernel in (density_clusters.thin_batches, density_clusters.cluster_tiles):
        batches = iter(table.to_batches(10_000))
        next(kernel(batches, ["ind"], ["ts"], 3))
        assert sum(batch.num_rows for batch in batches) > n_rows / 2


@pytest.mark.parametrize("buffer_rows", [1, 7, 1000])
def test_tree_inputs_are_grouped_across_batch_boundaries(buffer_rows):
    sizes = {
        "a": (2, 0),
        "b": (11, 2),
        "c": (0, 3),
        "d": (1, 1),
        "e": (3, 9),
        "f": (4, 0),
    }
    rows = [
        {"key": key, "point": None, "area": None} | {kind: {"id": f"{key}{i}"}}
        for key in sizes
        for kind, size in zip(("point", "area"), sizes[key])
        for i in range(size)
    ]
    tree_batches = counted_boxes.group_tree_inputs(
        pa.Table.from_pylist(rows).to_batches(3), ["key"], buffer_rows
    )
    assert [tree for batch in tree_batches for tree in batch.to_pylist()] == [
        {
            f"{kind}s": [row[kind] for row in rows if row["key"] == key and row[kind]]
            for kind in ("point", "area")
        }
        for key in "bde"
    ]
