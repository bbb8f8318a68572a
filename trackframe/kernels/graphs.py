"""Graph algorithms for edge lists that fit in a single task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node of each node's connected component, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each ``node`` of the ``src``, ``dst`` edge list with the smallest node of its connected ``component``."""
    if not (edge_batches := list(batches)):
        return
    edges = pa.Table.from_batches(edge_batches)
    nodes = pa.chunked_array(edges["src"].chunks + edges["dst"].chunks).unique().sort()
    src, dst = (pc.index_in(edges[name], nodes).to_numpy() for name in ("src", "dst"))
    yield pa.record_batch(
        {"node": nodes, "component": nodes.take(component_roots(len(nodes), src, dst))}
    )
