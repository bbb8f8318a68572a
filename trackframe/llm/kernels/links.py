"""Count and score packed links: triples of a token id from each tokenizer and the pair's frequency in a document."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from trackframe.kernels.arrays import sum_by_key
from trackframe.llm.kernels.tables import IntTable
from trackframe.llm.kernels.texts import blocks, flatten_values, sizes_to_offsets

# A task flushes its partial sums whenever it holds more pairs than this.
MAX_PAIRS_HELD = 2**19


def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair, count the rows in a partition whose ``links`` contain it."""
    pair_blocks = (
        _unpack_links(block)[0]
        for batch in batches
        for block in blocks(batch["links"], 12 * MAX_PAIRS_HELD)
    )
    for pairs, n_docs in sum_by_key(
        ((pairs, np.ones_like(pairs)) for pairs in pair_blocks), MAX_PAIRS_HELD
    ):
        id_a, id_b = (ids.astype(np.int32) for ids in np.divmod(pairs, 2**32))
        yield pa.record_batch({"id_a": id_a, "id_b": id_b, "n_docs": n_docs})


def build_link_lookup(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return packed pair keys and their values: ``n_docs`` shifted left, with the ``best`` flag in the lowest bit."""
    id_a, id_b, n_docs, best = (
        counts[name].to_numpy().astype(np.int64)
        for name in ("id_a", "id_b", "n_docs", "best")
    )
    return id_a << 32 | id_b, n_docs << 1 | best


def make_link_scorer(lookup: Broadcast) -> Callable[[pa.Array], list[pa.Array]]:
    """Build a kernel that returns each row's number of best links and the sum of its links' document counts."""
    table = IntTable()

    def score_links(links: pa.Array) -> list[pa.Array]:
        if not len(table):
            table.add(*lookup.value)
        pairs, counts, offsets = _unpack_links(links)
        values = table.get(pairs).clip(min=0)
        return [
            pa.array(np.diff(sizes_to_offsets(counts * metric)[offsets]))
            for metric in (values & 1, values >> 1)
        ]

    return score_links


def _unpack_links(links: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values, offsets = flatten_values(links, np.dtype("<u4"))
    id_a, id_b, counts = values.reshape(-1, 3).T
    return id_a.astype(np.int64) << 32 | id_b, counts, offsets // 3
