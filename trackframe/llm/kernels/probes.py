"""Locality-sensitive hashing (LSH) with Gaussian projections (Datar et al., 2004) and multi-probe (Lv et al., 2007)."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from trackframe.kernels.arrays import pack_lists, run_starts

# Measured in standard deviations of a projection. At this width, each hash function roughly halves the bucket size.
SLOT_WIDTH = 2.5

# The neighbour cosine similarity assumed when ranking buckets for a query that has no score lower bound yet.
_INITIAL_COSINE = 0.9

# The minimum key is reserved for an extra bucket that contains every vector.
FULL_SCAN_KEY = -(2**63)

_QUERY_BATCH_SIZE = 32

_SLOT_OFFSETS = np.array([-1, 0, 1])
_NORMAL_GRID = np.linspace(-8, 8, 1601)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _NORMAL_GRID])


class ProbeTarget(NamedTuple):
    """Stopping criteria for probing one table.

    Probing stops once a vector at the query's score lower bound would be found with probability ``success``, or after
    ``max_probes`` probes.
    """

    success: float
    max_probes: int


class HashTables:
    """``n_tables`` LSH tables, each with ``n_hashes`` hash functions ``floor((a·x + b) / w)``.

    Vectors are divided by the maximum norm and mapped onto the unit sphere with an extra coordinate, which is 0 for
    queries. This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
    """

    def __init__(
        self,
        dims: int,
        max_norm: float,
        n_tables: int,
        n_hashes: int,
        n_pages: int,
        seed: int,
    ) -> None:
        rng = np.random.default_rng(seed)
        self._dims = dims
        self.max_norm = max_norm
        self._n_pages = n_pages
        self._directions = (
            rng.standard_normal((dims + 1, n_tables, n_hashes)) / SLOT_WIDTH
        )
        self._shifts = rng.random((n_tables, n_hashes))
        self._mixers = rng.integers(2**63, size=(n_tables, n_hashes + 1))

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket key in every table."""
        scaled = self.matrix(vectors) / self.max_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )
        slots = np.floor(
            np.tensordot(augmented, self._directions, 1) + self._shifts
        ).astype(np.int64)
        keys = (slots * self._mixers[:, 1:]).sum(axis=2) + self._mixers[:, 0]
        return pack_lists(np.full(len(keys), len(self._mixers)), pa.array(keys.ravel()))

    def lookups(
        self,
        batches: Iterable[pa.RecordBatch],
        n_initial: int,
        target: ProbeTarget | None,
    ) -> Iterator[pa.RecordBatch]:
        """Explode each query into one row per directory ``page`` it needs, with the bucket ``keys`` to look up there.

        A query always probes the same ``n_initial`` buckets per table, so the vectors that set its score lower bound
        (``floor``) are retrieved again. Queries that cannot meet ``target``, or have no positive lower bound, fall
        back to ``FULL_SCAN_KEY``.
        """
        for batch in batches:
            for start in range(0, batch.num_rows, _QUERY_BATCH_SIZE):
                queries = batch.slice(start, _QUERY_BATCH_SIZE)
                query_idx, keys, full_scan_idx = self._wanted(
                    queries, n_initial, target
                )
                keys[np.isin(query_idx, full_scan_idx)] = FULL_SCAN_KEY
                pages = keys % self._n_pages
                order = np.argsort(query_idx * self._n_pages + pages, kind="stable")
                starts = np.flatnonzero(run_starts(query_idx[order], pages[order]))
                rows = queries.take(query_idx[order[starts]]).append_column(
                    "page", pa.array(pages[order[starts]])
                )
                yield rows.append_column(
                    "keys",
                    pack_lists(
                        np.diff(starts, append=len(keys)), pa.array(keys[order])
                    ),
                )

    def _wanted(
        self, queries: pa.RecordBatch, n_initial: int, target: ProbeTarget | None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each probe's query index and bucket key (not deduplicated), and the queries that need a full scan."""
        vectors = self.matrix(queries["vector"])
        norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
        projections = np.tensordot(vectors / norms[:, None], self._directions[:-1], 1)
        query_idx, keys, _ = self._probe(
            projections, np.full(len(norms), _INITIAL_COSINE), ProbeTarget(1, n_initial)
        )
        if target is None:
            return query_idx, keys, query_idx[:0]
        cosines = (
            queries["floor"].to_numpy(zero_copy_only=False) / norms / self.max_norm
        )
        extra_query_idx, extra_keys, misses_target = self._probe(
            projections, cosines, target
        )
        return (
            np.append(query_idx, extra_query_idx),
            np.append(keys, extra_keys),
            np.flatnonzero(misses_target),
        )

    def _probe(
        self, projections: np.ndarray, cosines: np.ndarray, target: ProbeTarget
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Generate probes for neighbours at the given cosine similarities.

        Returns each probe's query index and bucket key, and a mask of the queries that do not meet ``target``.
        """
        target_prob, max_probes = target
        misses_target = ~(cosines > 0)
        # Given query projection z, the projection of a vector at cosine c is normal: mean c * z, variance 1 - c².
        cosines = np.nan_to_num(cosines).clip(0, 0.9999)[:, None, None]
        means = cosines * projections + self._shifts
        slots = np.floor(means)[..., None] + _SLOT_OFFSETS
        std = np.sqrt(1 - cosines[..., None] ** 2) / SLOT_WIDTH
        lower_edges = slots - means[..., None]
        lower_cdf, upper_cdf = (
            np.interp((lower_edges + edge) / std, _NORMAL_GRID, _NORMAL_CDF)
            for edge in (0, 1)
        )
        slot_probs = upper_cdf - lower_cdf
        key_terms = slots.astype(np.int64) * self._mixers[:, 1:, None]

        query_idx, table_idx = np.nonzero(
            np.broadcast_to(~misses_target[:, None], means.shape[:2])
        )
        query_chunks = [query_idx[:0]]
        key_chunks = [query_idx[:0]]
        n_probes = 0
        while len(query_idx) and n_probes < max_probes:
            n_probes = min(max(4 * n_probes, 16), max_probes)
            prob, key = _select_top_probes(
                slot_probs[query_idx, table_idx],
                key_terms[query_idx, table_idx],
                n_probes,
            )
            cum_prob = np.cumsum(prob, axis=1)
            pending = cum_prob[:, -1] < target_prob
            row, rank = np.nonzero(
                (cum_prob - prob < target_prob)
                & (~pending | (n_probes == max_probes))[:, None]
            )
            query_chunks.append(query_idx[row])
            key_chunks.append(key[row, rank] + self._mixers[table_idx[row], 0])
            query_idx = query_idx[pending]
            table_idx = table_idx[pending]
        misses_target[query_idx] = True
        return np.concatenate(query_chunks), np.concatenate(key_chunks), misses_target

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to rows of a float64 matrix, zero-padded or truncated to the index dimensions."""
        sizes = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(sizes), sizes.max(initial=self._dims)))
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix[:, : self._dims]


def _select_top_probes(
    slot_probs: np.ndarray, key_terms: np.ndarray, n_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities and keys of each row's top ``n_probes`` probes, most probable first.

    A probe selects one slot per hash function.
    """
    prob = np.ones((len(slot_probs), 1))
    key = np.zeros((len(slot_probs), 1), np.int64)
    for hash_idx in range(slot_probs.shape[1]):
        prob = (slot_probs[:, hash_idx, :, None] * prob[:, None]).reshape(
            len(slot_probs), -1
        )
        key = (key_terms[:, hash_idx, :, None] + key[:, None]).reshape(
            len(slot_probs), -1
        )
        top_idx = np.argsort(-prob, axis=1, kind="stable")[:, :n_probes]
        prob = np.take_along_axis(prob, top_idx, 1)
        key = np.take_along_axis(key, top_idx, 1)
    return prob, key
