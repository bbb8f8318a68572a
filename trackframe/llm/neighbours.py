"""Approximate maximum inner product search using multiprobe p-stable LSH.

Vectors are partitioned into cells by their bucket in the first hash table, and store their buckets for all tables. A
directory maps each bucket to the cells containing its members, so a query is routed only to the cells it needs.

A first pass probes a few buckets to get a lower bound on each query's k-th best score. A second pass probes perturbed
buckets, most likely first, until a vector at that bound would be found with the target recall, so the number of
probes adapts to the query. Candidates are deduplicated across tables, then scored exactly.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.llm.bloom import split_by_keys
from trackframe.llm.frames import column, n_buckets
from trackframe.llm.kernels.cells import (
    top_k_in_cell,
    build_directory_pages,
    route_lookups,
)
from trackframe.llm.kernels.probes import ProbeTarget, HashTables
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize, materialize_in_buckets
from trackframe.tuning import repartition_groups_across_cores

# With more cells than this, a query's hits are merged in two stages, first in groups of at most this many cells.
_CELLS_PER_MERGE = 1024

_CELLS_PER_PAGE = 4

# A query's max_listed budget per cell is divided among the directory pages. Capping the divisor guarantees each page
# a minimum share.
_MAX_SHARING_PAGES = 64


@dataclass(frozen=True)
class LshConfig:
    """Multiprobe LSH parameters.

    ``recall`` is the minimum probability of finding each true neighbour. Probe counts are per query and table.

    A query falls back to a full scan if it would need more than ``max_probes``, or if its first pass finds too few
    vectors with a positive score. If more than about ``max_listed`` of its buckets are in one cell, it scans that
    whole cell, which is cheaper than listing them. Each task holds a cell of about ``cell_values`` vector components,
    and ``cell_visits`` queries.
    """

    recall: float = 0.93
    n_tables: int = 8
    bucket_rows: int = 32
    first_probes: int = 3
    max_probes: int = 4096
    max_listed: int = 4096
    cell_values: int = 2**21
    cell_visits: int = 2**14
    seed: int = 0


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    hashing: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` vectors for each query, by inner product.

    The output columns are ``query_id``, a 1-based ``rank``, the vector id and the inner product ``score``.

    Vectors with the query's own id are excluded. Ties are broken by smallest id, and all candidates are returned if
    there are fewer than ``k``. Rows are skipped if the id is null, or the vector is null, all zeros, or contains a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate rows count once, and a duplicate query id uses its
    smallest vector. Other columns are ignored. If either input is empty, no rows are returned.
    """
    valid_queries = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy(*aliased_exprs(query_id="id"))
        .agg(*aliased_exprs(vector="min(vector)"))
    )
    valid_queries = materialize(valid_queries)
    index = _Index(
        materialize(_filter_valid_vectors(vectors, id_col, vector_col)),
        valid_queries,
        k,
        hashing,
    )
    # Keep both passes in one query plan so that they reuse the index shuffle.
    first_pass = index.probe(derive(valid_queries, floor="double(NULL)"))
    lower_bounds = first_pass.selectExpr(
        "query_id", f"-get(hits, {k - 1}).loss AS floor"
    )
    target = ProbeTarget(
        1 - (1 - hashing.recall) ** (1 / hashing.n_tables), hashing.max_probes
    )
    second_pass = index.probe(
        valid_queries.join(lower_bounds, "query_id", "left"), target
    )
    ranked = second_pass.selectExpr("query_id", "posexplode(hits) AS (place, hit)")
    hits = ranked.selectExpr("query_id", "place + 1", "hit.id", "0 - hit.loss")
    return hits.toDF("query_id", "rank", id_col, "score")


class _Index:
    """Vectors partitioned into cells, with a bucket-to-cell directory. Cells skewed by a hot bucket are split."""

    def __init__(
        self, corpus: DataFrame, queries: DataFrame, k: int, hashing: LshConfig
    ) -> None:
        vectors = _drop_excess_duplicates(corpus, k + 1)
        n_vectors, dims, max_norm = vectors.selectExpr(
            "greatest(count(*), 1)",
            "nvl(max(size(vector)), 1)",
            "nvl(sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))), 1D)",
        ).first()
        rows_per_cell = max(hashing.cell_values // dims, hashing.bucket_rows)
        self._n_cells = n_cells = math.ceil(n_vectors / rows_per_cell)
        self._n_pages = n_pages = math.ceil(n_cells / _CELLS_PER_PAGE)
        n_hashes = max((n_vectors // hashing.bucket_rows).bit_length(), 1)
        self._tables = tables = HashTables(
            dims, max_norm, hashing.n_tables, n_hashes, n_pages, hashing.seed
        )
        self._k = k
        self._hashing = hashing
        self._id_type = dict(vectors.dtypes)["id"]
        self._asked = queries
        self._takes_turns = queries.count() > hashing.cell_visits

        buckets = arrow_udf(lambda vector: tables.buckets(vector), "array<long>")(
            "vector"
        )
        members = derive(
            vectors.withColumn("bucket", buckets),
            cell=f"pmod(xxhash64(bucket[0]), {n_cells})",
        )
        if n_cells > 2:
            splits = members.groupBy("cell").agg(
                *aliased_exprs(parts=f"ceil(count(*) / {2 * rows_per_cell})")
            )
            members = balanced_join(
                members,
                materialize(splits.filter("parts > 1")),
                ["cell"],
                "left",
                spread_by=["id"],
            )
            members = derive(
                members, cell=f"cell + {n_cells} * pmod(xxhash64(id), nvl(parts, 1))"
            ).drop("parts")
        if self._takes_turns:
            # Counting the queries per cell runs separate Spark jobs, which could not reuse the shuffle.
            members = materialize_in_buckets(
                members.repartition(n_buckets(corpus), "cell"),
                "cell",
                n_buckets(corpus),
            )
        directory = members.groupBy("cell").applyInArrow(
            lambda cell: build_directory_pages(cell, n_pages),
            "page long, cell long, keys array<long>, numbers array<int>",
        )
        self._members, self._directory = members, (
            materialize(directory) if self._takes_turns else directory
        )

    def probe(self, queries: DataFrame, target: ProbeTarget | None = None) -> DataFrame:
        """Return each query's top ``hits`` that score at least its lower bound, ``floor``."""
        tables = self._tables
        k = self._k
        query_id_type = dict(queries.dtypes)["query_id"]
        cell_hits = self._meet(
            self._members,
            self._visits(queries, target),
            "cell",
            lambda members, cell_queries: top_k_in_cell(
                members, cell_queries, tables, k
            ),
            f"query_id {query_id_type}, cell long, hits array<struct<loss: double, id: {self._id_type}>>",
        )
        if self._n_cells > _CELLS_PER_MERGE:
            cell_hits = _merge_top_k(cell_hits, k, f"cell div {_CELLS_PER_MERGE}")
        return _merge_top_k(cell_hits, k)

    def _visits(self, queries: DataFrame, target: ProbeTarget | None) -> DataFrame:
        """Route queries to cells, returning one row per query and ``cell`` with the bucket ``numbers`` to probe."""
        tables = self._tables
        first_probes = self._hashing.first_probes
        is_single_page = self._n_pages == 1
        max_listed = self._hashing.max_listed // min(self._n_pages, _MAX_SHARING_PAGES)
        # Repartition by a hash of the id. With the id itself, Spark would reuse the few partitions that it coalesces
        # the small upstream join into.
        lookups = repartition_groups_across_cores(
            queries, [xxhash64("query_id")], self._asked
        ).mapInArrow(
            lambda batches: tables.lookups(batches, first_probes, target),
            f"{queries.schema.toNullable().toDDL()}, page long, keys array<long>",
        )
        # Multiple pages can route to the same cell, so in that case join the query vectors only after merging routes.
        passthrough_schema = queries.select(
            queries.columns if is_single_page else ["query_id"]
        ).schema.toNullable()
        routes = self._meet(
            self._directory,
            lookups.select(*passthrough_schema.names, "page", "keys"),
            "page",
            lambda page, requests: route_lookups(
                page, requests.select([*passthrough_schema.names, "keys"]), max_listed
            ),
            f"{passthrough_schema.toDDL()}, cell long, numbers array<int>",
        )
        if is_single_page:
            return routes
        grouped = routes.repartition("query_id").groupBy("query_id", "cell")
        return grouped.agg(
            *aliased_exprs(numbers="flatten(collect_list(numbers))")
        ).join(queries, "query_id")

    def _meet(
        self,
        index_rows: DataFrame,
        queries: DataFrame,
        key_col: str,
        kernel: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup index rows and queries by ``key_col`` and apply ``kernel`` to each group.

        Keys with too many queries are salted, and their index rows are replicated for each salt value.
        """

        def apply_cogrouped(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
            return (
                left.groupBy(*keys)
                .cogroup(right.groupBy(*keys))
                .applyInArrow(kernel, schema)
            )

        if not self._takes_turns:
            return apply_cogrouped(index_rows, queries, key_col)
        queries = materialize(queries)
        salt_counts = queries.groupBy(key_col).agg(
            *aliased_exprs(turns=f"ceil(count(*) / {self._hashing.cell_visits})")
        )
        salt_counts = materialize(salt_counts.filter("turns > 1"))
        queries = balanced_join(
            queries, salt_counts, [key_col], "left", spread_by=["query_id"]
        )
        queries = derive(queries, turn="pmod(xxhash64(query_id), nvl(turns, 1))").drop(
            "turns"
        )
        replicas = derive(
            index_rows.join(salt_counts, key_col),
            turn="explode(sequence(1L, turns - 1))",
        ).drop("turns")
        return apply_cogrouped(index_rows, queries.filter("turn = 0"), key_col).union(
            apply_cogrouped(replicas, queries.filter("turn > 0"), key_col, "turn")
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(column(id_col), column(vector_col)).toDF("id", "vector")
    return vectors.filter(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
    )


def _drop_excess_duplicates(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep only the ``max_copies`` smallest ids of each vector, since larger ids lose every tie-break.

    Only vectors with more rows than that are shuffled.
    """
    hashed = derive(vectors, digest="xxhash64(vector)")
    if (
        hot_digests := hashed.groupBy("digest")
        .count()
        .filter(f"count > {max_copies}")
        .select("digest")
    ).isEmpty():
        return vectors
    candidates, unmatched = split_by_keys(hashed, "digest", materialize(hot_digests))
    ranked = derive(
        candidates.distinct(),
        copy="row_number() OVER (PARTITION BY vector ORDER BY id)",
    )
    return unmatched.select("id", "vector").union(
        materialize(ranked.filter(f"copy <= {max_copies}").select("id", "vector"))
    )


def _merge_top_k(partial_hits: DataFrame, k: int, *group_exprs: str) -> DataFrame:
    """Merge partial results into the top ``k`` distinct ``hits`` per query and any extra grouping expressions."""
    groups = partial_hits.groupBy("query_id", *map(expr, group_exprs))
    return groups.agg(
        *aliased_exprs(hits="sort_array(flatten(collect_list(hits)))")
    ).selectExpr(
        "query_id",
        f"slice(filter(hits, (hit, i) -> i = 0 OR hit != hits[i - 1]), 1, {k}) AS hits",
    )
