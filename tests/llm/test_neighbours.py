"""Tests for multiprobe LSH search against a brute-force reference."""

import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.plans import get_shuffle_columns
from tests.llm.samples import add_conflicting_columns
from tests.rows import create_df, collect_tuples
from trackframe.llm import queries
from trackframe.llm.neighbours import LshConfig, search

SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k with every 20th vector as a query. Also validate ranks, ordering and scores."""
    by_query, hits = defaultdict(list), []
    for query, *hit in results:
        by_query[query].append(hit)
    assert list(by_query) == list(range(0, len(vectors), 20))
    for query, ranked in by_query.items():
        ranks, ids, scores = zip(*ranked)
        exact_scores = (vectors * vectors[query]).sum(axis=1)
        exact_scores[query] = -np.inf
        assert ranks == tuple(range(1, k + 1)) and len(set(ids)) == k
        assert scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert ranked == sorted(ranked, key=lambda hit: (-hit[2], hit[1]))
        hits.extend(np.isin(np.argsort(-exact_scores, kind="stable")[:k], ids))
    return np.mean(hits)


def test_ignores_invalid_rows_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 0]),
        (5, [2, 1]),
        (4, [2, -1]),
        (4, [2, -1]),
        (3, [-1]),
        (2, [0, 3]),
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [math.inf, 0]),
        (11, []),
        (None, [9, 9]),
    ]
    vectors = add_conflicting_columns(create_df(spark, SCHEMA, rows))
    result = search(vectors, vectors.filter("vec_id = 1 OR vec_id > 5"), k=20)
    assert collect_tuples(result) == [
        (1, 1, 4, 2.0),
        (1, 2, 5, 2.0),
        (1, 3, 2, 0.0),
        (1, 4, 3, -1.0),
    ]


def test_recall_on_clusters_with_varying_norms_and_duplicate_vectors(spark, as_if_huge):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 24))[rng.integers(30, size=4000)] + 0.4 * rng.normal(
        size=(4000, 24)
    )
    vectors *= rng.lognormal(0, 0.4, size=(4000, 1))
    vectors[::3] = vectors[0] * 3
    vectors[1::9] = vectors[1] + 1e-3 * rng.normal(size=vectors[1::9].shape)
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert (
        recall(
            collect_tuples(search(df, df.filter("vec_id % 20 = 0"), k=10)), vectors, 10
        )
        >= 0.95
    )


def test_falls_back_to_exact_search_when_probes_are_exhausted(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 48))
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result = search(
        df, df.filter("vec_id % 20 = 0"), k=5, hashing=LshConfig(max_probes=1)
    )
    assert recall(collect_tuples(result), vectors, 5) == 1


def test_both_passes_share_one_index_shuffle_and_each_query_returns_k_rows(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 16))
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result = search(
        df, df.filter("vec_id % 20 = 0"), k=10, hashing=LshConfig(recall=0.01)
    )
    assert len(result.collect()) == 100 * 10
    assert sum("bucket" in columns for columns in get_shuffle_columns(result)) == 1


@pytest.mark.parametrize(
    "layout", [{"cell_values": 4000}, {"cell_values": 12_000, "cell_visits": 30}]
)
def test_partitioned_search_matches_single_cell_search(spark, as_if_huge, layout):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(20, 16))[rng.integers(20, size=3000)] + 0.3 * rng.normal(
        size=(3000, 16)
    )
    vectors[::3] = vectors[0] + 1e-4 * rng.normal(size=(1000, 16))
    df = create_df(spark, SCHEMA, 2 * list(enumerate(vectors.tolist())))
    single_cell, partitioned = (
        search(df, df.filter("vec_id % 20 = 0"), 10, hashing=LshConfig(**options))
        for options in ({}, layout)
    )
    assert (
        collect_tuples(partitioned) == (expected := collect_tuples(single_cell))
        and recall(expected, vectors, 10) >= 0.95
    )


def test_scans_entire_cell_when_probes_exceed_max_listed(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 48))
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    result = search(
        df, df.filter("vec_id % 20 = 0"), k=5, hashing=LshConfig(max_listed=8)
    )
    assert recall(collect_tuples(result), vectors, 5) == 1


def test_empty_input_returns_no_rows(spark):
    empty_df = create_df(spark, SCHEMA, [])
    single_row_df = create_df(spark, SCHEMA, [(1, [0, 1])])
    assert (
        search(empty_df, single_row_df, k=3).collect()
        == search(single_row_df, empty_df, k=3).collect()
        == []
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_meets_recall_target(spark, data_dir, scale):
    table = pq.read_table(data_dir / scale / "embeddings.parquet").sort_by("vec_id")
    result = collect_tuples(queries.nearest_embeddings(spark, str(data_dir / scale)))
    assert recall(result, np.array(table["embedding"].to_pylist()), 20) >= 0.95
