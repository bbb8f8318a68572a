"""Tests that tiled, bit-packed hard negative mining matches a brute-force Python reference."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkContext

from tests.llm.plans import get_shuffle_columns
from tests.llm.samples import add_conflicting_columns
from tests.rows import create_df, collect_tuples
from trackframe.llm.hard_negatives import MiningConfig, mine_hard_negatives
from trackframe.llm.kernels.kronecker import PackedVectors, first_negatives, in_tiles

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_hard_negatives(
    rows: list[tuple], stride: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(config.scale * x) for x in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % stride == 0):
        scores = {
            other: math.sumprod(vectors[anchor], vectors[other])
            for other in vectors
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            : config.n_positives
        ]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                other
                for other in ranked
                if labels[other] != labels[anchor]
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[: config.n_negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@given(
    st.integers(0, 29),
    st.integers(0, 29),
    st.integers(0, 20),
    st.integers(0, 20),
    st.integers(0, 2**32),
)
def test_packed_dot_products_are_exact_for_all_bit_widths(
    anchor_bits, candidate_bits, start, size, seed
):
    rng = np.random.default_rng(seed)
    anchors = rng.integers(-(2**anchor_bits), 2**anchor_bits, (4, 6))
    candidates = rng.integers(-(2**candidate_bits), 2**candidate_bits, (41, 6))
    expected = anchors @ candidates.T
    packed = PackedVectors(candidates, int(np.abs(expected).max()))
    assert (packed.scores(anchors) == expected).all()
    assert (
        packed.scores(anchors, start, start + size).tolist()
        == expected[:, start : start + size].tolist()
    )


def test_packs_three_unit_vectors_per_word():
    assert PackedVectors(np.full((9, 64), -33), 64 * 33**2).n_fields == 3


SCORES = st.integers(-6, 6)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(SCORES, SCORES), max_size=4), max_size=3),
    st.lists(st.tuples(SCORES, st.integers(0, 2)), min_size=1, max_size=40),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_task_returns_top_k_per_band_for_any_tile_size(bands, candidates, k, side_rows):
    band_type = pa.list_(pa.struct({"low": pa.int64(), "high": pa.int64()}))
    schema = pa.schema(
        {
            "id": pa.int64(),
            "label": pa.int64(),
            "vector": pa.list_(pa.int64()),
            "is_anchor": pa.bool_(),
        }
    )
    anchor_rows = [
        dict(id=-1 - i, label=i, vector=[1], is_anchor=True, bands=anchor_bands)
        for i, anchor_bands in enumerate(bands)
    ]
    candidate_rows = [
        dict(id=i, label=label, vector=[x], is_anchor=False)
        for i, (x, label) in enumerate(candidates)
    ]
    anchors = SimpleNamespace(
        value=pa.Table.from_pylist(
            anchor_rows, schema.append(pa.field("bands", band_type))
        )
    )
    batches = pa.Table.from_pylist(candidate_rows[::-1], schema).to_batches(1)
    result = in_tiles(batches, anchors, first_negatives, k, side_rows)
    ranked = sorted(enumerate(candidates), key=lambda entry: -entry[1][0])
    expected = [
        (-1 - anchor, band, *hit)
        for anchor, anchor_bands in enumerate(bands)
        for band, (low, high) in enumerate(anchor_bands)
        for hit in [
            (i, x) for i, (x, label) in ranked if label != anchor and low <= x <= high
        ][:k]
    ]
    assert sorted(
        tuple(hit.values()) for batch in result for hit in batch.to_pylist()
    ) == sorted(expected)


def test_band_bounds_are_inclusive_and_invalid_rows_are_ignored(spark):
    rows = [
        (0, [1, 0], 1),
        (1, [100.9, 7], 1),
        (1, [100.9, 7], 1),
        (2, [52], 1),
        (3, [], 1),
        (4, [-0.1, 0], 1),
        (10, [96], 2),
        (12, [95], 2),
        (11, [95, 1], 3),
        (13, [50], 2),
        (13, [94], 3),
        (14, [26], 2),
        (15, [25], 2),
        (16, [0, 0], 2),
        (17, [-1], 2),
        (20, [90], None),
        (21, None, 2),
        (22, [90, None], 2),
        (23, [90, math.nan], 2),
        (24, [90, math.inf], 2),
        (None, [90], 2),
    ]
    df = add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>, kind int", rows)
    )
    result = mine_hard_negatives(
        df,
        df.filter("vec_id = 0 OR vec_id >= 20"),
        MiningConfig(scale=1),
        label_col="kind",
    )
    assert collect_tuples(result) == [
        (0, 1, 1, 11, 100, 95),
        (0, 1, 2, 12, 100, 95),
        (0, 1, 3, 13, 100, 50),
        (0, 2, 1, 14, 52, 26),
        (0, 3, 1, 16, 0, 0),
    ]
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(tile_values=200),
        MiningConfig(2, 7, 80, 100, scale=2**26, tile_values=2000),
    ],
)
def test_multiple_tiles_with_skewed_labels_and_duplicate_vectors(
    spark, as_if_huge, mining
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(700, 8)).round(1)
    labels = rng.integers(60, size=700).clip(0, 30)
    vectors[::3] = vectors[0]
    rows = list(zip(range(700), vectors.tolist(), labels.tolist()))
    df = create_df(spark, SCHEMA, rows)
    assert collect_tuples(
        mine_hard_negatives(df, df.filter("vec_id % 10 = 0"), mining)
    ) == brute_force_hard_negatives(rows, 10, mining)


def test_anchors_are_broadcast_in_blocks_of_bounded_size(spark, monkeypatch):
    def broadcast_spy(context, anchors):
        sizes.append(len(anchors))
        return broadcast(context, anchors)

    sizes, broadcast = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", broadcast_spy)
    rows = [
        (i, vector, i % 3)
        for i, vector in enumerate(
            np.random.default_rng(3).normal(size=(300, 4)).tolist()
        )
    ]
    df = create_df(spark, SCHEMA, rows)
    assert collect_tuples(
        mine_hard_negatives(df, df, MiningConfig(tile_values=500))
    ) == brute_force_hard_negatives(rows, 1)
    assert sum(sizes) == 2 * len(rows) and max(sizes) < 130


def test_string_labels_and_tiles_with_an_empty_side(spark):
    rows = [
        (0, [1.0, 0.5], "crow"),
        (1, [1.0, 0.25], "crow"),
        (2, [0.75, 0.0], "rook"),
        (4, [0.5, 0.5], "jay"),
    ]
    df = create_df(spark, SCHEMA.replace("int", "string"), rows)
    config = MiningConfig(tile_values=1)
    assert (
        collect_tuples(mine_hard_negatives(df, df, config))
        == brute_force_hard_negatives(rows, 1)
        != []
    )


def test_scores_are_exact_when_anchor_squared_norm_overflows(spark):
    vectors = np.random.default_rng(2).normal(size=(120, 8))
    vectors[60] *= 1e11
    rows = [(i, vector, i % 7) for i, vector in enumerate(vectors.tolist())]
    df = create_df(spark, SCHEMA, rows)
    assert collect_tuples(
        mine_hard_negatives(df, df.filter("vec_id % 30 = 0"))
    ) == brute_force_hard_negatives(rows, 30)


def test_empty_input_returns_no_rows_and_score_overflow_raises(spark):
    empty_df = create_df(spark, SCHEMA, [])
    single_row_df = create_df(spark, SCHEMA, [(1, [1e9, 1], 1)])
    assert (
        mine_hard_negatives(empty_df, single_row_df).collect()
        == mine_hard_negatives(single_row_df, empty_df).collect()
        == []
    )
    for overflow_row in ((1, [1e30], 1), (2, [1e9], 1)):
        with pytest.raises(ValueError, match="64 bits"):
            mine_hard_negatives(create_df(spark, SCHEMA, [overflow_row]), single_row_df)


def test_sample_embeddings_are_scored_without_shuffling_vectors(spark, corpus_dir):
    path = f"{corpus_dir}/embeddings.parquet"
    df = spark.read.parquet(path)
    rows = [tuple(row.values()) for row in pq.read_table(path).to_pylist()]
    result = mine_hard_negatives(df, df.filter("vec_id % 10 = 0"))
    assert sorted(map(tuple, result.collect())) == brute_force_hard_negatives(rows, 10)
    assert get_shuffle_columns(result) and not get_shuffle_columns(
        result, holding="vector"
    )
