"""Histogram sort produces sorted, contiguous, size-balanced shards."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from unittest import mock
from zlib import crc32

import pytest
from pyspark.sql.functions import col, count_distinct, lit

from tests.llm.samples import (
    add_conflicting_columns,
    conflicting_columns_unchanged,
    get_executed_plan,
)
from tests.rows import create_df, collect_dicts, session_settings, collect_tuples
from trackframe.llm import queries, sharding
from trackframe.llm.sharding import (
    MEMBER_BITS,
    assign_shards,
    grouped_key,
    write_shards,
)


def run_assign_shards(spark, rows, n_shards):
    df = add_conflicting_columns(
        create_df(spark, "k long, bytes long", rows)
    ).selectExpr("*", "'old' AS shard")
    return assign_shards(df, col("k"), col("bytes"), n_shards)


def test_shard_boundaries_use_nearest_key(spark):
    rows = [(None, 10), (-5, 25), (0, None), (7, 10), (7, 10), (8, 10), (2**63 - 1, 25)]
    result_df = run_assign_shards(spark, rows, 3)
    assert collect_tuples(result_df, "shard", "slot", "k") == [
        (0, 0, None),
        (0, 1, -5),
        (1, 0, 0),
        (1, 1, 7),
        (1, 2, 7),
        (2, 0, 8),
        (2, 1, 2**63 - 1),
    ]
    assert conflicting_columns_unchanged(result_df)


def test_oversized_row_leaves_empty_shards(spark):
    assert collect_tuples(
        run_assign_shards(spark, [(1, 1), (2, 10**12), (3, 1)], 5), "k", "shard"
    ) == [(1, 0), (2, 2), (3, 4)]


def test_empty_input_returns_no_rows(spark):
    assert run_assign_shards(spark, [], 4).collect() == []


@pytest.mark.parametrize("partitions", [2, 20])
def test_skewed_keys_are_balanced_within_tolerance_in_one_shuffle(spark, partitions):
    df = spark.range(20_000).selectExpr(
        "if(id % 3 = 0, id, id * id * id) AS k", "1 + id % 7 AS bytes"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        result_df = assign_shards(df, col("k"), col("bytes"), 6)
        assert get_executed_plan(result_df).count("Exchange") == 1
        actual = collect_tuples(result_df, "shard", "slot", "k", "bytes")
    assert [row[2] for row in actual] == sorted(row[2] for row in actual)
    sizes, counts = Counter(), Counter()
    for shard, slot, _, size in actual:
        assert slot == counts[shard]
        sizes[shard], counts[shard] = sizes[shard] + size, slot + 1
    assert list(sizes.values()) == pytest.approx([sizes.total() / 6] * 6, rel=2e-3)


def test_only_oversized_groups_are_split(spark, tmp_path):
    df = spark.range(30_000).selectExpr("id", "if(id < 10000, -1, id div 4) AS text")
    write_shards(
        assign_shards(df, grouped_key(col("text"), col("id")), lit(1), 8),
        f"{tmp_path}/shards",
    )
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_tuples(
        shards_df.groupBy("text")
        .agg(count_distinct("shard").alias("n"))
        .where("n > 1"),
        "text",
    ) == [(-1,)]
    assert [
        count for _, count in collect_tuples(shards_df.groupBy("shard").count())
    ] == pytest.approx([3750] * 8, abs=8)


def reference_assign_shards(rows: list[tuple[int, int]], n_shards: int) -> list[tuple]:
    """Sort rows and split at the group boundary nearest each target offset, or the nearest row boundary if too far."""
    keys, sizes = zip(*sorted(rows))
    row_offsets = list(accumulate(sizes, initial=0))
    groups = [None, *(key >> MEMBER_BITS for key in keys), None]
    group_offsets = [
        offset
        for offset, left, right in zip(row_offsets, groups, groups[1:])
        if left != right
    ]
    splits = []
    for target in (row_offsets[-1] * shard // n_shards for shard in range(1, n_shards)):
        (error, group_split), (_, row_split) = (
            min((abs(offset - target), offset) for offset in offsets)
            for offsets in (group_offsets, row_offsets)
        )
        splits.append(
            group_split
            if error <= max(max(sizes) / 2, row_offsets[-1] / n_shards / 100)
            else row_split
        )
    shards = [sum(split <= start for split in splits) for start in row_offsets[:-1]]
    return [
        (key, shard, i - shards.index(shard))
        for i, (key, shard) in enumerate(zip(keys, shards))
    ]


@pytest.mark.parametrize("partitions", [1, 40])
def test_shards_match_reference_implementation(spark, partitions):
    # Use closely spaced group keys to mimic the key density of billions of rows.
    rng = random.Random(2)
    groups = [
        rng.sample(range(2**MEMBER_BITS), 900 if i == 77 else rng.randint(1, 9))
        for i in range(400)
    ]
    rows = [
        (group_id << MEMBER_BITS | member, rng.randint(1, 99))
        for group_id, members in enumerate(groups, -200)
        for member in members
    ]
    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        df = create_df(spark, "k long, bytes long", rows)
        result_df = assign_shards(
            df, col("k"), col("bytes"), 12, tolerance=0, member_bits=MEMBER_BITS
        )
        assert collect_tuples(
            result_df, "k", "shard", "slot"
        ) == reference_assign_shards(rows, 12)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_job_balances_shards_without_splitting_small_groups(spark, data_dir, scale):
    result_pdf = queries.document_shards(spark, str(data_dir / scale)).toPandas()
    groups = result_pdf.groupby(["text_crc32", "size"]).agg(
        shards=("shard", "nunique"), total=("size", "sum")
    )
    max_doc_size = result_pdf["size"].max()
    shard_sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        len(groups) < len(result_pdf)
        and (groups[groups.total <= max_doc_size].shards == 1).all()
    )
    assert (shard_sizes - shard_sizes.sum() / 24).abs().max() <= max_doc_size


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, "the roost"), (2, None), (3, ""), (4, "été"), (4, "été")],
        [(1, "a"), (2, "été " * 900_000)],
    ],
)
def test_job_writes_documents_to_reported_shards(spark, tmp_path, rows):
    create_df(spark, "doc_id long, text string", rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with mock.patch.object(sharding, "write_shards", wraps=write_shards) as write_spy:
        result_df = queries.document_shards(spark, str(tmp_path))
    write_spy.assert_called_once()
    shards_df = spark.read.schema(
        "doc_id long, text string, slot long, shard int"
    ).parquet(write_spy.call_args.args[1])
    assert collect_tuples(shards_df, "doc_id", "text") == rows
    assert collect_tuples(
        result_df, "shard", "slot", "doc_id", "size", "text_crc32"
    ) == [
        (*assignment, len(content) + 8, crc32(content))
        for *assignment, text in collect_tuples(
            shards_df, "shard", "slot", "doc_id", "text"
        )
        for content in [(text or "").encode()]
    ]


def test_job_assigns_every_document_to_a_shard(spark, corpus_dir, corpus_texts):
    actual = collect_dicts(queries.document_shards(spark, corpus_dir))
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in actual
    ) == [
        (doc_id, len(text.encode()) + 8, crc32(text.encode()))
        for doc_id, text in corpus_texts.items()
    ]
    rows_by_shard = defaultdict(list)
    for row in actual:
        rows_by_shard[row["shard"]].append(row)
    mean_shard_size = sum(row["size"] for row in actual) / 24
    max_doc_size = max(row["size"] for row in actual)
    assert sorted(rows_by_shard) == list(range(24))
    for rows in rows_by_shard.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
        assert abs(sum(row["size"] for row in rows) - mean_shard_size) <= max_doc_size
