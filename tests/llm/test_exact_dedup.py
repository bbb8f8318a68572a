"""Test exact deduplication and the Bloom filters that let most rows skip its shuffle."""

import random
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.samples import (
    documents,
    conflicting_columns_unchanged,
    get_executed_plan,
)
from tests.rows import collect_tuples
from trackframe.llm import queries
from trackframe.llm.bloom import MAX_BLOCKS, BloomFilter, split_by_keys
from trackframe.llm.exact_dedup import drop_duplicate_texts, find_duplicates

LONG_TEXT = "word " * 400_000

ROWS = [
    (1, "a b"),
    (2, "a\t\n\x0b\x0c\rb"),
    (3, "ab     "),
    (4, "A b"),
    (5, "a\xa0b"),
    (6, None),
    (7, ""),
    (8, " "),
    (9, "twice"),
    (9, "twice"),
    (10, LONG_TEXT),
    (11, LONG_TEXT + "!"),
    (12, LONG_TEXT + " "),
    (None, "nameless"),
]


@pytest.mark.parametrize("max_blocks", [MAX_BLOCKS, 1])
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, max_blocks):
    actual = collect_tuples(
        find_duplicates(documents(spark, ROWS), max_filter_blocks=max_blocks)
    )
    assert [row[:4] for row in actual] == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 8, 3, False),
        (7, 8, 3, False),
        (8, 8, 3, True),
        (9, 9, 2, True),
        (9, 9, 2, True),
        (10, 12, 2, False),
        (11, 11, 1, True),
        (12, 12, 2, True),
        (None, None, 1, True),
    ]
    assert (actual[0][4], actual[5][4]) == (
        sha256(b"ab").hexdigest(),
        sha256(b"").hexdigest(),
    )


def test_dedup_keeps_one_full_row_per_text_without_python_udfs(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_duplicate_texts(docs)
    assert collect_tuples(deduped_df, "doc_id", "text") == [
        (doc_id, dict(ROWS)[doc_id]) for doc_id in (2, 4, 5, 8, 9, 11, 12, None)
    ]
    assert deduped_df.columns == docs.columns and conflicting_columns_unchanged(
        deduped_df
    )
    assert "Python" not in get_executed_plan(deduped_df)


def test_handles_skewed_text_distribution(spark, as_if_huge):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert collect_tuples(
        find_duplicates(docs).groupBy("group_size", "kept").count()
    ) == [(1, True, 2000), (1000, False, 999), (1000, True, 1)]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_duplicates(documents(spark, [])).collect()
        == drop_duplicate_texts(documents(spark, [])).collect()
        == []
    )


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    df = spark.range(60_000).selectExpr("if(id < 3000, id div 3, id) AS value")
    candidates_df, unique_df = BloomFilter.of_repeats(df, xxhash64("value")).split(
        df, xxhash64("value")
    )
    assert candidates_df.filter("value < 3000").count() == 3000
    assert 56_000 < unique_df.count() == 60_000 - candidates_df.count()
    assert "hashpartitioning" not in get_executed_plan(unique_df)


def test_split_by_keys_has_no_false_negatives(spark):
    candidates_df, _ = split_by_keys(
        spark.range(50_000), "id", spark.range(0, 50_000, 100)
    )
    assert (
        500
        == candidates_df.filter("id % 100 = 0").count()
        <= candidates_df.count()
        < 700
    )


def reference_exact_duplicates(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(texts.items(), key=lambda row: (-len(row[1]), row[0])):
        groups[b"".join(text.encode().split())].append(doc_id)
    return sorted(
        (doc_id, ids[0], len(ids), doc_id == ids[0], sha256(content).hexdigest())
        for content, ids in groups.items()
        for doc_id in ids
    )


def test_duplicate_groups_match_python_reference(spark, corpus_dir, corpus_texts):
    rng = random.Random(1)
    random_texts = {
        doc_id: "".join(rng.choices("aé😀 \t\x0b\x1c\xa0", k=rng.randint(0, 7)))
        for doc_id in range(4000)
    }
    assert collect_tuples(
        find_duplicates(documents(spark, random_texts.items()))
    ) == reference_exact_duplicates(random_texts)
    assert collect_tuples(
        queries.exact_copies(spark, corpus_dir)
    ) == reference_exact_duplicates(corpus_texts)


def test_job_matches_reference_sql(spark, corpus_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'")
    assert collect_tuples(queries.exact_copies(spark, corpus_dir)) == sorted(
        conn.sql(queries.EXACT_COPIES_SQL).fetchall()
    )
