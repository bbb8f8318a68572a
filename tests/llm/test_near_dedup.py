"""Tests that the LSH forest finds the same connected components as an all-pairs comparison."""

import random
from itertools import batched, pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, conflicting_columns_unchanged, generate_words
from tests.rows import collect_tuples
from trackframe.llm import near_dedup, queries
from trackframe.llm.kernels.forest import NeighbourFinder
from trackframe.llm.near_dedup import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_copies,
)


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    edited = words[: len(words) - rng.choice([0, 0, 5, 20])]
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
    return " ".join(edited)


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_words(104, seed=1)
    long_doc_words = generate_words(150_000, seed=2)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:89])),
        (3, " ".join(words[16:])),
        (4, "Two\tWORDS\n"),
        (5, "two words"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
        (9, None),
        (10, ""),
        (11, " \n"),
        (12, "la " * 50),
        (12, "la " * 50),
        (13, "la " * 5),
        (None, "two words"),
        (14, " ".join(long_doc_words)),
        (15, " ".join(long_doc_words[:-3000])),
    ]
    assert collect_tuples(find_near_copies(documents(spark, rows), 0.85)) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 84, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 1, 7, True),
        (8, 1, 8, True),
        (9, 0, 9, True),
        (10, 0, 10, True),
        (11, 0, 11, True),
        (12, 1, 12, True),
        (12, 1, 12, True),
        (13, 1, 12, False),
        (14, 149_996, 14, True),
        (15, 146_996, 14, False),
        (None, 1, None, True),
    ]


def test_clusters_spanning_multiple_blocks_match_brute_force(spark, as_if_huge):
    rng = random.Random(3)
    originals = [generate_words(120, seed) for seed in range(2)]
    passage = generate_words(60, seed=9)
    texts = [
        apply_random_edits(words, rng.randint(1, 4), rng)
        for words in originals
        for _ in range(130)
    ]
    texts += [texts[0]] * 150 + [
        " ".join(passage + generate_words(rng.randint(2, 40), seed))
        for seed in range(10, 90)
    ]
    rng.shuffle(texts)
    result = find_near_copies(
        documents(spark, enumerate(texts)), 0.85, forest=LshForestConfig(block_rows=12)
    )
    assert collect_tuples(result) == brute_force.find_near_duplicates(
        dict(enumerate(texts)), "0.85"
    )


def test_hot_bucket_with_duplicate_rows_materializes_texts_once(spark):
    rng = random.Random(5)
    words = generate_words(120, seed=6)
    texts = {
        doc_id: apply_random_edits(words, rng.randint(1, 3), rng)
        for doc_id in range(90)
    }
    docs = documents(spark, [*texts.items(), *texts.items()])
    with mock.patch.object(
        near_dedup, "materialize", wraps=near_dedup.materialize
    ) as materialize_spy:
        result = collect_tuples(
            find_near_copies(docs, 0.85, forest=LshForestConfig(block_rows=12))
        )
    assert result == sorted(2 * brute_force.find_near_duplicates(texts, "0.85"))
    materialized_columns = [
        call.args[0].columns for call in materialize_spy.call_args_list
    ]
    assert any("block" in columns for columns in materialized_columns)
    assert sum("text" in columns for columns in materialized_columns) == 1


def test_dense_regions_use_longer_prefixes_and_span_partitions():
    labels = [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 1),
        (2, 1, 1),
        (2, 2, 1),
        (2, 2, 2),
        (2, 2, 3),
        (2, 3, 1),
    ]
    leaves = [
        {
            "tree": 0,
            "label": np.array(label, np.uint16).tobytes(),
            "id": i,
            "bits": b"\0",
        }
        for i, label in enumerate(labels)
    ]
    finder = NeighbourFinder(min_depth=1, region_size=3, max_differing_bits=0)

    def scan_partition(partition_id: int, *batches: list[dict]) -> list[dict]:
        record_batches = (
            pa.record_batch({"leaf": batch, "part": [partition_id] * len(batch)})
            for batch in batches
        )
        return pa.Table.from_batches(finder.scan(record_batches)).to_pylist()

    def get_pairs(rows: list[dict]) -> set[tuple]:
        return {(row["src"], row["dst"]) for row in rows if row["src"] is not None}

    expected = {(0, 1), (0, 2), (1, 2), (3, 4), (4, 5), (4, 6), (5, 6), (6, 7)}
    assert get_pairs(scan_partition(0, leaves)) == expected
    partitioned_rows = scan_partition(0, leaves[:1], leaves[1:5]) + scan_partition(
        1, leaves[5:]
    )
    boundary_pairs = finder.close_seam(
        pa.Table.from_pylist([row for row in partitioned_rows if row["seam"] == 1])
    )
    assert get_pairs(partitioned_rows + boundary_pairs.to_pylist()) >= expected


@pytest.mark.parametrize(
    ("part_rows", "batch_rows"), [(40, 40), (40, 3), (13, 2), (3, 3), (1, 1)]
)
def test_hot_bucket_pairs_adjacent_leaves_regardless_of_bits_and_partitioning(
    part_rows, batch_rows
):
    leaves = [
        {
            "tree": 0,
            "label": np.array((1, i), np.uint16).tobytes(),
            "id": i,
            "bits": bytes([i]),
        }
        for i in range(30)
    ]
    finder, rows = NeighbourFinder(min_depth=1, region_size=8, max_differing_bits=0), []
    for partition_id, partition in enumerate(batched(leaves, part_rows)):
        batches = (
            pa.record_batch({"leaf": batch, "part": [partition_id] * len(batch)})
            for batch in batched(partition, batch_rows)
        )
        rows += pa.Table.from_batches(finder.scan(batches)).to_pylist()
    pairs = [row for row in rows if row["seam"] is None]
    for boundary in {row["seam"] for row in rows} - {None}:
        pairs += finder.close_seam(
            pa.Table.from_pylist([row for row in rows if row["seam"] == boundary])
        ).to_pylist()
    assert {(pair["src"], pair["dst"]) for pair in pairs} == set(pairwise(range(30)))


def test_finds_near_duplicate_pair_among_dissimilar_texts_with_shared_prefix(spark):
    # Synthetic texts. The pair has a similarity of 0.862, and distractors separate the two in every bucket they share.
    prefix = generate_words(104, seed=7)
    distractors = [
        generate_words(70 + seed % 81, seed) for seed in range(10_000, 11_500)
    ]
    texts = [
        " ".join(prefix + suffix)
        for suffix in (
            generate_words(8, seed=1094),
            *distractors,
            generate_words(8, seed=234),
        )
    ]
    result = find_near_copies(documents(spark, enumerate(texts)), 0.85)
    assert collect_tuples(result.filter("NOT kept"), "doc_id", "component_id") == [
        (len(texts) - 1, 0)
    ]


def boilerplate_pairs(n_texts: int) -> tuple[list[str], list[int]]:
    """Generate near-duplicate pairs that all share a prefix, along with each text's expected component ID."""
    prefix = generate_words(110, seed=8)
    suffixes = [generate_words(70, 100 + i // 2) for i in range(n_texts)]
    texts = [
        " ".join(prefix + suffix[: 70 - i % 2]) for i, suffix in enumerate(suffixes)
    ]
    return texts, [i - i % 2 for i in range(n_texts)]


def filled_in_forms(n_texts: int) -> tuple[list[str], list[int]]:
    """Generate a blank form and filled-in copies that are near-duplicates of it but not of each other."""
    form = generate_words(104, seed=9)
    return [
        " ".join(form + generate_words(12 * bool(i), 100 + i)) for i in range(n_texts)
    ], [0] * n_texts


def revisions(n_texts: int) -> tuple[list[str], list[int]]:
    """Generate successive page revisions, each dropping the first five words and appending five new ones."""
    words = generate_words(100 + 5 * n_texts, seed=10)
    return [" ".join(words[5 * i :][:100]) for i in range(n_texts)], [0] * n_texts


@pytest.mark.parametrize("crowd", [boilerplate_pairs, filled_in_forms, revisions])
def test_tile_input_scales_linearly_with_hot_bucket_size(spark, crowd):
    tile_row_counts = []
    for texts, components in (crowd(600), crowd(1200)):
        with mock.patch.object(
            near_dedup, "_link_tiles", wraps=near_dedup._link_tiles
        ) as link_tiles_spy:
            result = find_near_copies(
                documents(spark, enumerate(texts)),
                0.85,
                forest=LshForestConfig(block_rows=48),
            )
        assert collect_tuples(result, "doc_id", "component_id") == list(
            enumerate(components)
        )
        tile_row_counts.append(
            sum(call.args[0].count() for call in link_tiles_spy.call_args_list)
        )
    assert tile_row_counts[1] <= 2.3 * tile_row_counts[0]


def test_deduplication_is_transitive_and_preserves_columns(spark):
    words = generate_words(140, seed=4)
    rows = [
        (3, " ".join(words[:104])),
        (1, " ".join(words[20:124])),
        (2, " ".join(words[10:114])),
        (4, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert collect_tuples(deduplicated, "doc_id", "text") == [rows[1], rows[3]]
    assert deduplicated.columns == docs.columns and conflicting_columns_unchanged(
        deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert collect_tuples(
        queries.near_copies(spark, corpus_dir)
    ) == brute_force.find_near_duplicates(corpus_texts, "0.85")
