"""Tests that sequence packing matches a best-fit decreasing reference and preserves every token."""

import struct
from collections import Counter, defaultdict
from unittest import mock
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.plans import get_shuffle_columns
from tests.llm.samples import (
    add_conflicting_columns,
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
    generate_words,
)
from tests.rows import create_df, collect_dicts, session_settings, collect_tuples
from trackframe.llm import packing, queries
from trackframe.llm.best_fit import plan_best_fit
from trackframe.llm.frames import id_array, packed_ids
from trackframe.llm.packing import assemble_sequences, chunk_documents, pack_pieces


def best_fit_decreasing(lengths, capacity) -> list[int]:
    """Return sorted token counts per window, checking every window for each piece's best fit."""
    token_counts = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            count for count in token_counts if count + length <= capacity
        ]:
            token_counts[token_counts.index(max(candidates))] += length
        else:
            token_counts.append(length)
    return sorted(token_counts)


def check_window_fills(pieces: list[dict]) -> list[int]:
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == token_counts[piece["sequence_id"]]
        token_counts[piece["sequence_id"]] += piece["length"]
    assert sorted(token_counts) == list(range(len(token_counts)))
    return sorted(token_counts.values())


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 20)))
def test_plan_matches_best_fit_decreasing_reference(counts):
    pieces = [
        {
            "length": run.length,
            "sequence_id": run.first_window + i // run.per_window,
            "offset": run.used + i % run.per_window * run.length,
        }
        for run in plan_best_fit(counts, 32)
        for i in range(run.n_pieces)
    ]
    assert Counter(piece["length"] for piece in pieces) == counts
    assert check_window_fills(pieces) == best_fit_decreasing(
        Counter(counts).elements(), 32
    )


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            list(
                plan_best_fit(
                    {length: 10**12 // length for length in range(1, 2049)}, 2048
                )
            )
        )
        < 20_000
    )


def test_documents_can_be_reconstructed_from_sequences(
    spark, tokenizer_path, library_ids
):
    texts = [
        *generate_edge_case_texts(1500),
        " ".join(generate_words(30_000, seed=1)),
        "x" + " x" * 62,
    ]
    pieces = chunk_documents(
        documents(spark, enumerate(texts)), tokenizer_path, capacity=64, end_id=1
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64), 64, pad_id=0).withColumn(
        "token_ids", id_array("token_ids")
    )
    pieces_by_doc = defaultdict(list)
    for sequence in collect_dicts(sequences):
        ids, n_tokens = sequence["token_ids"], sequence["n_tokens"]
        assert ids[n_tokens:] == [0] * (
            0 if n_tokens.bit_count() == 1 else 64 - n_tokens
        )
        for piece in sequence["pieces"]:
            pieces_by_doc[piece["doc_id"]].append(
                (piece["start"], ids[piece["offset"] :][: piece["length"]])
            )
    for doc_id, text in enumerate(texts):
        ids = [*library_ids(text), 1]
        assert sorted(pieces_by_doc[doc_id]) == [
            (start, ids[start : start + 64]) for start in range(0, len(ids), 64)
        ]


def test_packs_duplicate_pieces_and_null_ids_regardless_of_partitioning(spark):
    rows = [
        (None, 0, 3),
        (1, 0, 6),
        (1, 0, 6),
        *((doc_id, 0, 4) for doc_id in range(2, 300)),
    ]
    pieces = add_conflicting_columns(
        create_df(spark, "doc_id long, start long, length long", rows)
    ).selectExpr("*", "'old' AS offset")
    result = pack_pieces(pieces, 10)
    assert check_window_fills(collect_dicts(result)) == best_fit_decreasing(
        [row[2] for row in rows], 10
    )
    assert conflicting_columns_unchanged(result)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert collect_tuples(pack_pieces(pieces, 10)) == collect_tuples(result)


def test_token_ids_are_shuffled_once_and_only_for_short_pieces(
    spark, tokenizer_path, as_if_huge
):
    docs = documents(
        spark, ((i, " ".join(generate_words(i % 40, i))) for i in range(3000))
    )
    packed = pack_pieces(chunk_documents(docs, tokenizer_path, capacity=8, end_id=1), 8)
    assert check_window_fills([row.asDict() for row in packed.collect()])[-1] == 8
    assert get_shuffle_columns(packed) and not get_shuffle_columns(
        packed, holding="binary"
    )
    sequences = assemble_sequences(packed, 8, pad_id=0)
    assert len(sequences.collect()) > 3 * 4096
    assert len(get_shuffle_columns(sequences, holding="binary")) == 1


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_pieces(
            create_df(spark, "doc_id long, start long, length long", [(1, 0, 11)]), 10
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.compute_piece_placements(documents(spark, [])).collect() == []


def test_job_computes_checksums_from_assembled_sequences(spark):
    # Set each token ID to its position in the sequence, so a checksum identifies the slice it was computed from.
    def assemble_with_position_ids(*args, **kwargs):
        return assemble_sequences(*args, **kwargs).withColumn(
            "token_ids", packed_ids(*range(2048))
        )

    with mock.patch.object(packing, "assemble_sequences", assemble_with_position_ids):
        result = queries.compute_piece_placements(
            documents(spark, [(1, "the roost at dusk"), (2, "a kite"), (None, None)])
        )
    placements = collect_tuples(result, "offset", "length", "ids_crc32")
    assert len(placements) == 3
    for offset, length, checksum in placements:
        assert checksum == crc32(
            struct.pack(f"<{length}I", *range(offset, offset + length))
        )


def test_job_packs_every_token(spark, corpus_dir, corpus_texts, library_ids):
    result = collect_dicts(queries.packed_pieces(spark, corpus_dir))
    expected = [
        (
            doc_id,
            start,
            len(window),
            crc32(struct.pack(f"<{len(window)}I", *window)),
            len(ids),
        )
        for doc_id, text in corpus_texts.items()
        for ids in [[*library_ids(text), 1]]
        for start in range(0, len(ids), 2048)
        for window in [ids[start : start + 2048]]
    ]
    assert sorted(tuple(piece.values())[:5] for piece in result) == expected
    assert check_window_fills(result) == best_fit_decreasing(
        [piece[2] for piece in expected], 2048
    )
