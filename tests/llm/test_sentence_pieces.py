"""Tests that encoding and decoding match the sentencepiece library."""

import random
import struct
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.samples import (
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
    get_executed_plan,
    generate_words,
)
from tests.rows import create_df, collect_tuples
from trackframe.llm import queries
from trackframe.llm.frames import id_array
from trackframe.llm.kernels.texts import BLOCK_BYTES
from trackframe.llm.sentence_pieces import decode_pieces, encode_pieces
from trackframe.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_edge_case_and_multi_block_texts_match_sentencepiece(
    spark, model_path, library
):
    texts = [
        *generate_edge_case_texts(3000),
        "  ".join(generate_words(5000, seed=1)) * 70,
    ]
    assert len(texts[-1]) > BLOCK_BYTES
    result = decode_pieces(
        encode_pieces(documents(spark, enumerate(texts)), model_path), model_path
    )
    expected = [
        library.encode(text or "", add_bos=True, add_eos=True) for text in texts
    ]
    assert collect_tuples(result, "doc_id", "token_ids", "decoded") == [
        (doc_id, pack(ids), library.decode(ids)) for doc_id, ids in enumerate(expected)
    ]
    assert "Exchange" not in get_executed_plan(result)


def test_bos_and_eos_are_optional_and_output_column_is_overwritten(
    spark, model_path, library
):
    docs = documents(spark, [(1, "Hello world"), (2, None)]).selectExpr(
        "*", "7 AS token_ids"
    )
    result = encode_pieces(docs, model_path, add_begin=False, add_end=False)
    assert collect_tuples(result.select("doc_id", id_array("token_ids"))) == [
        (1, library.encode("Hello world")),
        (2, []),
    ]
    assert conflicting_columns_unchanged(result)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model_path, library):
    # Deliberately malformed sequences: partial multi-byte characters mixed with control and unknown token IDs.
    pieces = (
        "<unk> <s> </s> ▁ ▁▁ ▁the in <0x20> <0xE2> <0x96> <0x81> <0xC3> <0xED>".split()
    )
    rng = random.Random(2)
    sequences = [
        library.piece_to_id(rng.choices(pieces, k=rng.randint(1, 6)))
        for _ in range(2000)
    ]
    rows = [*enumerate(map(pack, sequences)), (2000, None), (2001, pack([10**6]))]
    result = decode_pieces(
        create_df(spark, "number long, token_ids binary", rows), model_path
    )
    expected = [*map(library.decode, sequences), "", library.decode([library.unk_id()])]
    assert collect_tuples(result, "number", "decoded") == list(enumerate(expected))


def test_empty_input_returns_no_rows(spark, model_path):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_job_reports_digests_for_every_document(
    spark, corpus_dir, corpus_texts, library
):
    encoded = zip(
        corpus_texts,
        library.encode(list(corpus_texts.values()), add_bos=True, add_eos=True),
    )
    assert collect_tuples(queries.piece_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(pack(ids)).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        for doc_id, ids in encoded
    ]
