"""The backtracking encoder gives the tokens of plain merging, and of the tokenizers library."""

import random
import struct
from hashlib import sha256
from itertools import pairwise
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    add_conflicting_columns,
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
    get_executed_plan,
    generate_words,
)
from tests.rows import create_df, collect_tuples
from trackframe.llm import queries
from trackframe.llm.byte_tokens import decode_tokens, encode_tokens, round_trip
from trackframe.llm.frames import id_array
from trackframe.llm.kernels import backtracking
from trackframe.llm.kernels.automaton import LongestMatcher
from trackframe.llm.kernels.backtracking import (
    BacktrackingEncoder,
    PairCompatibilityCache,
)
from trackframe.llm.kernels.texts import flatten_values
from trackframe.llm.vocabularies import read_byte_vocabulary

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe(word: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    """Plain BPE: the leftmost pair of lowest rank merges, again and again."""
    tokens = [bytes([byte]) for byte in word]
    while ranked := [
        (merges.index(pair), at)
        for at, pair in enumerate(pairwise(tokens))
        if pair in merges
    ]:
        at = min(ranked)[1]
        tokens[at : at + 2] = [tokens[at] + tokens[at + 1]]
    return tokens


@settings(deadline=None, max_examples=60)
@given(st.randoms(use_true_random=True), st.sampled_from([0, 1024]))
def test_backtracking_equals_merging_under_any_merges(draw, side_by_side):
    # Made-up merges, many of which make tokens that no text is ever encoded to.
    tokens, merges = [b"a", b"b"], []
    while len(merges) < 25:
        if (
            b"".join(
                pair := (draw.choice(tokens[:8]), draw.choice(tokens))[
                    :: draw.choice([1, -1])
                ]
            )
            not in tokens
        ):
            merges.append(pair)
            tokens.append(b"".join(pair))
    ids = {token: number for number, token in enumerate([*tokens[2:], *BYTE_TOKENS])}
    words = [b"".join(draw.choices(tokens, k=draw.randint(1, 8))) for _ in range(40)]
    with mock.patch.multiple(
        backtracking, LONGEST_SIDE_BY_SIDE=side_by_side, MAX_PAIRS=50
    ):
        (found,) = BacktrackingEncoder(ids, merges, {})(pa.array(words))
    assert found.to_pylist() == [
        pack_ids([ids[token] for token in reference_bpe(word, merges)])
        for word in words
    ]


def test_the_automaton_finds_the_longest_pattern_at_every_byte_of_long_words():
    draw = random.Random(2)
    patterns = list(
        dict.fromkeys(
            [
                *BYTE_TOKENS,
                *(bytes(draw.choices(b"ab", k=draw.randint(2, 9))) for _ in range(150)),
            ]
        )
    )
    words = [
        bytes(draw.choices(b"ab", k=size))
        for size in (1, 0, 7, 256, 257, 263, 264, 265, 900)
    ]
    found = LongestMatcher(
        {pattern: number for number, pattern in enumerate(patterns)}
    )(*flatten_values(pa.array(words)))
    rests = [word[at:] for word in words for at in range(len(word))]
    assert [patterns[number] for number in found] == [
        max(filter(rest.startswith, patterns), key=len) for rest in rests
    ]


@pytest.mark.parametrize("unit", ["a", "-", "ab", "gattaca"])
def test_the_pairs_tried_grow_in_proportion_to_a_word(tokenizer_path, unit):
    encode = BacktrackingEncoder(*read_byte_vocabulary(tokenizer_path))
    tried = []
    for size in (250, 1000):
        with mock.patch.object(
            PairCompatibilityCache,
            "compatible",
            autospec=True,
            side_effect=PairCompatibilityCache.compatible,
        ) as check:
            encode(pa.array([(unit * size)[:size]]))
        tried.append(sum(len(call.args[1]) for call in check.call_args_list))
    assert 0 < tried[1] <= 5 * tried[0]


def test_odd_and_very_long_texts_round_trip(spark, tokenizer_path, library_ids):
    long = [
        " ".join(generate_words(400_000, seed=1)),
        "".join(random.Random(3).choices("acgt", k=200_000)),
        "漢字" * 40_000,
    ]
    texts = [*generate_edge_case_texts(3000), "torn <|endof", "text|> token", *long]
    found = round_trip(
        documents(spark, enumerate(texts)).selectExpr("*", "'old' AS decoded"),
        tokenizer_path,
    )
    assert collect_tuples(found, "doc_id", "token_ids", "decoded") == [
        (number, pack_ids(library_ids(text)), text or "")
        for number, text in enumerate(texts)
    ]
    assert conflicting_columns_unchanged(found) and "Exchange" not in get_executed_plan(
        found
    )


def test_special_tokens_can_be_read_as_plain_text(spark, tokenizer_path):
    docs = documents(spark, [(None, "a<|endoftext|>")])
    for specials, ids in (
        (True, [64, 50256]),
        (False, [64, 27, 91, 437, 1659, 5239, 91, 29]),
    ):
        assert collect_tuples(
            encode_tokens(docs, tokenizer_path, specials=specials).select(
                id_array("token_ids")
            )
        ) == [(ids,)]


def test_any_ids_decode_as_in_the_library(spark, tokenizer_path):
    draw = np.random.default_rng(4)
    library = Tokenizer.from_file(tokenizer_path)
    jumbles = [draw.integers(top, size=9).tolist() for top in [256, 50257] * 400]
    sequences = [[], [50256, 50257, 2**32 - 1, 64], *jumbles]
    rows = [
        (-1, None),
        *((number, pack_ids(ids)) for number, ids in enumerate(sequences)),
    ]
    found = decode_tokens(
        add_conflicting_columns(
            create_df(spark, "doc_id long, token_ids binary", rows)
        ),
        tokenizer_path,
    )
    assert [text for _, text in collect_tuples(found, "doc_id", "decoded")] == [
        "",
        *library.decode_batch(sequences, skip_special_tokens=False),
    ]


def test_merges_out_of_order_are_refused_and_an_empty_table_stays_empty(
    spark, tokenizer_path
):
    with pytest.raises(ValueError, match="older"):
        BacktrackingEncoder({}, [(b"ab", b"c"), (b"a", b"b")], {})
    assert round_trip(documents(spark, []), tokenizer_path).collect() == []
    assert collect_tuples(
        round_trip(documents(spark, [(1, None)]), tokenizer_path),
        "token_ids",
        "decoded",
    ) == [(b"", "")]


def test_the_job_agrees_with_the_library(spark, corpus_dir, corpus_texts, library_ids):
    assert collect_tuples(queries.byte_token_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in corpus_texts.items()
        for ids in [library_ids(text)]
    ]
