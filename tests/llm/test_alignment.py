"""Test anchor-and-window token alignment against a per-byte reference built on tokenizers and SentencePiece."""

import struct
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import chain
from unittest import mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.samples import (
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
    get_executed_plan,
    generate_words,
)
from tests.rows import create_df, collect_tuples
from trackframe.llm import queries
from trackframe.llm.alignment import (
    MAX_BROADCAST_PAIRS,
    align_tokens,
    count_links,
    score_links,
)
from trackframe.llm.kernels import links as link_kernels
from trackframe.llm.kernels import windows
from trackframe.llm.kernels.offsets import OffsetTable
from trackframe.llm.kernels.windows import TokenizerSpec, WindowAligner
from trackframe.llm.vocabularies import resolve_tokenizer_path


def pack(numbers) -> bytes:
    return struct.pack(f"<{len(numbers := list(numbers))}I", *numbers)


def pack_links(links: Counter) -> bytes:
    return pack(
        chain.from_iterable(
            (*pair, occurrences) for pair, occurrences in sorted(links.items())
        )
    )


def written(groups: list[tuple[list, list]]) -> str:
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


@pytest.fixture(scope="module")
def files(tokenizer_path) -> tuple[str, str]:
    return tokenizer_path, resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def by_bytes(files):
    """Return a per-byte reference aligner that maps a text to its alignment groups and linked token pair counts."""
    tokenizer_a = Tokenizer.from_file(files[0])
    tokenizer_b = SentencePieceProcessor(model_file=files[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple[list[tuple[list, list]], Counter]:
        groups, links = [], Counter()
        if (
            not text
            or b"".join(map(get_piece_bytes, ids_b := tokenizer_b.encode(text)))
            != f" {text}".encode()
        ):
            return groups, links
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        byte_to_token_a = (i for i, token in enumerate(encoding.tokens) for _ in token)
        byte_to_token_b = (
            i for i, token_id in enumerate(ids_b) for _ in get_piece_bytes(token_id)
        )
        ids_a, prev_link = encoding.ids, (-1, -1)
        for link in dict.fromkeys(zip(byte_to_token_a, byte_to_token_b, strict=True)):
            if link[0] != prev_link[0] and link[1] != prev_link[1]:
                groups.append(([], []))
            for side, ids in enumerate((ids_a, ids_b)):
                groups[-1][side].extend(ids[prev_link[side] + 1 : link[side] + 1])
            links[ids_a[link[0]], ids_b[link[1]]] += 1
            prev_link = link
        return groups, links

    return align


def report(texts: dict[int, str | None], reference_aligner) -> list[tuple]:
    aligned = {doc_id: reference_aligner(text) for doc_id, text in texts.items()}
    doc_counts = Counter(pair for _, links in aligned.values() for pair in links)
    max_counts = defaultdict(int)
    for (id_a, _), count in doc_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    return [
        (
            doc_id,
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            links.total(),
            sum(
                occurrences
                for pair, occurrences in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(occurrences * doc_counts[pair] for pair, occurrences in links.items()),
            sha256(written(groups).encode()).hexdigest() if groups else "",
        )
        for doc_id, (groups, links) in aligned.items()
    ]


def test_alignment_matches_reference_on_edge_cases_and_long_texts(
    spark, files, by_bytes
):
    long_text = " ".join(generate_words(180_000, seed=1))
    texts = [
        *generate_edge_case_texts(2500),
        " ",
        "a  b   c\n d",
        long_text,
        f"{long_text} ▁",
    ]
    result_df = align_tokens(
        documents(spark, enumerate(texts)).selectExpr("*", "'old' AS links"), *files
    )
    assert collect_tuples(
        result_df, "doc_id", "ids_a", "ids_b", "group_sizes", "groups", "links"
    ) == [
        (
            doc_id,
            *(
                pack(chain.from_iterable(group[side] for group in groups))
                for side in (0, 1)
            ),
            pack(len(side) for group in groups for side in group),
            written(groups),
            pack_links(links),
        )
        for doc_id, (groups, links) in enumerate(map(by_bytes, texts))
    ]
    assert conflicting_columns_unchanged(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


def make_greedy_tokenizer(*tokens: bytes) -> TokenizerSpec:
    """Build a fake tokenizer that repeatedly consumes the first matching token and stops when none matches."""

    def encode(text: bytes) -> list[int]:
        matches = [
            token_id for token_id, token in enumerate(tokens) if text.startswith(token)
        ]
        return (
            [matches[0], *encode(text.removeprefix(tokens[matches[0]]))]
            if matches
            else []
        )

    return TokenizerSpec(
        lambda texts: [
            pa.array(map(pack, map(encode, texts.to_pylist())), pa.large_binary())
        ],
        OffsetTable(dict(enumerate(tokens))),
    )


@pytest.mark.parametrize(("memo_bytes", "worked_out"), [(2**20, [2, 1]), (0, [2, 2])])
def test_windows_are_memoized_and_anchored_only_at_shared_boundaries(
    memo_bytes, worked_out
):
    aligner = WindowAligner(
        make_greedy_tokenizer(b" a b", b" a", b" ", b"b", b"c"),
        make_greedy_tokenizer(b" ", b"a", b"b"),
    )
    with (
        mock.patch.object(windows, "MAX_MEMO_BYTES", memo_bytes),
        mock.patch.object(aligner, "_align", wraps=aligner._align) as align_spy,
    ):
        groups = [
            aligner(pa.array(texts))[3].to_pylist()
            for texts in ([" a a b a", " a c", " a"], [" a b b"])
        ]
    assert groups == [[b"1|0,1;0|0,1,0,2;1|0,1", b"", b"1|0,1"], [b"0|0,1,0,2;2|0;3|2"]]
    assert [len(call.args[0]) for call in align_spy.call_args_list] == worked_out


@pytest.mark.parametrize("limit", [MAX_BROADCAST_PAIRS, 0])
def test_counts_pairs_once_per_row_and_marks_all_ties_as_best(spark, as_if_huge, limit):
    doc_links = [{(1, 7): 5, (2, 7): 1}, {(1, 8): 1, (2, 9): 2}, {(1, 8): 1}, {}]
    rows = [
        *((doc_id, pack_links(links)) for doc_id, links in enumerate(doc_links)),
        (None, None),
    ]
    aligned_df = create_df(
        spark, "doc_id long, links binary", rows + 200 * [(9, pack_links({(3, 3): 2}))]
    )
    counts_df = count_links(aligned_df)
    assert collect_tuples(counts_df) == [
        (1, 7, 1, False),
        (1, 8, 2, True),
        (2, 7, 1, True),
        (2, 9, 1, True),
        (3, 3, 200, True),
    ]
    with_unseen_df = aligned_df.union(
        create_df(spark, "doc_id long, links binary", [(4, pack_links({(5, 5): 1}))])
    )
    scored_df = score_links(
        with_unseen_df.selectExpr("*", "1 AS _row", "2 AS `a.b`", "3 AS n_best"),
        counts_df,
        limit,
    )
    assert scored_df.columns == [
        "doc_id",
        "links",
        "_row",
        "a.b",
        "n_best",
        "count_sum",
    ]
    assert collect_tuples(scored_df, "doc_id", "n_best", "count_sum") == [
        (0, 1, 6),
        (1, 3, 4),
        (2, 1, 2),
        (3, 0, 0),
        (4, 0, 0),
        *200 * [(9, 2, 400)],
        (None, 0, 0),
    ]


def test_task_flushes_partial_counts_when_pair_limit_is_exceeded():
    rows = [pack_links({(i % 30, 1): 1, (99, 2): 4}) for i in range(90)]
    with mock.patch.object(link_kernels, "MAX_PAIRS_HELD", 8):
        batches = list(link_kernels.count_documents([pa.record_batch({"links": rows})]))
        totals = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        totals[row["id_a"], row["id_b"]] += row["n_docs"]
    assert (
        totals == {(99, 2): 90} | {(id_a, 1): 3 for id_a in range(30)}
        and max(map(len, batches)) <= 24
    )


@pytest.mark.parametrize(
    "texts", [[], [None, "", "▁"], ["<s> twice<|endoftext|>"] * 2 + [None, "été 😀"]]
)
def test_job_matches_reference_on_edge_cases(spark, tmp_path, by_bytes, texts):
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_tuples(queries.token_alignments(spark, str(tmp_path))) == report(
        dict(enumerate(texts)), by_bytes
    )


def test_job_matches_reference_on_corpus(spark, corpus_dir, corpus_texts, by_bytes):
    assert collect_tuples(queries.token_alignments(spark, corpus_dir)) == report(
        corpus_texts, by_bytes
    )
