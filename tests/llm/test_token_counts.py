"""Token counts from the compiled transducers match the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
    get_executed_plan,
    generate_words,
)
from tests.rows import collect_tuples
from trackframe.llm import queries
from trackframe.llm.kernels import transducer
from trackframe.llm.token_counts import count_tokens
from trackframe.llm.vocabularies import read_byte_pairs, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tokenizer(tokenizer_path):
    return read_byte_pairs(tokenizer_path)


def test_edge_case_and_multi_block_texts_match_library(
    spark, tokenizer_path, library_ids
):
    texts = [
        *generate_edge_case_texts(3000),
        "' ".join(generate_words(5000, seed=1)) * 60,
    ]
    result_df = count_tokens(documents(spark, enumerate(texts)), tokenizer_path)
    assert collect_tuples(result_df, "doc_id", "n_tokens") == list(
        enumerate(len(library_ids(text)) for text in texts)
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("'strevlmd \n1!a"), min_size=1, max_size=5))
def test_arbitrary_text_counts_match_library(tokenizer, library_ids, texts):
    assert tokenizer.count(pa.array(texts))[0].to_pylist() == [
        len(library_ids(text)) for text in texts
    ]


def test_transition_cache_eviction_preserves_counts(
    tokenizer, library_ids, monkeypatch
):
    monkeypatch.setattr(transducer, "MAX_TRANSITIONS", 10)
    for seed in range(3):
        text = " ".join(generate_words(200, seed))
        assert tokenizer.count(pa.array([text]))[0].to_pylist() == [
            len(library_ids(text))
        ]


def test_filter_on_token_count_evaluates_udf_once(spark, tokenizer_path):
    docs_df = documents(spark, [(None, "one two three")]).selectExpr(
        "*", "'old' AS n_tokens"
    )
    result_df = count_tokens(docs_df, tokenizer_path).filter("n_tokens = 3")
    assert get_executed_plan(result_df).count("ArrowEvalPython") == 1
    assert conflicting_columns_unchanged(result_df)


def test_invalid_utf8_bytes_count_as_replacement_characters(
    spark, tokenizer_path, library_ids
):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert count_tokens(docs_df, tokenizer_path).select("n_tokens").first()[0] == len(
        library_ids("a\ufffdb")
    )


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert count_tokens(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_byte_pairs(resolve_tokenizer_path("word_bpe_49k.json"))


def test_job_counts_tokens_for_every_document(
    spark, corpus_dir, corpus_texts, library_ids
):
    assert collect_tuples(queries.document_token_counts(spark, corpus_dir)) == [
        (doc_id, len(text.encode()), count := len(library_ids(text)), count > 1024)
        for doc_id, text in corpus_texts.items()
    ]
