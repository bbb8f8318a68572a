"""Test that each corpus pipeline stage processes the previous stage's output."""

import re

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.samples import add_conflicting_columns, generate_words
from tests.rows import create_df, collect_tuples
from trackframe.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_drops_expected_rows(spark, corpus_dir):
    words = generate_words(200, seed=1)
    rows = [
        (1, " ".join(words), "en"),
        (2, "  ".join(words), "en"),
        (3, " ".join(words[:-4]), "en"),
        (4, None, "en"),
        (5, "", None),
        (6, "12 34", "en"),
        (7, " ".join(generate_words(60_000, seed=2)), None),
        (8, "the roost", "en"),
        (8, "the roost", "en"),
    ]
    docs, ids_by_stage = add_conflicting_columns(create_df(spark, SCHEMA, rows)), []
    columns = docs.columns
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage.append([doc_id for (doc_id,) in collect_tuples(docs, "doc_id")])
    assert ids_by_stage[:3] == [[1, 2, 3, 7, 8, 8], [2, 3, 7, 8], [2, 7, 8]]
    assert set(ids_by_stage[3]) == {2, 7, 8}


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_df(spark, SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_exactly_the_deduplicated_documents(
    spark, corpus_dir, corpus_texts, library_ids
):
    rows_with_letters = [
        (doc_id, text)
        for doc_id, text in corpus_texts.items()
        if any(map(str.isalpha, text))
    ]
    sorted_rows = sorted(rows_with_letters, key=lambda row: (len(row[1]), -row[0]))
    distinct_texts = dict(
        {re.sub(r"[\x20\x09-\x0D]", "", row[1]): row for row in sorted_rows}.values()
    )
    expected_ids = [
        doc_id
        for doc_id, *_, is_kept in brute_force.find_near_duplicates(
            distinct_texts, "0.8"
        )
        if is_kept
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir).groupBy("doc_id").sum("length")
    assert collect_tuples(packed_df) == [
        (doc_id, len(library_ids(distinct_texts[doc_id])) + 1)
        for doc_id in expected_ids
    ]
