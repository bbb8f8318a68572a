"""Tests for rank-order language profiles against a Python reference and on held-out documents."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import (
    add_conflicting_columns,
    documents,
    conflicting_columns_unchanged,
    generate_edge_case_texts,
)
from tests.rows import create_df, collect_dicts, collect_tuples
from trackframe.llm import queries
from trackframe.llm.languages import (
    identify_languages,
    filter_languages,
    learn_profiles,
)

LABELLED_TEXTS = [
    ("The birds fly over the river, and then they sleep in the trees.", "en"),
    ("Die Vögel fliegen über den Fluß und schlafen dann in den Bäumen.", "de"),
    ("Die Vögel fliegen über den Fluß und schlafen dann in den Bäumen.", "de"),
    ("Les oiseaux volent", None),
    (None, "fr"),
    ("1234", "es"),
]


def top_ngrams(text: str, size: int) -> list[str]:
    words = "".join(char.lower()[0] if char.isalpha() else " " for char in text).split()
    counts = Counter(
        f" {word} "[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) + 3 - n)
    )
    return sorted(
        counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], len(ngram), ngram)
    )[:size]


def nearest(text: str | None, profiles, document_size: int) -> tuple[str, float]:
    if not (ngrams := top_ngrams(text or "", document_size)):
        return "und", 0
    distance, label = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else profiles.size
                for rank, ngram in enumerate(ngrams)
            ),
            lang,
        )
        for lang, profile in profiles.grams.items()
    )
    return label, pytest.approx(1 - distance / (len(ngrams) * profiles.size))


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        add_conflicting_columns(
            create_df(spark, "text string, lang string", LABELLED_TEXTS)
        ),
        size=60,
    )


def test_profiles_rank_ngrams_of_labelled_texts(profiles):
    assert profiles.grams == {
        "de": top_ngrams(LABELLED_TEXTS[1][0], 60),
        "en": top_ngrams(LABELLED_TEXTS[0][0], 60),
    }


def test_distances_match_reference_on_untruncated_texts(spark, profiles):
    texts = [
        *generate_edge_case_texts(600),
        "İSTANBUL",
        "the river " * 30_000 + "über den Fluß " * 60_000,
    ]
    docs = documents(spark, enumerate(texts)).selectExpr("*", "'old' AS score")
    result = identify_languages(docs, profiles, document_size=40)
    expected = [
        (doc_id, *nearest(text, profiles, 40)) for doc_id, text in enumerate(texts)
    ]
    assert collect_tuples(result, "doc_id", "lang_pred", "score") == expected
    assert expected[-1][1] == "de"


def test_filter_drops_only_texts_outside_target_languages(spark, profiles):
    docs = documents(
        spark,
        enumerate(["the trees", "den Bäumen", None, "12 + 3", "только кириллица"]),
    )
    filtered = filter_languages(docs, profiles)
    assert collect_tuples(filtered, "doc_id") == [(0,), (1,)]
    assert filtered.columns == docs.columns and conflicting_columns_unchanged(filtered)
    assert collect_tuples(
        filter_languages(docs, profiles, wanted=["de"]), "doc_id"
    ) == [(1,)]


def test_empty_profiles_or_input_identify_no_language(spark, profiles):
    empty_profiles = learn_profiles(create_df(spark, "text string, lang string", []))
    docs = documents(spark, [(1, "a"), (2, "1")])
    assert (
        collect_tuples(identify_languages(docs, empty_profiles), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_tuples(filter_languages(docs, empty_profiles), "doc_id") == [(1,)]
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, corpus_dir):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }
    result = collect_dicts(queries.document_languages(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in result) == sorted(true_labels)
    assert all(
        row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in result
    )
    is_correct = [
        row["lang_pred"] == true_labels[row["doc_id"]]
        for row in result
        if row["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_held_out_labels_do_not_leak_into_predictions(spark, corpus_dir, tmp_path):
    docs = queries.read_table(spark, corpus_dir, "documents")
    relabelled = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'xx', lang) AS lang"
    )
    relabelled.write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        collect_tuples(queries.document_languages(spark, input_dir))
        for input_dir in (corpus_dir, str(tmp_path))
    )
    assert before == after
