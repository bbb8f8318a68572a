"""Exact deduplication by two-pass Bloom filtering, in pure Spark SQL.

The first pass adds the hash of every text to a counting Bloom filter and keeps the slots with a count of at least
two. The second pass probes that filter for each row. Only candidate duplicates are shuffled and compared by their
full SHA-256; all other rows pass through. Groups are pre-aggregated within each task, so even a heavily duplicated
text does not cause skew.

Texts are duplicates if they are identical after removing ASCII whitespace. Null is treated as empty, and texts may
have any length. Each group keeps the text with the most code points, breaking ties by the smallest id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    replace,
    sha2,
    struct,
    xxhash64,
)

from trackframe.llm.bloom import MAX_BLOCKS, BloomFilter
from trackframe.llm.frames import column, unique_column_name
from trackframe.operators.joins import balanced_join
from trackframe.sources.scratch import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def find_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row of ``docs``.

    Duplicates that also share an id each count toward ``group_size`` and get the same ``kept`` value. Null ids sort
    first. Other columns are ignored, and empty input gives empty output.
    """
    hashes = materialize(
        docs.select(column(id_col), _digest(text_col), _text_length(text_col)).toDF(
            "id", "text_sha256", "length"
        )
    )
    hash_expr = xxhash64("text_sha256")
    candidates, unique = BloomFilter.of_repeats(
        hashes, hash_expr, max_filter_blocks
    ).split(hashes, hash_expr)
    candidates = materialize(candidates)
    canonical = F.min(struct(-col("length"), "id"))
    groups = candidates.groupBy("text_sha256").agg(
        canonical["id"].alias("keep_id"), count("*").alias("group_size")
    )
    annotated = balanced_join(
        candidates, groups, ["text_sha256"], spread_by=["id"]
    ).unionByName(unique.withColumns({"keep_id": col("id"), "group_size": lit(1)}))
    is_kept = col("id").eqNullSafe(col("keep_id"))
    return annotated.select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "text_sha256",
    )


def drop_duplicate_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_filter_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Keep exactly one row per group of duplicate texts, even among identical rows, with all columns unchanged."""
    hash_expr = xxhash64(_digest(text_col))
    candidates, unique = BloomFilter.of_repeats(
        docs, hash_expr, max_filter_blocks
    ).split(docs, hash_expr)
    row_col = unique_column_name(docs, "row")
    digest_col = unique_column_name(docs, "digest")
    sort_key = struct(-_text_length(text_col), column(id_col), column(text_col))
    canonical = min_by(struct(*map(column, docs.columns)), sort_key)
    return unique.union(
        candidates.groupBy(_digest(text_col).alias(digest_col))
        .agg(canonical.alias(row_col))
        .select(f"{row_col}.*")
    )


def _digest(text_col: str) -> Column:
    text = coalesce(column(text_col), lit(""))
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return sha2(text, 256)


def _text_length(text_col: str) -> Column:
    return coalesce(length(column(text_col)), lit(0))
