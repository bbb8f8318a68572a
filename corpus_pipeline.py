"""Turn raw documents into training sequences: language filtering, exact and near deduplication, and packing.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage except the last
preserves the input columns, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from trackframe.llm import exact_dedup, languages, near_dedup, queries
from trackframe.sources.scratch import new_scratch_path, scratch_scope
from trackframe.sources.tables import write_stage


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from labelled documents and drop texts that are null, have no letters or match no profile.

    Documents without a label or id are classified normally, and long texts are not truncated. Duplicate rows are
    kept or dropped together. Extra columns are preserved regardless of their names.
    """
    return languages.filter_languages(docs, languages.learn_profiles(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id.

    Null and empty texts are treated as equal, long texts are not truncated, and identical rows are reduced to one.
    Extra columns are preserved regardless of their names.
    """
    return exact_dedup.drop_duplicate_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows with no words or a null id are always kept. Long texts are not truncated, and duplicate rows are kept or
    dropped together. Extra columns are preserved regardless of their names.
    """
    return near_dedup.drop_near_duplicates(docs, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences.

    A null or empty text yields only the end-of-text token, and a long text spans several sequences. Duplicate rows
    and rows with null ids are each packed. Extra columns are ignored regardless of their names.
    """
    return queries.compute_piece_placements(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    A stage's scratch tables are deleted as soon as its output is written.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = write_stage(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs
