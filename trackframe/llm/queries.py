"""Jobs that run the corpus operators with production parameters, each on a full table in an input directory.

Every job takes a SparkSession and the input directory. Large outputs such as token ids are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    inline,
    length,
    octet_length,
    sha2,
    when,
)

from trackframe.llm import (
    alignment,
    byte_tokens,
    exact_dedup,
    languages,
    main_text,
    near_dedup,
    neighbours,
    packing,
    sentence_pieces,
    sharding,
    token_counts,
)
from trackframe.llm.frames import id_count, sanitize_text
from trackframe.llm.vocabularies import resolve_tokenizer_path
from trackframe.sources.scratch import materialize, new_scratch_path
from trackframe.sources.tables import input_path, read_stage

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"

TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_ID = 1
PAD_ID = 0

N_SHARDS = 24
ROW_OVERHEAD_BYTES = 8

QUERY_STRIDE = 20
N_NEIGHBOURS = 20

NEAR_DUPLICATE_THRESHOLD = 0.85


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(input_dir, name))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return neighbours.search(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), N_NEIGHBOURS
    )


def piece_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return _round_trip_digests(
        sentence_pieces.round_trip(
            read_table(spark, input_dir, "documents"), model_path
        )
    )


def byte_token_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return _round_trip_digests(
        byte_tokens.round_trip(
            read_table(spark, input_dir, "documents"), tokenizer_path
        )
    )


def _round_trip_digests(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        id_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's BPE and SentencePiece tokens, and score the alignment links against corpus counts.

    The links are materialized and reused for counting and scoring, so the texts are tokenized only once.
    """
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir)
        for name in (BYTE_TOKENIZER, PIECE_MODEL)
    )
    aligned = materialize(
        alignment.align_tokens(
            read_table(spark, input_dir, "documents"), *tokenizer_paths
        ).select(
            "doc_id",
            id_count("ids_a").alias("n_a"),
            id_count("ids_b").alias("n_b"),
            (id_count("group_sizes") / 2).cast("long").alias("n_groups"),
            when(col("groups") != "", sha2("groups", 256))
            .otherwise("")
            .alias("groups_sha256"),
            "links",
        )
    )
    # Within a group, every token boundary except the shared final one starts another link.
    return alignment.score_links(aligned, alignment.count_links(aligned)).selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_a + n_b - n_groups AS n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Shuffle documents into shards of similar byte size, colocating identical texts unless that skews the shards.

    The shards are written to a scratch directory, and sizes and checksums are computed from the data read back.
    """
    docs = read_table(spark, input_dir, "documents")
    text = sanitize_text("text")
    key = sharding.grouped_key(text, col("doc_id"))
    size = octet_length(text).cast("long") + ROW_OVERHEAD_BYTES
    sharded = sharding.assign_shards(
        docs, key, size, N_SHARDS, ties=["doc_id"], member_bits=sharding.MEMBER_BITS
    )
    sharding.write_shards(sharded, path := new_scratch_path(spark, "shards"))
    reloaded = read_stage(spark, path, sharded.schema).withColumns(
        {"size": size, "text_crc32": crc32(text)}
    )
    return reloaded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the token limit."""
    docs = read_table(spark, input_dir, "documents")
    return token_counts.count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_duplicates(read_table(spark, input_dir, "documents"))


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM hashed
"""


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = main_text.extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each document piece in the packed training sequences."""
    return compute_piece_placements(
        read_table(spark, input_dir, "documents"), tokenizer_dir
    )


def compute_piece_placements(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into padded sequences; return each piece's placement and a checksum of the token ids there."""
    pieces = packing.chunk_documents(
        docs,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    packed = packing.pack_pieces(pieces, SEQUENCE_TOKENS)
    sequences = packing.assemble_sequences(
        packed, SEQUENCE_TOKENS, PAD_ID, carry=["doc_tokens"]
    )
    checksum = expr("crc32(substring(token_ids, int(4 * offset + 1), int(4 * length)))")
    return sequences.select("sequence_id", "token_ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum.alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and whether the document is kept."""
    return near_dedup.find_near_copies(
        read_table(spark, input_dir, "documents"), NEAR_DUPLICATE_THRESHOLD
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on the two thirds that are not held out."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    profiles = languages.learn_profiles(docs.filter("NOT held_out"))
    return languages.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 3 == 1
