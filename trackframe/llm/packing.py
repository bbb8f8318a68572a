"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Run ``chunk_documents``, ``pack_pieces`` and ``assemble_sequences`` in that order. A document is split only if it is
longer than the context window.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from trackframe.llm.best_fit import PlacementRun, plan_best_fit
from trackframe.llm.frames import (
    MaterializedBlocks,
    with_kernel_columns,
    column,
    id_count,
    packed_ids,
    rank_in_blocks,
    shuffle_partitions,
    unique_column_name,
    sanitize_text,
)
from trackframe.llm.kernels.byte_pairs import make_window_kernel
from trackframe.llm.vocabularies import read_byte_pairs

# A plan has at most three runs of windows per length, and a window holds fewer than sqrt(2 * capacity) distinct
# lengths. This bounds the broadcast at 400,000 small rows for 2,048 tokens; in practice it is about 2 * capacity.
MAX_CAPACITY = 2**17

_BUCKETS_PER_TASK = 8
_PIECES_PER_BLOCK = 4096


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the tokens into full windows plus a shorter remainder.

    Returns one row per piece: the id, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and the
    packed ``token_ids``. A null or empty text produces one piece containing only ``end_id``. Duplicate rows and null
    ids get no special handling, other columns are ignored, and empty input returns no rows.
    """
    kernel = make_window_kernel(read_byte_pairs(tokenizer_path), capacity, end_id)
    texts = docs.select(column(id_col), column(text_col)).toDF("id", "text")
    windows = with_kernel_columns(
        texts, sanitize_text("text"), kernel, "windows array<binary>, doc_tokens long"
    )
    return windows.select(
        "id", "doc_tokens", posexplode("windows").alias("number", "token_ids")
    ).select(
        col("id").alias(id_col),
        (col("number").cast("long") * capacity).alias("start"),
        id_count("token_ids").alias("length"),
        "doc_tokens",
        "token_ids",
    )


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, given its id, ``start`` and ``length``.

    Best-fit decreasing runs globally, not per partition. The plan is built from a histogram of lengths, and each piece
    looks up its placement by its rank among pieces of the same length. Ranking by a hash of id and start mixes sources
    and lets a frequent length be ranked across many tasks. Sequence ids are contiguous from 0.

    Only ids and lengths are shuffled. Pieces are materialized in blocks, and each block is joined to its rank array.

    Duplicate pieces are placed separately. Raises ValueError if a length is null or outside 1 to ``capacity``.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"capacity must be between 1 and {MAX_CAPACITY}")
    input_cols = pieces.drop("sequence_id", "offset").columns
    blocks = MaterializedBlocks(
        pieces.select(*map(column, input_cols)), _PIECES_PER_BLOCK
    )
    by_length = blocks.rows.groupBy(
        when(col("length").between(1, capacity), col("length"))
    )
    if None in (counts := dict(by_length.count().collect())):
        raise ValueError(
            f"{counts[None]} pieces have no length between 1 and {capacity}"
        )

    rank_col = unique_column_name(blocks.rows, "rank")
    plan_col = unique_column_name(blocks.rows, "plan")
    block_ranks = _compute_block_ranks(blocks, counts, id_col).toDF(
        blocks.block, rank_col
    )
    piece_rank = col(rank_col)[(col(blocks.row) % _PIECES_PER_BLOCK).cast("int")]
    ranked = blocks.rows.join(
        block_ranks.hint("shuffle_hash"), blocks.block
    ).withColumn(rank_col, piece_rank)

    run = col(plan_col)
    index_in_run = col(rank_col) - run["first_rank"]
    in_run = (col("length") == run["length"]) & index_in_run.between(
        0, run["n_pieces"] - 1
    )
    runs = pa.array(
        plan_best_fit(counts, capacity),
        pa.struct([(name, pa.int64()) for name in PlacementRun._fields]),
    )
    return ranked.join(
        broadcast(pieces.sparkSession.createDataFrame(pa.table({plan_col: runs}))),
        in_run,
    ).select(
        *map(column, input_cols),
        (
            run["first_window"] + call_function("div", index_in_run, run["per_window"])
        ).alias("sequence_id"),
        (run["used"] + index_in_run % run["per_window"] * col("length")).alias(
            "offset"
        ),
    )


def _compute_block_ranks(
    blocks: MaterializedBlocks, counts: dict[int, int], id_col: str
) -> DataFrame:
    """Rank each piece among all pieces of the same length, and return one array of ranks per block.

    More frequent lengths are split into more hash buckets (the ``share`` column) to limit skew.
    """
    rows_per_bucket = (
        sum(counts.values()) // (_BUCKETS_PER_TASK * shuffle_partitions(blocks.rows))
        + 1
    )
    lengths = range(1, max(counts, default=0) + 1)
    bits_by_length = bytes(
        (counts.get(length, 0) // rows_per_bucket).bit_length() for length in lengths
    )
    bucket_bits = F.ascii(
        substring(lit(bits_by_length), col("length").cast("int"), 1).cast("string")
    )
    piece_keys = blocks.rows.select(
        blocks.block, blocks.row, column(id_col).alias("id"), "start", "length"
    )
    hashed = piece_keys.withColumn(
        "draw", shiftrightunsigned(xxhash64("id", "start"), 1)
    )
    bucketed = hashed.withColumn(
        "share", call_function("shiftright", col("draw"), 63 - bucket_bits)
    )
    ranked = rank_in_blocks(
        bucketed, "length", "share", ["draw", "id", "start", blocks.row], "rank"
    )
    return blocks.beside(ranked).agg(
        sort_array(collect_list(struct(blocks.row, "rank")))["rank"]
    )


def assemble_sequences(
    packed: DataFrame,
    capacity: int,
    pad_id: int,
    id_col: str = "doc_id",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per ``sequence_id``, with ``n_tokens`` before padding, the packed ``token_ids`` and ``pieces``.

    A sequence is padded to ``capacity``, unless its length is already a power of two. Each element of ``pieces``
    contains ``offset``, ``length``, the id, ``start`` and the ``carry`` columns.

    ``packed`` is scanned twice to avoid shuffling pieces that fill an entire sequence.
    """
    piece_struct = struct(
        "offset", "length", column(id_col), "start", "token_ids", *map(column, carry)
    )
    full_pieces = packed.filter(col("length") == capacity)
    short_pieces = packed.filter(col("length") != capacity)
    aggregated = short_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        array_sort(collect_list(piece_struct)).alias("pieces"),
    )
    sequences = aggregated.union(
        full_pieces.select("sequence_id", "length", array(piece_struct))
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, capacity - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    token_ids = aggregate(
        "pieces.token_ids", packed_ids(), lambda acc, ids: concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(
            token_ids, substring(packed_ids(*[pad_id] * capacity), 1, 4 * pad_length)
        ).alias("token_ids"),
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )
