"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Distilling a model into one with a different vocabulary requires knowing which tokens cover the same text, and how
best to map the ids of one vocabulary to the other. ``align_tokens`` computes the alignment, ``count_links`` derives
the mapping, and ``score_links`` measures how well each document follows that mapping.

Token boundaries shared by both tokenizers split a text into groups. Two tokens are linked if their byte spans overlap.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    when,
)

from trackframe.functions.expressions import derive, aliased_exprs
from trackframe.llm.frames import (
    with_kernel_columns,
    column,
    id_array,
    packed_ids,
    unique_column_name,
    sanitize_text,
)
from trackframe.llm.kernels.backtracking import BacktrackingEncoder
from trackframe.llm.kernels.links import (
    build_link_lookup,
    count_documents,
    make_link_scorer,
)
from trackframe.llm.kernels.windows import TokenizerSpec, WindowAligner
from trackframe.llm.vocabularies import SPACE_MARK, PieceModel, read_byte_vocabulary
from trackframe.operators.joins import salted_join
from trackframe.sources.scratch import materialize

# Limits the broadcast of pair counts to 32 MB.
MAX_BROADCAST_PAIRS = 2_000_000


def align_tokens(
    docs: DataFrame, tokenizer_path: str, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode each full text with both tokenizers and align the tokens.

    A space is prepended to each text, and special tokens are treated as plain text. Anchors are positions where both
    tokenizers are found to start a token with a leading space. They split the ids into windows of about one word, and
    each task caches window alignments, keyed by the two id tuples. No shuffle is needed. Adds these columns:

    - ``ids_a`` and ``ids_b``: the packed ids.
    - ``group_sizes``: the number of A tokens and B tokens in each group, packed like ids.
    - ``groups``: the ids in each group, formatted as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: both ids and the link count of each distinct linked pair, in order, packed like ids.

    All are empty if a text is null or empty, or does not round-trip through one of the tokenizers, e.g. because it
    contains the space marker U+2581. Very long texts are processed in chunks, with the same result. Rows are
    independent, so duplicate rows get the same alignment and empty input gives empty output. Raises ValueError if the
    model does not add a dummy prefix space.
    """
    vocabulary = read_byte_vocabulary(tokenizer_path)
    model = PieceModel(model_path)
    if not model.dummy_prefix:
        raise ValueError(f"{model_path} puts no space before a text")
    aligner = WindowAligner(
        TokenizerSpec(
            BacktrackingEncoder(vocabulary.ids, vocabulary.merges, {}),
            vocabulary.offset_table(),
        ),
        TokenizerSpec(
            model.encoder(add_begin=False, add_end=False), model.offset_table()
        ),
    )
    # SentencePiece treats its space marker as a space, so a text that contains one cannot round-trip.
    is_alignable = (column(text_col) != "") & ~column(text_col).contains(SPACE_MARK)
    prefixed_text = when(
        is_alignable, concat(lit(" "), sanitize_text(text_col))
    ).otherwise("")
    return with_kernel_columns(
        docs,
        prefixed_text,
        aligner,
        "ids_a binary, ids_b binary, group_sizes binary, groups string, links binary",
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Return each linked ``id_a``, ``id_b`` pair with its document frequency (``n_docs``) and a ``best`` flag.

    ``best`` marks the most frequent pair for each A id, including ties. Duplicate rows are counted separately, and
    null links are treated as empty. Tasks pre-aggregate their rows, so even a pair that occurs in every document
    shuffles only one row per task. The number of pairs per A id is bounded by the vocabulary size of B.
    """
    links = aligned.select(coalesce("links", packed_ids()).alias("links"))
    partial_counts = links.mapInArrow(
        count_documents, "id_a int, id_b int, n_docs long"
    )
    counts = partial_counts.groupBy("id_a", "id_b").agg(
        *aliased_exprs(n_docs="sum(n_docs)")
    )
    return derive(counts, best="n_docs = max(n_docs) OVER (PARTITION BY id_a)")


def score_links(
    aligned: DataFrame,
    counts: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Add ``n_best``, the number of a row's links marked best in ``counts``, and ``count_sum``, their summed counts.

    ``counts`` may come from another corpus. Missing pairs and rows without links score 0. The counts are materialized
    and, if they have at most ``max_broadcast_pairs`` rows, broadcast for a map-side lookup. Otherwise they are joined,
    with frequent pairs salted. Both strategies give the same result.
    """
    counts = materialize(counts)
    links = coalesce("links", packed_ids())
    if counts.count() <= max_broadcast_pairs:
        lookup = aligned.sparkSession.sparkContext.broadcast(
            build_link_lookup(counts.toArrow())
        )
        return with_kernel_columns(
            aligned, links, make_link_scorer(lookup), "n_best long, count_sum long"
        )

    row_id_col = unique_column_name(aligned, "row")
    unscored = aligned.drop("n_best", "count_sum")
    indexed = materialize(
        unscored.withColumn(row_id_col, monotonically_increasing_id())
    )
    link_expr = (
        "struct(values[at] AS id_a, values[at + 1] AS id_b, values[at + 2] AS times)"
    )
    pairs = (
        indexed.filter(length("links") > 0)
        .select(row_id_col, id_array("links").alias("values"))
        .selectExpr(
            row_id_col,
            f"inline(transform(sequence(0, size(values) - 1, 3), at -> {link_expr}))",
        )
    )
    agg_exprs = {
        "n_best": "sum(if(best, times, 0))",
        "count_sum": "sum(times * n_docs)",
    }
    scores = (
        salted_join(pairs, counts, ["id_a", "id_b"], spread_by=[row_id_col])
        .groupBy(row_id_col)
        .agg(*aliased_exprs(**agg_exprs))
    )
    scored = indexed.join(scores, row_id_col, "left")
    return scored.select(
        *map(column, unscored.columns),
        *aliased_exprs(**{name: f"nvl({name}, 0)" for name in agg_exprs}),
    )
