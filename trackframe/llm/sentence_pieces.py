"""SentencePiece BPE encoding and decoding that matches the sentencepiece library. No shuffle is required."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, replace, when

from trackframe.llm.frames import with_kernel_columns, column, packed_ids, sanitize_text
from trackframe.llm.vocabularies import SPACE_MARK, PieceModel


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    add_begin: bool = True,
    add_end: bool = True,
) -> DataFrame:
    """Add a ``token_ids`` column with the packed token ids of each text, without truncation.

    The distinct words in a batch of texts are stored in one flat symbol array. Each iteration finds the lowest-ranked
    pair of every word, merges its leftmost occurrence in all words at once, and compacts the array, until no mergeable
    pair remains.

    A null or empty text produces only the BOS and EOS ids. Very long texts are processed in chunks, with the same
    result. Rows are encoded independently, so duplicate rows get identical ids and empty input returns no rows.
    """
    model = PieceModel(model_path)
    return with_kernel_columns(
        docs,
        _normalise_text(text_col, model),
        model.encoder(add_begin, add_end),
        "token_ids binary",
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each packed token id sequence.

    Control ids and null sequences decode to empty text. Out-of-vocabulary ids decode as the unknown piece, and each
    byte piece that is not part of valid UTF-8 decodes as U+FFFD.
    """
    ids = coalesce(column(ids_col), packed_ids())
    return with_kernel_columns(
        df, ids, PieceModel(model_path).decoder(), "decoded string"
    )


def round_trip(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Run the equivalent of :func:`encode_pieces` followed by :func:`decode_pieces` in a single Python worker."""
    model = PieceModel(model_path)
    encode, decode = model.encoder(), model.decoder()

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (token_ids,) = encode(texts)
        return [token_ids, *decode(token_ids)]

    return with_kernel_columns(
        docs,
        _normalise_text(text_col, model),
        encode_and_decode,
        "token_ids binary, decoded string",
    )


def _normalise_text(text_col: str, model: PieceModel) -> Column:
    prefix = when(column(text_col) != "", " " if model.dummy_prefix else "").otherwise(
        ""
    )
    return concat(prefix, replace(sanitize_text(text_col), lit(SPACE_MARK), lit(" ")))
