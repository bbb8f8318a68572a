"""Byte-level BPE encoding and decoding that match the output of the tokenizers library. No shuffle is needed.

The encoder backtracks instead of merging (van Antwerpen and Neubeck, 2024). An Aho-Corasick automaton finds the
longest token at each byte, and a compatibility table decides whether it may follow the previous token. This yields
exactly the same tokens as applying the merges, in time linear in the word length. The decoder copies bytes from an
offset table.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from trackframe.llm.frames import with_kernel_columns, column, packed_ids, sanitize_text
from trackframe.llm.kernels.backtracking import BacktrackingEncoder
from trackframe.llm.vocabularies import read_byte_vocabulary


def encode_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", specials: bool = True
) -> DataFrame:
    """Add ``token_ids``, the packed ids of each full text, without truncation, padding or added tokens.

    Special tokens in a text are encoded as their ids, or as plain text if ``specials`` is False. A null or empty text
    gives no ids. Very long texts are processed in chunks, with the same result. Rows are independent, so duplicate
    rows get the same ids, other columns may have any type, and empty input gives empty output.
    """
    ids, merges, special_ids = read_byte_vocabulary(tokenizer_path)
    encoder = BacktrackingEncoder(ids, merges, special_ids if specials else {})
    return with_kernel_columns(
        docs, sanitize_text(text_col), encoder, "token_ids binary"
    )


def decode_tokens(
    df: DataFrame, tokenizer_path: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the text of each packed id sequence, including special tokens.

    Null sequences decode to an empty string, out-of-vocabulary ids are skipped, and incomplete UTF-8 characters become
    U+FFFD. Rows are independent, and empty input gives empty output.
    """
    offset_table = read_byte_vocabulary(tokenizer_path).offset_table()
    return with_kernel_columns(
        df,
        coalesce(column(ids_col), packed_ids()),
        offset_table.decode,
        "decoded string",
    )


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode each text in one Python worker, like :func:`encode_tokens` then :func:`decode_tokens`."""
    vocabulary = read_byte_vocabulary(tokenizer_path)
    encoder = BacktrackingEncoder(*vocabulary)
    offset_table = vocabulary.offset_table()

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        (token_ids,) = encoder(texts)
        return [token_ids, *offset_table.decode(token_ids)]

    return with_kernel_columns(
        docs,
        sanitize_text(text_col),
        encode_and_decode,
        "token_ids binary, decoded string",
    )
