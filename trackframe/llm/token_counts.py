"""Exact token counts from a tokenizer compiled into finite-state transducers. No shuffle is required."""

from pyspark.sql import DataFrame

from trackframe.llm.frames import with_kernel_columns, sanitize_text
from trackframe.llm.vocabularies import read_byte_pairs


def count_tokens(
    docs_df: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the byte-level BPE token count of each full text, matching the tokenizers library.

    The pre-tokenizer pattern and the merges are each compiled into a deterministic transducer; the merge transducer's
    transitions store the number of tokens they emit. Both run on all chunks of a block at once, and a parallel prefix
    scan composes the chunks' state maps. Token ids are never materialized.

    Null or empty text has 0 tokens, and a special token in the text counts as 1. Very long texts are processed in
    parts, with the same result. Rows are processed independently, so duplicates get the same count and empty input
    produces empty output.
    """
    return with_kernel_columns(
        docs_df,
        sanitize_text(text_col),
        read_byte_pairs(tokenizer_path).count,
        "n_tokens long",
    )
