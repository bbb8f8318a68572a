"""Shared fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from trackframe.llm import queries
from trackframe.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(corpus_dir) -> dict[int, str]:
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist())))


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_path):
    """Return a function that encodes text to reference token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
