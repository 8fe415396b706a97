"""Shared sample corpus and tokenizer fixtures for the corpus tests."""

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from wardlens.llm.queries import BYTE_VOCABULARY
from wardlens.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tiny_texts(tiny_dir):
    table = pq.read_table(f"{tiny_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def quality_labels(sample_dir):
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


@pytest.fixture(scope="session")
def byte_vocabulary():
    return resolve_tokenizer_path(BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def byte_ids(byte_vocabulary):
    """Return a function that encodes a full text to token ids with the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
