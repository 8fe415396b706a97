"""Tests for splitting documents into sequences with power-of-two lengths."""

import random
import zlib

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    random_prose,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.packing import pack_documents, write_length_buckets
from wardlens.session import settings


def expected_sequences(ids_by_doc, max_length):
    chunks = []
    for doc_id, ids in ids_by_doc.items():
        start = 0
        while start < len(ids):
            length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
            data = np.array(ids[start : start + length], "<u4").tobytes()
            chunks.append((doc_id, start, length, len(ids), data))
            start += length
    chunks.sort(key=lambda chunk: (-chunk[2], chunk[:2]))
    return [(sequence_id, *chunk) for sequence_id, chunk in enumerate(chunks)]


def test_edge_case_and_long_texts_across_partitions(
    spark, byte_vocabulary, byte_ids, either_join
):
    rng = random.Random(0)
    texts = numbered(
        [*EDGE_CASE_TEXTS, *(random_prose(rng, n) for n in [*range(40), 100_000])]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        docs = documents(spark, texts)
        sequences = pack_documents(docs, byte_vocabulary, end_id=1, max_length=32)
    expected = expected_sequences(
        {n: [*byte_ids(text), 1] for n, text in texts.items()}, 32
    )
    assert sorted(map(tuple, sequences.collect())) == expected


def test_null_and_duplicate_ids_and_conflicting_columns(
    spark, byte_vocabulary, byte_ids, tmp_path
):
    docs = with_conflicting_columns(
        documents(spark, [(None, "x"), (1, "a b"), (1, "a b"), (1, "a")])
    )
    sequences = pack_documents(docs, byte_vocabulary, end_id=9)
    expected = expected_sequences({1: [*byte_ids("a b"), 9]}, 2048)
    assert sorted(map(tuple, sequences.collect())) == expected
    write_length_buckets(sequences, str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("*/length=*")) == [
        "length=1",
        "length=2",
    ]


def test_accepts_empty_input_and_rejects_invalid_max_length(spark, byte_vocabulary):
    assert (
        pack_documents(documents(spark, []), byte_vocabulary, end_id=1).collect() == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), byte_vocabulary, end_id=1, max_length=100)


def test_report_matches_expected_sequences(spark, tiny_dir, tiny_texts, byte_ids):
    ids = {doc_id: [*byte_ids(text), 1] for doc_id, text in tiny_texts.items()}
    expected = [
        (doc_id, start, length, zlib.crc32(data), doc_tokens, sequence_id, 0)
        for sequence_id, doc_id, start, length, doc_tokens, data in expected_sequences(
            ids, 2048
        )
    ]
    assert sorted(
        map(tuple, queries.packed_pieces(spark, tiny_dir).collect())
    ) == sorted(expected)
