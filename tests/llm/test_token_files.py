"""Tests for Elias-Fano sequences and the token files they index."""

import io
import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    random_prose,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.elias_fano import EliasFano
from wardlens.llm.token_files import TokenShard, read_token_files, write_token_files


def expected_rows(texts, byte_ids, end_id):
    rows, start = [], 0
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array([*byte_ids(text), end_id], "<u4")
        rows.append((doc_id, start, len(token_ids), token_ids.tobytes()))
        start += len(token_ids)
    return rows


def read_token_rows(spark, path):
    return sorted(map(tuple, read_token_files(spark, path).collect()))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1), max_size=400).map(sorted)
)
def test_sorted_sequence_round_trips(values):
    sequence = EliasFano.read(io.BytesIO(EliasFano.of(values).to_bytes()))
    assert sequence.take(np.arange(len(values))[::-1]).tolist() == values[::-1]


def test_bits_per_offset_are_close_to_log2_of_mean_gap():
    gaps = np.random.default_rng(0).geometric(1 / 1000, 50_000)
    gaps[777] = 10**7
    sequence = EliasFano.of(np.cumsum(gaps))
    np.testing.assert_array_equal(sequence.take(np.arange(len(gaps))), np.cumsum(gaps))
    assert 8 * len(sequence.to_bytes()) / len(gaps) < np.log2(gaps.mean()) + 2.5


def test_rejects_decreasing_values_and_out_of_range_indices():
    with pytest.raises(ValueError):
        EliasFano.of([2, 1])
    with pytest.raises(IndexError):
        EliasFano.of([1, 2]).take([2])


@pytest.mark.parametrize(("end_id", "id_type"), [(0, "<u2"), (70_000, "<u4")])
def test_edge_case_and_long_texts_round_trip_across_shards(
    spark, byte_vocabulary, byte_ids, tmp_path, end_id, id_type
):
    rng = random.Random(0)
    store_dir = f"{tmp_path}/a store 100%"
    texts = numbered(
        [*EDGE_CASE_TEXTS, *(random_prose(rng, n) for n in [*range(40), 500_000])]
    )
    texts |= {-(2**63): "first", 2**63 - 1: "last"}
    docs_df = documents(spark, texts)
    expected = expected_rows(texts, byte_ids, end_id)
    manifest_df = write_token_files(
        docs_df, store_dir, byte_vocabulary, end_id=end_id, shard_tokens=300
    )
    assert read_token_rows(spark, store_dir) == expected

    shards = manifest_df.orderBy("start").collect()
    shard_arrays = [
        np.fromfile(f"{store_dir}/shards/{row.shard}.ids", id_type) for row in shards
    ]
    assert len(shard_arrays) > 3
    assert np.concatenate(shard_arrays).astype("<u4").tobytes() == b"".join(
        row[3] for row in expected
    )
    shard = TokenShard(store_dir, shards[-1].shard)
    assert shard.document(2**63 - 1).tolist() == [*byte_ids("last"), end_id]
    with pytest.raises(KeyError):
        shard.document(2**63 - 2)


def test_write_overwrites_existing_store(spark, byte_vocabulary, byte_ids, tmp_path):
    max_id = 2**63 - 1
    rows = [
        (None, "x"),
        (-max_id, "a b"),
        (-max_id, "a b"),
        (-max_id, "a"),
        (max_id, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    store_dir = str(tmp_path)
    write_token_files(docs_df, store_dir, byte_vocabulary, end_id=0)
    assert read_token_rows(spark, store_dir) == expected_rows(
        {-max_id: "a b", max_id: None}, byte_ids, 0
    )
    write_token_files(documents(spark, []), store_dir, byte_vocabulary, end_id=0)
    assert read_token_rows(spark, store_dir) == []


def test_report_has_expected_offsets_lengths_and_checksums(
    spark, tiny_dir, tiny_texts, byte_ids
):
    expected = [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows(tiny_texts, byte_ids, 0)
    ]
    assert (
        sorted(map(tuple, queries.token_file_round_trip(spark, tiny_dir).collect()))
        == expected
    )
