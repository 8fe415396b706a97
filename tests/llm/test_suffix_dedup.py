"""Tests for the run-length index and byte-level substring deduplication."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import duplicate_positions, positions_to_spans, without
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    random_prose,
    random_overlapping_texts,
    with_conflicting_columns,
)
from wardlens.llm import queries, suffix_dedup
from wardlens.llm.run_length_index import RunLengthIndex, build_suffix_array
from wardlens.llm.suffix_dedup import remove_repeated_bytes
from wardlens.llm.texts import Texts

BLOCKS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes), min_size=1
)


def encode_utf8(texts):
    return {doc_id: (text or "").encode() for doc_id, text in texts.items()}


def assert_matches_brute_force(spark, texts, window, **options):
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, texts), window, **options)
    )
    assert actual.keys() == texts.keys()
    encoded = encode_utf8(texts)
    for doc_id, removed in duplicate_positions(encoded, window).items():
        assert list(map(tuple, actual[doc_id].removed_spans)) == positions_to_spans(
            removed
        )
        assert actual[doc_id].kept == bytes(without(encoded[doc_id], removed))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None, database=None)
@given(BLOCKS)
def test_matching_statistics_equal_lcp_with_previous_suffix(block):
    lengths, sources = RunLengthIndex.of(
        Texts.of(pa.array(block))
    ).matching_statistics()
    symbols = [symbol for text in block for symbol in (*text, -1)]
    suffixes = [text[start:] for text in block for start in range(len(text) + 1)]
    suffix_array = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    for prev_pos, pos in zip(suffix_array, suffix_array[1:]):
        assert lengths[pos] == len(commonprefix([suffixes[prev_pos], suffixes[pos]]))
        assert not lengths[pos] or sources[pos] == prev_pos


def test_duplicate_texts_add_at_most_two_index_runs():
    text = random_prose(random.Random(0), 100)
    single_index, repeated_index = (
        RunLengthIndex.of(Texts.of(pa.array([text] * n))) for n in (1, 50)
    )
    assert len(repeated_index.run_rows) <= len(single_index.run_rows) + 2


@pytest.mark.parametrize(
    ("window", "options"),
    [(1, {}), (20, {}), (20, {"max_pieces": 3}), (12, {"anchor_bytes": 12}), (100, {})],
)
def test_overlapping_and_edge_case_texts_match_brute_force(spark, window, options):
    parts = ["a", "b", "é"] if window < 100 else ["abcde", "abcd", "é漢"]
    texts = random_overlapping_texts(window, 150, parts, "") + EDGE_CASE_TEXTS
    assert_matches_brute_force(spark, numbered(texts), window, **options)


def test_handles_skewed_passage_and_very_long_text(spark, either_join):
    rng = random.Random(1)
    passage = random_prose(rng, 60)
    long_text = random_prose(rng, 45_000)
    texts = [
        f"{random_prose(rng, n % 29)} {passage} {random_prose(rng, 9)}"
        for n in range(300)
    ]
    texts += [f"{long_text} {passage} {long_text[:9000]}", long_text[120_000:270_000]]
    assert_matches_brute_force(spark, numbered(texts), 100, max_pieces=200)


def test_handles_anchors_split_across_indexes(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_BLOCK_BYTES", 256)
    texts = random_overlapping_texts(2, 150, ["a", "b"], "")
    assert_matches_brute_force(spark, numbered(texts), 14, anchor_bytes=2, max_pieces=1)


def test_matches_do_not_cross_documents(spark):
    actual = collect_by_id(
        remove_repeated_bytes(documents(spark, {1: "abc", 2: "def", 3: "bcde"}, 1), 4)
    )
    assert actual[3].kept == b"bcde"


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(None, "pqr"), (1, "abc"), (1, "abc"), (1, None), (2, "pqrabc")]
    actual = collect_by_id(
        remove_repeated_bytes(with_conflicting_columns(documents(spark, rows)), 3)
    )
    assert {doc_id: row.kept for doc_id, row in actual.items()} == {
        1: b"abc",
        2: b"pqr",
    }
    assert actual[2].rest == actual[2].position == actual[2]["a.b"] == "mine"


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir, tiny_texts):
    actual = collect_by_id(queries.suffix_dedup(spark, tiny_dir))
    encoded = encode_utf8(tiny_texts)
    for doc_id, removed in duplicate_positions(encoded, 100).items():
        digest = hashlib.sha256(bytes(without(encoded[doc_id], removed))).hexdigest()
        expected = (
            doc_id,
            len(encoded[doc_id]),
            len(removed),
            len(positions_to_spans(removed)),
            digest,
        )
        assert tuple(actual[doc_id]) == expected
