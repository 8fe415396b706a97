"""Tests for segment-tree BPE merging, and for encoding and decoding against ``tokenizers``."""

import hashlib
import json
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    random_prose,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.bpe import BpeCodec, decode_ids, encode_texts
from wardlens.llm.merge_tree import (
    TOMBSTONE,
    MergeRules,
    merge_words_vectorized,
    merge_word,
)
from wardlens.llm.tokens import LibraryEncoder, resolve_tokenizer_path

VOCABULARIES = pytest.mark.parametrize(
    "name", [queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "\u00a0", "'s", "é", "\u0301", "Σ", "<|endoftext|>"]
)
TEXTS = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=6)).map("".join), max_size=6
)
PAIRS = st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True)


@cache
def tools(name):
    config_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return (
        Tokenizer.from_str(config_json),
        BpeCodec(config_json),
        LibraryEncoder(config_json),
    )


def library_round_trip(name, text):
    ids = tools(name)[0].encode(text or "", add_special_tokens=False).ids
    return ids, tools(name)[0].decode(ids, skip_special_tokens=False)


@settings(deadline=None, database=None)
@given(PAIRS, st.lists(st.integers(0, 2), max_size=16))
def test_scalar_and_vectorized_merges_pick_leftmost_lowest_rank_pair(pairs, word):
    rules = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    expected = list(word)
    while candidates := [
        (*rules[pair], pos)
        for pos, pair in enumerate(zip(expected, expected[1:]))
        if pair in rules
    ]:
        _, merged, pos = min(candidates)
        expected[pos : pos + 2] = [merged]
    padded = np.array([word + [TOMBSTONE] * (16 - len(word))])
    for symbols in (
        merge_word(word, MergeRules(rules)),
        merge_words_vectorized(padded, MergeRules(rules))[0],
    ):
        assert [symbol for symbol in symbols if symbol != TOMBSTONE] == expected


@VOCABULARIES
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_round_trip_matches_library_on_arbitrary_texts(name, texts):
    _, codec, encoder = tools(name)
    column = pa.array(texts, pa.string())
    expected = [library_round_trip(name, t) for t in texts]
    ids = codec.id_lists(column)
    assert list(zip(ids.to_pylist(), codec.decode(ids).to_pylist())) == expected
    assert encoder.documents(column, 7)[0].tolist() == [
        n for seq, _ in expected for n in (*seq, 7)
    ]


@VOCABULARIES
def test_round_trip_matches_library_on_edge_case_and_long_texts(spark, name):
    long_text = random_prose(random.Random(0), 400_000)
    texts = numbered([*EDGE_CASE_TEXTS, long_text, long_text[:60_000].replace(" ", "")])
    actual = collect_by_id(
        encode_texts(
            documents(spark, texts), resolve_tokenizer_path(name), round_trip=True
        )
    )
    for doc_id, text in texts.items():
        assert (actual[doc_id].ids, actual[doc_id].decoded) == library_round_trip(
            name, text
        )


def test_text_is_not_split_when_pre_tokens_span_spaces():
    config = json.loads(tools(queries.BYTE_VOCABULARY)[0].to_str())
    config["pre_tokenizer"] |= {"add_prefix_space": True, "use_regex": False}
    config_json = json.dumps(config)
    text = "one two\nthree  four"
    expected = Tokenizer.from_str(config_json).encode(text).ids
    assert BpeCodec(config_json).id_lists(pa.array([text])).to_pylist() == [expected]


def test_rejects_unsupported_options():
    config = json.loads(tools(queries.BYTE_VOCABULARY)[0].to_str())
    config["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        BpeCodec(json.dumps(config))


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, byte_vocabulary, byte_ids
):
    id_lists = [None, [], [None, -1, 10**6, *byte_ids("hi")], byte_ids("漢")[:1]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "doc_id long, ids array<int>")
    actual = collect_by_id(decode_ids(df, byte_vocabulary))
    assert [actual[n].decoded for n in range(4)] == ["", "", "hi", "\ufffd"]


def test_encodes_every_row_and_preserves_other_columns(
    spark, byte_vocabulary, byte_ids
):
    docs = with_conflicting_columns(
        documents(spark, [(1, "hi"), (1, "hi"), (None, "hi")])
    )
    rows = encode_texts(docs, byte_vocabulary).collect()
    assert [(row.ids, row["a.b"]) for row in rows] == [(byte_ids("hi"), "mine")] * 3
    assert encode_texts(documents(spark, []), byte_vocabulary).collect() == []


def test_report_digests_match_library(spark, tiny_dir, tiny_texts):
    actual = collect_by_id(queries.bpe_round_trip(spark, tiny_dir))
    for doc_id, text in tiny_texts.items():
        ids, decoded = library_round_trip(queries.WORD_VOCABULARY, text)
        hash_inputs = " ".join(map(str, ids)), decoded
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        assert tuple(actual[doc_id]) == (doc_id, len(ids), *digests)
