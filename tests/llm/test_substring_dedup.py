"""Removing repeated runs of words."""

import random

import pytest

from tests.llm.brute_force import (
    duplicate_positions,
    positions_to_spans,
    without,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    random_prose,
    random_overlapping_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_sql
from wardlens.crosscheck import sql_for
from wardlens.llm import queries
from wardlens.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    AnchorScheme,
    drop_repeated_passages,
    remove_repeated_words,
)


def assert_matches_brute_force(spark, texts, window):
    words = {doc_id: tuple(split_words(text)) for doc_id, text in texts.items()}
    found = collect_by_id(remove_repeated_words(documents(spark, texts), window))
    assert found.keys() == texts.keys()
    for doc_id, removed in duplicate_positions(words, window).items():
        row = found[doc_id]
        assert list(map(tuple, row.removed_spans)) == positions_to_spans(removed)
        assert (row.n_words, row.n_removed) == (len(words[doc_id]), len(removed))
        assert split_words(row.text) == without(words[doc_id], removed)
        assert removed or row.text == texts[doc_id]


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_every_cover_reaches_every_difference(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 9, 20, 33])
def test_spliced_and_odd_texts_match_brute_force(spark, window):
    texts = (
        random_overlapping_texts(window, 150, ["a", "b", "é\n"], " ") + EDGE_CASE_TEXTS
    )
    assert_matches_brute_force(spark, numbered(texts), window)


def test_colliding_anchors_change_nothing(spark, monkeypatch):
    find = AnchorScheme.find

    def with_six_bit_hashes(scheme, texts):
        hashes, *rest = find(scheme, texts)
        return hashes % 64, *rest

    with_six_bit_hashes.__name__ = "find"
    monkeypatch.setattr(AnchorScheme, "find", with_six_bit_hashes)
    assert_matches_brute_force(
        spark, numbered(random_overlapping_texts(5, 80, ["a", "b", "c"], " ")), 20
    )


def test_a_hot_passage_and_a_very_long_text(spark, either_join):
    source = random.Random(1)
    passage = random_prose(source, 60)
    long = random_prose(source, 200_000)
    texts = [
        f"{random_prose(source, n % 29)} {passage} {random_prose(source, 9)}"
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark, numbered([*texts, f"{long} {passage} {long[:9000]}"]), 20
    )


def test_the_spaces_around_a_cut_stay_tidy(spark):
    texts = {
        1: "a b c",
        2: "x\ta b\nc\n\ny ",
        3: " a b c\nz",
        4: "z a b c\n",
        5: " a  b c ",
    }
    found = collect_by_id(remove_repeated_words(documents(spark, texts), 3))
    assert [found[n].text for n in texts] == ["a b c", "x\n\ny ", "z", "z\n", ""]


def test_missing_and_repeated_ids_and_clashing_columns(spark):
    rows = [
        (None, "p q r"),
        *[(1, "a b c")] * 2,
        (1, None),
        (2, "p q r a b c"),
        (3, "a b c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    kept = drop_repeated_passages(docs, 3)
    assert kept.columns == docs.columns
    found = collect_by_id(kept)
    assert {doc_id: row.text for doc_id, row in found.items()} == {
        1: "a b c",
        2: "p q r",
    }
    assert set(found[2][2:]) == {"mine"}


def test_an_empty_table(spark):
    assert remove_repeated_words(documents(spark, [])).collect() == []


def test_the_report_agrees_with_sql(spark, tiny_dir):
    expected = run_sql(tiny_dir, sql_for("substring_dedup"))
    assert_same_table(queries.substring_dedup(spark, tiny_dir).toArrow(), expected)
