"""Tests for the pipeline stages that turn raw documents into training sequences."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.brute_force import word_counts, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from wardlens.llm.documents import stored

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_texts(tiny_texts):
    """Return clean English sample texts that share no word 8-grams."""
    selected, seen = [], set()
    for text in tiny_texts.values():
        words, stats = split_words(text), word_counts(text)
        ngrams = {tuple(words[i : i + 8]) for i in range(len(words))}
        is_clean = not stats["n_symbols"] and stats["n_repeat_words"] < 20
        if is_clean and words.count("the") > 10 and not ngrams & seen:
            selected.append(text)
            seen |= ngrams
    return selected[:4]


def test_stages_remove_injected_noise_and_duplicates(
    spark, sample_dir, clean_texts, byte_ids
):
    first, second, third, fourth = clean_texts
    passage = " ".join(split_words(first)[10:70])
    # Texts 6 and 7 are intentionally garbled.
    injected = [
        first.replace(" ", "  "),
        f"{third} {passage}",
        second.replace(" ", "### "),
        "ha",
    ]
    texts = dict(enumerate([first, second, fourth, first, *injected]))
    docs = spark.createDataFrame(
        [(n, t, "en", None, len(t)) for n, t in texts.items()], DOCUMENTS_SCHEMA
    )
    ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stored(stage(spark, docs, sample_dir))
        assert result.dtypes == docs.dtypes
        ids_per_stage.append(sorted(collect_by_id(docs := result)))
    assert ids_per_stage == [
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 3, 4, 5],
        [0, 1, 2, 5],
        [0, 1, 2, 5],
    ]

    expected = {0: first, 1: second, 2: fourth, 5: third}
    sequences = sorted(corpus_pipeline.packing(spark, docs, sample_dir).collect())
    for doc_id, row in collect_by_id(docs).items():
        assert (row.text, row.n_chars) == (expected[doc_id], len(expected[doc_id]))
        data = b"".join(seq.ids for seq in sequences if seq.doc_id == doc_id)
        assert np.frombuffer(data, "<u4").tolist() == [*byte_ids(row.text), 1]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(
    spark, tiny_dir, clean_texts, name, stage
):
    texts = [
        (0, clean_texts[0]),
        (0, clean_texts[0]),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, 1),
    ]
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA))
    result = stage(spark, docs, tiny_dir)
    assert name == "packing" or result.dtypes == docs.dtypes
    assert 0 in {row.doc_id for row in result.collect()}
    assert stage(spark, docs.limit(0), tiny_dir).collect() == []


def test_end_to_end_run_packs_most_documents_without_gaps(spark, tiny_dir, tiny_texts):
    sequences = corpus_pipeline.run(spark, tiny_dir).drop("ids").collect()
    assert sorted(seq.sequence_id for seq in sequences) == list(range(len(sequences)))
    token_counts = {seq.doc_id: seq.doc_tokens for seq in sequences}
    assert sum(token_counts.values()) == sum(seq.length for seq in sequences)
    assert 0.6 * len(tiny_texts) < len(token_counts) < 0.9 * len(tiny_texts)
