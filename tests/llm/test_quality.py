"""Tests for the quality rules and the subword classifier."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.brute_force import word_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_table, run_sql
from wardlens.crosscheck import sql_for
from wardlens.llm import queries
from wardlens.llm.logistic import fit_quality_model, platt_scaling, sigmoid
from wardlens.llm.ngrams import NgramHasher, SampleLimits, sample_labelled_docs
from wardlens.llm.quality_rules import apply_quality_rules, keep_by_rules
from wardlens.llm.subword_classifier import (
    classify,
    fit_subword_classifier,
    keep_by_classifier,
    softmax,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def rules_model(spark, sample_dir):
    return queries.fit_rules_model(spark, sample_dir)


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return queries.fit_classifier_model(spark, sample_dir)


def test_features_include_unigrams_bigrams_and_character_ngrams():
    bags = NgramHasher(2**30, (3,)).bags(pa.array(["éa漢b", "b b", None]))
    assert [len(buckets) for buckets, _ in bags] == [1 + 1 + 4, 1 + 2, 0]
    assert [weights.sum() for _, weights in bags] == pytest.approx([1, 1, 0])


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [(n, "x" * 10) for n in range(100)] + [(0, None), (None, "y")]
    )
    rows = [(n, n % 2) for n in range(60)] + [
        (0, 1),
        (70, None),
        (71, 2),
        (None, 1),
        (500, 1),
    ]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    limits = [SampleLimits(), SampleLimits(rows=7), SampleLimits(text_bytes=125)]
    samples = [
        sample_labelled_docs(docs, labels, "quality", limit).collect()
        for limit in limits
    ]
    assert [len(sample) for sample in samples] == [60, 7, 12]
    assert sum(row.label for row in samples[0]) == 30


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = (rng.random(len(margins)) < sigmoid(0.4 * margins - 1)).astype(int)
    assert platt_scaling(margins, labels) == pytest.approx((0.4, -1), abs=0.06)


def test_stats_match_brute_force_on_edge_case_and_long_texts(spark, rules_model):
    words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        words[:49],
        words,
        words[:39] + words[:13],
        words[:14] + words[:41],
    ]
    long_text = random_prose(random.Random(0), 200_000)
    texts = numbered(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, boundary_cases), long_text]
    )
    for doc_id, row in collect_by_id(
        apply_quality_rules(documents(spark, texts, 2), rules_model)
    ).items():
        assert word_counts(texts[doc_id]).items() <= row.asDict().items()
        assert row.kept == (not row.base_failed and row.probability >= 0.5)


def test_stats_match_sql(spark, tiny_dir):
    stats_df = queries.quality_rules(spark, tiny_dir).drop("kept", "probability")
    assert_same_table(stats_df.toArrow(), run_sql(tiny_dir, sql_for("word_counts")))


def test_rules_model_is_accurate_and_calibrated_on_unseen_texts(
    spark, sample_dir, quality_labels
):
    docs = queries.read_corpus_table(spark, sample_dir)
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    scored = collect_by_id(
        apply_quality_rules(
            docs, fit_quality_model(docs, labels.filter("doc_id % 3 > 0"))
        )
    )
    held_out = [
        (scored[n].probability, label)
        for n, label in quality_labels.items()
        if n % 3 == 0
    ]
    probabilities, true_labels = np.array(held_out).T
    assert np.mean((probabilities >= 0.5) == true_labels) >= 0.95
    assert probabilities.mean() == pytest.approx(true_labels.mean(), abs=0.03)


def test_classifier_is_accurate_on_held_out_texts(spark, sample_dir, quality_labels):
    scored = collect_by_id(queries.quality_scores(spark, sample_dir))
    for doc_id, row in scored.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= 0.3)
    held_out = [n for n in quality_labels if scored[n].held_out]
    assert np.mean([scored[n].predicted == quality_labels[n] for n in held_out]) >= 0.95


def test_model_is_independent_of_held_out_labels_and_partitioning(
    spark, sample_dir, classifier, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped
    )
    labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    docs = queries.read_corpus_table(spark, sample_dir)
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    retrained = queries.fit_classifier_model(spark, str(tmp_path))
    np.testing.assert_array_equal(retrained.embeddings, classifier.embeddings)


def test_score_is_softmax_of_mean_embedding_logits(spark, classifier):
    texts = numbered([*EDGE_CASE_TEXTS, random_prose(random.Random(0), 200_000)])
    for doc_id, row in collect_by_id(
        classify(documents(spark, texts), classifier)
    ).items():
        [(buckets, weights)] = classifier.hasher.bags(
            pa.array([texts[doc_id]], pa.string())
        )
        logits = (
            weights @ classifier.embeddings[buckets] @ classifier.output
            + classifier.biases
        )
        assert row.score == pytest.approx(softmax(logits)[1], abs=1e-4)


@pytest.mark.parametrize("marks", [[], [(1, 1), (2, 1)], [(1, 1), (2, 0)]])
def test_models_fit_with_few_or_no_labels(spark, marks):
    docs = documents(spark, {1: random_prose(random.Random(0), 80), 2: None})
    labels = spark.createDataFrame(marks, LABELS_SCHEMA)
    assert collect_by_id(
        keep_by_rules(docs, fit_quality_model(docs, labels))
    ).keys() == {1}
    assert 1 in collect_by_id(
        keep_by_classifier(docs, fit_subword_classifier(docs, labels))
    )


def test_filters_preserve_duplicate_rows_and_conflicting_columns(
    spark, rules_model, classifier, tiny_texts
):
    good_text = next(
        text for text in tiny_texts.values() if len(text) > 1000 and " the " in text
    )
    # The last text is intentionally garbled.
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, good_text.replace(" ", "$$$ ")),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    for filter_fn, model in [
        (keep_by_rules, rules_model),
        (keep_by_classifier, classifier),
    ]:
        filtered_df = filter_fn(docs, model)
        assert filtered_df.columns == docs.columns
        assert sorted(map(str, filtered_df.collect())) == sorted(
            str(row) for row in docs.collect() if row.doc_id != 2
        )
        assert filter_fn(documents(spark, []), model).collect() == []
