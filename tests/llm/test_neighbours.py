"""Tests for approximate nearest neighbour search against an exhaustive search."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from wardlens.llm import neighbours, queries
from wardlens.llm.multiprobe import IndexSettings, perturbations
from wardlens.llm.neighbours import measure_recall, nearest_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def recall(result_df, vectors, query_ids, k):
    """Validate the result's ranking and scores, and return recall@k."""
    results_by_query, hits = defaultdict(list), 0
    for row in sorted(result_df.collect()):
        results_by_query[row.query_id].append((-row.score, row.vec_id))
        assert row.rank == len(results_by_query[row.query_id])
    assert results_by_query.keys() == set(query_ids)
    for query_id, actual in results_by_query.items():
        scores = np.cumsum(vectors.astype(float) * vectors[query_id], axis=1)[:, -1]
        exact = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)
        assert (
            actual == sorted(set(actual))
            and len(actual) == k
            and set(actual) <= set(exact)
        )
        hits += len(set(actual) & set(exact[:k]))
    return hits / (k * len(results_by_query))


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTORS_SCHEMA)


def test_probes_start_at_query_bucket_and_cross_nearest_boundaries_first():
    masks = perturbations(3, 100)
    assert len({tuple(row) for row in masks}) == len(masks) == 3**3
    assert [np.flatnonzero(row).tolist() for row in masks[:5]] == [
        [],
        [0],
        [1],
        [0, 1],
        [2],
    ]
    assert not (masks & masks[:, ::-1]).any()


@pytest.mark.parametrize("shape", ["uneven norms", "clusters", "one hot vector"])
def test_recall_on_queries_not_used_for_tuning(spark, shape, monkeypatch):
    monkeypatch.setattr(neighbours, "_HELD_HITS", 1000)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 16))
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (2000, 1))
    elif shape == "clusters":
        vectors = 0.1 * vectors + rng.normal(size=(40, 16))[rng.integers(40, size=2000)]
        vectors[0] = rng.normal(size=16)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    else:
        vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32)
    df = table(spark, vectors)
    settings = IndexSettings(sample_queries=60)
    result_df = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), settings=settings, tile_rows=64
    )
    assert recall(result_df, vectors, range(0, 2000, 10), 20) >= 0.9


def test_duplicate_vectors_break_ties_by_lowest_id_excluding_query(spark):
    vectors = np.tile(np.eye(3, dtype=np.float32), (200, 1))
    df = table(spark, vectors)
    assert recall(nearest_neighbours(df, df, 5), vectors, range(600), 5) == 1


def test_duplicate_vectors_are_limited_before_shuffle(spark, capsys):
    limited_df = neighbours._limit_duplicate_vectors(table(spark, np.ones((500, 2))), 5)
    limited_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("Exchange") < plan.index("row_number(), 6, Partial")
    assert sorted(row.vec_id for row in limited_df.collect()) == list(range(6))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    nan, infinity = float("nan"), float("inf")
    valid = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -infinity]]
    df = spark.createDataFrame(
        [*valid, *enumerate(invalid, 10), (None, [9.0, 9.0])], VECTORS_SCHEMA
    )
    df = with_conflicting_columns(df)
    actual = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10")).collect()
    assert sorted(map(tuple, actual)) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_no_candidates_or_queries_returns_no_rows(spark):
    single = table(spark, np.ones((1, 3)))
    empty = spark.createDataFrame([], VECTORS_SCHEMA)
    for vector_df, query_df in [
        (single, single),
        (empty, single),
        (single, empty),
        (empty, empty),
    ]:
        assert nearest_neighbours(vector_df, query_df).collect() == []


def test_report_meets_recall_target(spark, sample_dir):
    embeddings = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    vectors = np.array(embeddings["embedding"].to_pylist(), np.float32)
    result_df = queries.embedding_neighbours(spark, sample_dir)
    df = queries.read_corpus_table(spark, sample_dir, "embeddings")
    measured_recall = measure_recall(result_df, df, df.filter("vec_id % 20 = 0"))
    assert (
        measured_recall
        == recall(result_df, vectors, range(0, len(vectors), 20), 20)
        >= 0.9
    )
