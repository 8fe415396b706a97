"""Tests for SimHash fingerprints, the grid join and the resulting connected components."""

import random

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    numbered,
    random_prose,
    with_conflicting_columns,
)
from wardlens.llm import queries
from wardlens.llm.components import EDGES_SCHEMA, connected_components
from wardlens.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
    with_fingerprints,
)
from wardlens.session import settings


def flip_random_bits(rng, fingerprint, n_bits):
    return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


def assert_groups_match(spark, fingerprints, max_distance, **options):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    actual = collect_by_id(group_fingerprints(df, max_distance, **options))
    expected = brute_force.components(dict(enumerate(fingerprints)), max_distance)
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == expected


def test_fingerprints_match_brute_force_on_edge_case_and_long_texts(spark):
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            "a b c d e",
            random_prose(random.Random(0), 20_000),
            "y" * 2_000_000,
        ]
    )
    for doc_id, row in collect_by_id(
        with_fingerprints(documents(spark, texts))
    ).items():
        assert row.fingerprint % 2**64 == brute_force.fingerprint(texts[doc_id])


@pytest.mark.parametrize("max_distance", [0, 4, 7])
def test_pairs_at_and_above_hamming_distance_threshold(spark, max_distance):
    rng = random.Random(max_distance)
    originals = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(700))]
    variants = [
        flip_random_bits(rng, fp, max_distance + (n % 5 == 0))
        for n, fp in enumerate(originals)
    ]
    assert_groups_match(spark, originals + variants, max_distance)


def test_skewed_cells_do_not_drop_edges(spark, either_join):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    cluster = [flip_random_bits(rng, centre, 6) for _ in range(200)]
    assert_groups_match(
        spark,
        cluster + [flip_random_bits(rng, fp, 4) for fp in cluster],
        4,
        tile_rows=8,
    )


def test_long_chains_converge_to_min_node_across_small_batches(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(10_000), 300)
    chains = [nodes[:200], sorted(nodes[200:])]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = connected_components(
            spark.createDataFrame(edges + edges[:5], EDGES_SCHEMA)
        ).collect()
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (5, None),
        (3, " "),
        (7, "a b"),
        (7, "a b"),
        (9, "A  B"),
        (None, "a b"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    groups = [
        (row.doc_id, row.component_id)
        for row in find_near_duplicate_groups(docs).collect()
    ]
    expected = [(5, 3), (3, 3), (7, 7), (7, 7), (9, 7), (None, 7), (None, None)]
    assert sorted(groups, key=str) == sorted(expected, key=str)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert {n: row.fingerprint for n, row in collect_by_id(deduped_df).items()} == {
        3: "mine",
        7: "mine",
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, tiny_dir, tiny_texts):
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in tiny_texts.items()
    }
    labels = brute_force.components(fingerprints, 4)
    expected = {
        (doc_id, f"{value:016x}", labels[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert (
        set(map(tuple, collect_by_id(queries.simhash_groups(spark, tiny_dir)).values()))
        == expected
    )
