"""Approximate nearest neighbours by inner product, using multi-probe LSH and exact reranking.

Each vector is assigned to one bucket per table, and each query to the buckets it probes. Tasks
score a bucket's queries against its vectors, then each query's top-k hits are merged across tables.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    exists,
    explode,
    forall,
    lit,
    posexplode,
    size,
    sqrt,
    try_divide,
    xxhash64,
)

from wardlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    is_run_start,
)
from wardlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    flatten_lists,
    rebatch_by_key,
    with_computed_columns,
)
from wardlens.llm.cells import find_skewed_cells, repartition_by_tile, tile_bounds
from wardlens.llm.documents import stored
from wardlens.llm.multiprobe import HashFamily, IndexSettings, tune_family
from wardlens.operators.bounded import create_small_df

NEIGHBOURS_SCHEMA = "query_id: bigint, rank: int, vec_id: bigint, score: double"

# Query ids, vector ids and scores.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]
# Ids and a matrix with the corresponding vector in each row.
Block = tuple[np.ndarray, np.ndarray]

_CANDIDATES_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_HELD_HITS = 2**19
_MAX_BLOCK_ELEMENTS = 2**18
_MAX_BLOCK_ROWS = 1024


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    """Drop null ids and invalid or zero vectors, then deduplicate by id, keeping the max vector."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    if vectors.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_vectors
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Duplicates have the same buckets and scores, ties go to the smaller id, and a query excludes
    only its own id, so no other duplicate can reach the top ``k``. Up to its window group limit
    of 1,000, Spark prunes heavily duplicated vectors in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        vectors.withColumn("place", row_number)
        .filter(col("place") <= k + 1)
        .drop("place")
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values.to_numpy()
    return matrix


def _to_block(rows: pa.RecordBatch, dimensions: int) -> Block:
    return rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], dimensions)


def _row_slices(rows: pa.Array | pa.RecordBatch) -> Iterator[slice]:
    return (
        slice(start, start + _MAX_BLOCK_ROWS)
        for start in range(0, len(rows), _MAX_BLOCK_ROWS)
    )


def _top_k_in_block(queries: Block, vectors: Block, k: int) -> Iterator[Hits]:
    """Yield the top ``k`` vectors for each query, including ties and excluding self-matches.

    Rounding in a matrix product varies by position, so it is only used to select candidates. Final
    scores are summed in component order so that identical vectors tie exactly.
    """
    (query_ids, left), (vec_ids, right) = queries, vectors
    is_not_self = query_ids[:, None] != vec_ids
    approx_scores = np.where(is_not_self, left @ right.T, -np.inf)
    kth = max(len(vec_ids) - k, 0)
    tolerance = 4 * np.finfo(float).eps * left.shape[1] * np.abs(right).max()
    cutoffs = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance * np.abs(
        left
    ).sum(axis=1)
    all_rows, all_columns = np.nonzero(
        is_not_self & (approx_scores >= cutoffs[:, None])
    )
    step = max(_MAX_BLOCK_ELEMENTS // left.shape[1], 1)
    for start in range(0, len(all_rows), step):
        rows = all_rows[start : start + step]
        columns = all_columns[start : start + step]
        scores = np.cumsum(left[rows] * right[columns], axis=1)[:, -1].copy()
        yield query_ids[rows], vec_ids[columns], scores


def _top_k_hits(chunks: list[Hits], k: int) -> Hits:
    """Deduplicate hits and return the top ``k`` for each query, in rank order."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*chunks))
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[is_run_start(query_ids[order]) | is_run_start(vec_ids[order])]
    order = order[concat_ranges(0, np.diff(run_offsets(query_ids[order]))) < k]
    return query_ids[order], vec_ids[order], scores[order]


def _hits_to_lists(hits: Hits, offsets: np.ndarray) -> Columns:
    query_ids, *values = hits
    return query_ids[offsets[:-1]], *(
        pa.LargeListArray.from_arrays(offsets, v) for v in values
    )


def _reduce_to_candidates(hits: Iterable[Hits], k: int) -> Iterator[Columns]:
    """Reduce hits to top-k candidate lists. Input sorted by query yields one list per query."""
    buffer, num_buffered = [], 0
    for chunk in hits:
        buffer.append(chunk)
        num_buffered += len(chunk[0])
        if num_buffered >= _HELD_HITS:
            top_hits = _top_k_hits(buffer, k)
            # Keep the last query buffered, as its hits may continue in the next chunk.
            offsets = run_offsets(top_hits[0])[:-1]
            yield _hits_to_lists(top_hits, offsets)
            buffer = [tuple(values[offsets[-1] :] for values in top_hits)]
            num_buffered = len(top_hits[0]) - offsets[-1]
    if num_buffered:
        top_hits = _top_k_hits(buffer, k)
        yield _hits_to_lists(top_hits, run_offsets(top_hits[0]))


def _explode_candidates(batches: Batches) -> Iterator[Hits]:
    for batch in batches:
        vec_ids, counts = flatten_lists(batch["vec_ids"])
        query_ids = batch["query_id"].to_numpy().repeat(counts)
        yield query_ids, vec_ids.to_numpy(), batch["scores"].flatten().to_numpy()


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-task candidate lists into ranked rows matching ``NEIGHBOURS_SCHEMA``."""
    merged = map_batches(
        candidates.repartition("query_id").sortWithinPartitions("query_id"),
        lambda batches: _reduce_to_candidates(_explode_candidates(batches), k),
        _CANDIDATES_SCHEMA,
    )
    hits = merged.select("query_id", posexplode(arrays_zip("vec_ids", "scores")))
    return hits.selectExpr(
        "query_id", "pos + 1 rank", "col.vec_ids vec_id", "col.scores score"
    )


def _brute_force_search(vectors: DataFrame, queries: Block, k: int) -> DataFrame:
    """Find the exact neighbours of a small set of queries in one scan of all vectors."""

    def search(batches: Batches) -> Iterator[Hits]:
        for batch in batches:
            for rows in _row_slices(batch):
                yield from _top_k_in_block(
                    queries, _to_block(batch[rows], queries[1].shape[1]), k
                )

    return _rank_candidates(
        map_batches(
            vectors,
            lambda rows: _reduce_to_candidates(search(rows), k),
            _CANDIDATES_SCHEMA,
        ),
        k,
    )


def _sample_queries(
    vectors: DataFrame, queries: DataFrame, count: int, seed: int
) -> Block:
    """Sample up to ``count`` queries, sorted by id and zero-padded to the longest vector."""
    all_embeddings = vectors.select("embedding").union(queries.select("embedding"))
    dimensions = all_embeddings.agg(F.max(size("embedding"))).first()[0] or 1
    sample = queries.orderBy(xxhash64("vec_id", lit(seed))).limit(count).toArrow()
    ids, embeddings = (
        column.combine_chunks() for column in sample.sort_by("vec_id").columns
    )
    return ids.to_numpy(), _to_matrix(embeddings, dimensions)


def _fit_hash_family(
    vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings
) -> HashFamily | None:
    """Tune a hash family on sampled queries' exact neighbours, or return None if there are none."""
    ids, matrix = _sample_queries(
        vectors, queries, settings.sample_queries, settings.seed
    )
    # Small enough to broadcast: at most k rows per sampled query.
    ground_truth = broadcast(stored(_brute_force_search(vectors, (ids, matrix), k)))
    pairs = (
        vectors.join(ground_truth, "vec_id").select("query_id", "embedding").toArrow()
    )
    if not len(pairs):
        return None
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_norm = vectors.agg(sqrt(F.max(squared_norm))).first()[0]
    query_matrix = matrix[np.searchsorted(ids, pairs["query_id"].to_numpy())]
    neighbour_matrix = _to_matrix(pairs["embedding"].combine_chunks(), matrix.shape[1])
    return tune_family(query_matrix, neighbour_matrix, max_norm, settings)


def _assign_buckets(
    vectors: DataFrame, family: HashFamily, *, as_queries: bool
) -> DataFrame:
    hash_fn = family.probed_buckets if as_queries else family.buckets

    def compute_buckets(embedding: pa.Array) -> Columns:
        keys = hash_fn(_to_matrix(embedding, family.dimensions)).reshape(
            len(embedding), -1
        )
        offsets = lengths_to_offsets(np.full(len(keys), keys.shape[1]))
        return [pa.LargeListArray.from_arrays(offsets, keys.ravel())]

    hashed = with_computed_columns(
        vectors, ["embedding"], compute_buckets, "cells array<long>", _row_slices
    )
    cell = explode("cells").alias("cell")
    is_query = lit(as_queries).alias("is_visitor")
    return hashed.select(cell, is_query, "vec_id", "embedding")


def _search_tiles(dimensions: int, k: int, batches: Batches) -> Iterator[Hits]:
    for batch in rebatch_by_key(batches, "tile"):
        ids, matrix = _to_block(batch, dimensions)
        for start, query_start, end in zip(*tile_bounds(batch)):
            queries = ids[query_start:end], matrix[query_start:end]
            yield from _top_k_in_block(
                queries, (ids[start:query_start], matrix[start:query_start]), k
            )


def _search(
    vectors: DataFrame, queries: DataFrame, family: HashFamily, k: int, tile_rows: int
) -> DataFrame:
    """Search the index, retrying with larger buckets for queries with fewer than ``k`` results."""
    rows = _assign_buckets(vectors, family, as_queries=False)
    rows = rows.union(_assign_buckets(queries, family, as_queries=True))
    tiles = repartition_by_tile(rows, find_skewed_cells(rows, tile_rows), "vec_id")
    search = partial(_search_tiles, family.dimensions, k)
    candidates = map_batches(
        tiles,
        lambda batches: _reduce_to_candidates(search(batches), k),
        _CANDIDATES_SCHEMA,
    )
    results = stored(_rank_candidates(candidates, k))
    completed_ids = results.filter(col("rank") == k).select("query_id")
    retry_queries = queries.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
    if not family.hashes or retry_queries.isEmpty():
        return results
    retry_results = _search(
        vectors,
        stored(retry_queries),
        family.with_hashes(family.hashes // 3),
        k,
        tile_rows,
    )
    return results.join(completed_ids, "query_id", "left_semi").union(retry_results)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    settings: IndexSettings = IndexSettings(),
    tile_rows: int = 1024,
) -> DataFrame:
    """Return the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result matches
    ``NEIGHBOURS_SCHEMA``, with exact double-precision scores, ranks starting at 1 and ties broken
    by the smaller id. A query never matches the vector with its own id. Every distinct vector is
    indexed, with duplicates limited to the ids that can reach the top ``k``. Buckets with more
    than ``tile_rows`` vectors or queries are split into tiles and still searched in full.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null,
    infinite or NaN component. Duplicate ids keep the maximum vector. Shorter vectors are
    zero-padded. The result is empty if there are no queries or no candidates.
    """
    vectors = stored(_limit_duplicate_vectors(_clean_vectors(vectors), k))
    queries = _clean_vectors(queries)
    family = _fit_hash_family(vectors, queries, k, settings)
    if family is None:
        return create_small_df(vectors.sparkSession, [], NEIGHBOURS_SCHEMA)
    return _search(vectors, queries, family, k, tile_rows)


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    sample_queries: int = 500,
) -> float | None:
    """Estimate the recall@k of ``results`` against a brute-force search on sampled queries.

    The sample is independent of the one used for tuning. Returns None if it has no true neighbours.
    """
    vectors = _clean_vectors(vectors)
    join_keys = ["query_id", "vec_id"]
    sample = _sample_queries(vectors, _clean_vectors(queries), sample_queries, seed=-1)
    joined = (
        _brute_force_search(vectors, sample, k)
        .select(*join_keys)
        .join(results, join_keys, "left")
    )
    return joined.agg(try_divide(F.count("rank"), F.count("*"))).first()[0]
