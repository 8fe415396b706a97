"""Near-duplicate detection with SimHash, using a grid join on fingerprint segment popcounts.

Each fingerprint is split into 32 two-bit segments and embedded as a point whose coordinates are
the segment popcounts. Flipping one bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

The coordinates are split across a few grids with unit cells. Points within the distance threshold
fall in the same or adjacent cells in at least one grid. Each point probes those cells, and the
candidates are filtered by Manhattan distance and then verified by exact Hamming distance.

A point is packed into one integer with unary-encoded coordinates (00, 01, 11). The Manhattan
distance is then the popcount of the XOR of two points, and adjacent cells differ by one bit.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from wardlens.llm.batches import (
    Batches,
    Columns,
    map_batches,
    rebatch_by_key,
    with_computed_columns,
)
from wardlens.llm.cells import find_skewed_cells, repartition_by_tile, tile_bounds
from wardlens.llm.components import (
    EDGES_SCHEMA,
    Edges,
    connected_components,
    compact_edges,
)
from wardlens.llm.documents import stored, deduplicate_documents
from wardlens.llm.texts import Texts, Words
from wardlens.operators.lookup import fits_broadcast, lookup_join, salted_left_join

SHINGLE_SEED = 42

_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)
_PAIRS_PER_BATCH = 2**17


def _compute_fingerprints(shingle_words: int, text: pa.Array) -> Columns:
    words = Words.of(Texts.of(pc.ascii_lower(text)))
    counts = np.maximum(words.window_counts(shingle_words), words.counts > 0)
    rows = parent_indices(counts)
    widths = np.minimum(words.counts, shingle_words)[rows]
    shingles = words.phrases(concat_ranges(words.offsets[:-1], counts), widths)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    fingerprint_bytes = np.empty((len(counts), 8), np.uint8)
    for byte_idx, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            rows * 256 + values, minlength=len(counts) * 256
        ).reshape(-1, 256)
        fingerprint_bytes[:, byte_idx] = np.packbits(
            2 * (histograms @ _BYTE_TO_BITS) > counts[:, None]
        )
    return [fingerprint_bytes.view("<i8").ravel()]


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of a text's shingle hashes.

    Shingles are ASCII-lowercased word n-grams, duplicates included, hashed with XXH64. A text
    shorter than ``shingle_words`` is a single shingle. Null texts and texts with no words get 0.
    """
    return with_computed_columns(
        docs,
        ["text"],
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def _to_grid_point(fingerprint: Column) -> Column:
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _permute_bits(fingerprint: Column) -> Column:
    """Permute the bits into different segments and grids, preserving Hamming distances."""

    def rotate_left(mask: int, shift: int) -> Column:
        bits = fingerprint.bitwiseAND(mask)
        return shiftleft(bits, shift).bitwiseOR(shiftrightunsigned(bits, 64 - shift))

    return rotate_left(_LOW_BITS_MASK, 22).bitwiseOR(rotate_left(~_LOW_BITS_MASK, 42))


def _grid_probes(max_distance: int) -> Column:
    """Build an array of probes: a ``grid`` bitmask and a ``step`` bit to flip (0 for the same cell).

    A missed pair must be at least two apart in every grid that probes neighbors, and at least one
    apart in a grid that does not. These distances sum to more than ``max_distance``.
    """
    neighbor_flags = [True] * ((max_distance + 1) // 2) + [False] * (
        (max_distance + 1) % 2
    )
    cumulative_weights = lengths_to_offsets(
        [3 if probe_neighbors else 2 for probe_neighbors in neighbor_flags]
    )
    bounds = (cumulative_weights * _SEGMENTS // cumulative_weights[-1] * 2).tolist()

    def to_signed_long(bits: int, name: str) -> Column:
        return lit(bits - (bits >> 63 << 64)).cast("long").alias(name)

    probes = [
        struct(
            to_signed_long((1 << end) - (1 << start), "grid"),
            to_signed_long(step, "step"),
        )
        for probe_neighbors, (start, end) in zip(neighbor_flags, pairwise(bounds))
        for step in [0, *(1 << bit for bit in range(start, end) if probe_neighbors)]
    ]
    return array(*probes)


def _assign_grid_cells(
    rows: DataFrame, point: Column, max_distance: int, *, upward_only: bool
) -> DataFrame:
    """Subdivide cells by each grid, replicating probe rows (``is_visitor``) to adjacent cells."""
    step = col("step")
    target = col("point").bitwiseXOR(col("step"))
    high_without_low = shiftrightunsigned(target, 1).bitwiseAND(bitwise_not(target))
    can_probe = col("is_visitor") & (high_without_low.bitwiseAND(_LOW_BITS_MASK) == 0)
    if upward_only:
        can_probe &= col("point").bitwiseAND(step) == 0
    cell = xxhash64("cell", "grid", target.bitwiseAND(col("grid")))
    return (
        rows.withColumn("point", point)
        .select("*", inline(_grid_probes(max_distance)))
        .filter((step == 0) | can_probe)
        .select(cell.alias("cell"), "is_visitor", "point", "fingerprint")
    )


def _find_close_pairs(max_distance: int, batches: Batches) -> Iterator[Edges]:
    for batch in rebatch_by_key(batches, "tile"):
        points = batch["point"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        starts, probe_starts, ends = tile_bounds(batch)
        probe_rows = concat_ranges(probe_starts, ends - probe_starts)
        tiles = parent_indices(ends - probe_starts)
        build_starts = starts[tiles]
        counts = (probe_starts - starts)[tiles]
        for chunk in bounded_slices(lengths_to_offsets(counts), _PAIRS_PER_BATCH):
            left = probe_rows[chunk].repeat(counts[chunk])
            right = concat_ranges(build_starts[chunk], counts[chunk])
            # Filter by the Manhattan lower bound first, then by exact Hamming distance.
            for values in (points.view(np.uint64), fingerprints.view(np.uint64)):
                is_close = (
                    np.bitwise_count(values[left] ^ values[right]) <= max_distance
                )
                left, right = left[is_close], right[is_close]
            is_distinct = fingerprints[left] != fingerprints[right]
            yield fingerprints[left[is_distinct]], fingerprints[right[is_distinct]]


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, tile_rows: int = 4096
) -> DataFrame:
    """Build edges with the same connectivity as all distinct pairs within ``max_distance``.

    Cells with more than ``tile_rows`` rows on either join side are subdivided by a second set of
    grids, and any that remain skewed are split into tiles. Neither step loses pairs.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"The distance must be from 0 to {_SEGMENTS - 1} bits.")
    fingerprint = col("fingerprint")
    join_sides = explode(array(lit(False), lit(True))).alias("is_visitor")
    rows = fingerprints.select(lit(0).alias("cell"), join_sides, fingerprint)
    # This is a self-join, so only the lower point of each pair needs to probe the upper one's cell.
    rows = _assign_grid_cells(
        rows, _to_grid_point(fingerprint), max_distance, upward_only=True
    )
    skewed_cells = find_skewed_cells(rows, tile_rows)
    if not skewed_cells.isEmpty():
        flagged = lookup_join(rows, skewed_cells, ["cell"])
        is_unskewed = col("visitor_parts").isNull()
        permuted_point = _to_grid_point(_permute_bits(fingerprint))
        subdivided = _assign_grid_cells(
            flagged.filter(~is_unskewed),
            permuted_point,
            max_distance,
            upward_only=False,
        )
        rows = flagged.filter(is_unskewed).select(*rows.columns).union(subdivided)
        skewed_cells = find_skewed_cells(subdivided, tile_rows)
    tiles = repartition_by_tile(rows, skewed_cells, "fingerprint")
    return map_batches(
        tiles,
        lambda batches: compact_edges(_find_close_pairs(max_distance, batches)),
        EDGES_SCHEMA,
    )


def group_fingerprints(
    rows: DataFrame, max_distance: int = 4, tile_rows: int = 4096
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in the connected component of ``fingerprint``."""
    distinct = stored(
        rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    )
    roots = connected_components(
        build_fingerprint_edges(distinct, max_distance, tile_rows)
    )
    with_roots = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = stored(with_roots.withColumn("root", coalesce("root", "fingerprint")))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_doc").alias("component_id")
    )
    labels = salted_left_join(with_roots, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return salted_left_join(rows, labels, ["fingerprint"]).select(
        *rows.columns, "component_id"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its minimum ID. Texts with no words share fingerprint 0 and are linked as usual.
    Duplicate rows and null IDs are retained; a component with only null IDs has a null ID itself.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(stored(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the minimum ID in each component, preserving all columns.

    Rows with a null ID are dropped. Rows that share an ID are deduplicated to the maximum ``text``.
    """
    docs = deduplicate_documents(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates = stored(groups.filter("doc_id != component_id").select("doc_id"))
    duplicates = broadcast(duplicates) if fits_broadcast(duplicates) else duplicates
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
