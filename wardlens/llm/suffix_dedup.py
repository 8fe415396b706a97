"""Byte-level substring deduplication using run-length Burrows-Wheeler indexes.

An index of the full corpus would not fit on one machine, so the work is partitioned by content. A
window's anchor is its minimizer, the fixed-length substring with the smallest hash, so equal
windows have equal anchors. Consecutive windows that share an anchor form a piece.

1. Pieces with a unique anchor contain no duplicates and are never extracted.
2. The remaining pieces are shuffled by anchor and indexed in blocks. The index's matching
   statistics identify which of their windows are novel (first occurrences).
3. All other windows in those pieces are duplicates.

A skewed anchor, one with more pieces than a block allows, is split across the indexes of all tasks.
The first occurrences from each index are then deduplicated globally.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    length,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from wardlens.llm.anchors import (
    FIRST_OCCURRENCE_COLUMNS,
    first_occurrence_indices,
    find_repeated_anchors,
)
from wardlens.llm.arrays import (
    SpanHasher,
    bounded_slices,
    spans_to_mask,
    parent_indices,
    run_offsets,
    is_run_start,
    true_runs,
)
from wardlens.llm.batches import (
    SPANS_TYPE,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    mask_to_spans,
    text_slices,
    flatten_lists,
    rebatch_by_key,
    with_computed_columns,
)
from wardlens.llm.documents import Corpus, stored
from wardlens.llm.run_length_index import RunLengthIndex
from wardlens.llm.texts import Texts
from wardlens.operators.lookup import lookup_join

# A piece's position is bit-packed: the high bits hold its byte offset in the document, and this
# many low bits hold its window count.
_COUNT_BITS = 16

_BLOCK_BYTES = 2**17
_PIECES_PER_BATCH = 2**14


@dataclass(frozen=True)
class PieceScheme:
    """Splits texts into pieces, given the window and anchor lengths in bytes."""

    window: int
    anchor: int

    def __post_init__(self):
        if not 1 <= self.anchor <= self.window < 2**_COUNT_BITS:
            raise ValueError(
                f"Expected 1 <= anchor bytes <= window bytes < {2**_COUNT_BITS}."
            )

    def _anchors(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash at each byte and each window's minimizer offset (leftmost on ties)."""
        hashes = SpanHasher(data)(slice(-self.anchor), slice(self.anchor, None))
        minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        num_candidates = self.window - self.anchor + 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return hashes, minima.astype(np.uint32)

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each piece's anchor hash and packed position, and the piece count per text."""
        is_window = self.starts_window(texts)
        is_boundary = is_run_start(is_window)
        is_boundary[texts.offsets[:-1][texts.lengths > 0]] = True
        anchor_hashes = [np.zeros(0, np.uint64)]
        for start in range(0, len(texts.data) - self.window + 1, _BLOCK_BYTES):
            # Overlap by one window to detect whether the block's first window continues a piece.
            overlap = min(start, 1)
            data = texts.data[start - overlap : start + _BLOCK_BYTES + self.window - 1]
            hashes, anchor_offsets = self._anchors(data)
            block = slice(start, start + len(anchor_offsets) - overlap)
            is_boundary[block] |= is_run_start(anchor_offsets)[overlap:]
            anchor_hashes.append(
                hashes[anchor_offsets[overlap:][is_boundary[block] & is_window[block]]]
            )
        boundaries = np.flatnonzero(is_boundary)
        is_piece = is_window[boundaries]
        starts = boundaries[is_piece]
        window_counts = np.diff(boundaries, append=len(is_boundary))[is_piece]
        counts = np.diff(np.searchsorted(starts, texts.offsets))
        positions = (
            starts - np.repeat(texts.offsets[:-1], counts)
        ) << _COUNT_BITS | window_counts
        return np.concatenate(anchor_hashes), positions, counts

    def starts_window(self, texts: Texts) -> np.ndarray:
        """Return a mask of the bytes that start a full window within their text."""
        starts = texts.offsets[:-1]
        ends = np.maximum(texts.offsets[1:] - self.window + 1, starts)
        return spans_to_mask(starts, ends, len(texts.data))


def _window_ranges(
    texts: Texts, positions: pa.Array, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack positions into half-open ranges of window starts, as byte offsets into the batch."""
    starts, window_counts = np.divmod(positions.to_numpy(), 2**_COUNT_BITS)
    starts += np.repeat(texts.offsets[:-1], counts)
    return starts, starts + window_counts


def _extract_piece_batches(scheme: PieceScheme, batches: Batches) -> Iterator[Columns]:
    """Extract the requested pieces, keeping only the first occurrence of each per output batch."""
    for batch in slice_batches(batches):
        batch = batch.select(["doc_id", "text", "wanted"]).sort_by("doc_id")
        texts = Texts.of(batch["text"])
        requested, counts = flatten_lists(batch["wanted"])
        starts, ends = _window_ranges(texts, requested.field("position"), counts)
        rows = parent_indices(counts)
        for offset in range(0, len(requested), _PIECES_PER_BATCH):
            chunk = slice(offset, offset + _PIECES_PER_BATCH)
            piece_ids, pieces = texts.cut(
                starts[chunk], ends[chunk] + scheme.window - 1
            ).numbered()
            first_indices = offset + first_occurrence_indices(piece_ids)
            yield (
                requested.field("anchor").take(first_indices),
                batch["doc_id"].take(rows[first_indices]),
                starts[first_indices] - texts.offsets[rows[first_indices]],
                pieces.to_arrow(),
            )


def _extract_pieces(
    corpus: Corpus, shared: DataFrame, scheme: PieceScheme, *, crowded: bool
) -> DataFrame:
    """Extract the shared pieces with skewed anchors if ``crowded`` is true, otherwise the rest."""
    filtered_pieces = F.filter(
        "pieces", lambda piece: piece.is_crowded == crowded
    ).alias("wanted")
    requested = shared.select("doc_id", filtered_pieces).filter(size("wanted") > 0)
    return map_batches(
        corpus.rows.join(requested, "doc_id"),
        partial(_extract_piece_batches, scheme),
        "anchor long, doc_id long, start long, piece binary",
    )


def _find_novel_runs(
    scheme: PieceScheme, block: pa.RecordBatch
) -> tuple[pa.Array, np.ndarray, Texts]:
    """Index a block and return the document ID, offset and bytes of each run of novel windows."""
    texts = Texts.of(block["piece"])
    is_duplicate = RunLengthIndex.of(texts).starts_repeat(scheme.window)
    starts, ends, offsets = true_runs(
        scheme.starts_window(texts) & ~is_duplicate, texts.offsets
    )
    rows = parent_indices(np.diff(offsets))
    starts_in_doc = block["start"].to_numpy()[rows] + starts - texts.offsets[rows]
    return (
        block["doc_id"].take(rows),
        starts_in_doc,
        texts.cut(starts, ends + scheme.window - 1),
    )


def _index_whole_anchors(scheme: PieceScheme, batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_key(batches, "anchor"):
        piece_ids, pieces = Texts.of(batch["piece"]).numbered()
        batch = batch.take(first_occurrence_indices(piece_ids))
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        for chunk in bounded_slices(pieces.offsets[group_offsets], _BLOCK_BYTES):
            block = batch[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            doc_ids, starts, runs = _find_novel_runs(scheme, block)
            yield doc_ids, starts << _COUNT_BITS | runs.lengths - scheme.window + 1


def _index_split_anchors(scheme: PieceScheme, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for chunk in text_slices(batch["piece"], _BLOCK_BYTES):
            doc_ids, starts, runs = _find_novel_runs(scheme, batch[chunk])
            yield doc_ids, starts, runs.to_arrow()


def _find_novel_runs_single_block(pieces: DataFrame, scheme: PieceScheme) -> DataFrame:
    """Find runs of novel windows for anchors whose pieces all fit in one block."""
    sorted_pieces = pieces.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    index_fn = partial(_index_whole_anchors, scheme)
    return map_batches(sorted_pieces, index_fn, "doc_id long, position long")


def _find_novel_runs_multi_block(pieces: DataFrame, scheme: PieceScheme) -> DataFrame:
    """Find novel windows for anchors with any number of pieces.

    A global first occurrence is also first in its block, so only per-block results are compared.
    """
    first = F.min(struct("doc_id", "start")).alias("first")
    distinct = (
        pieces.groupBy("anchor", "piece")
        .agg(first)
        .select("anchor", "piece", "first.*")
    )
    runs = map_batches(
        distinct.sortWithinPartitions("anchor", "doc_id", "start"),
        partial(_index_split_anchors, scheme),
        "doc_id long, start long, run binary",
    )
    return (
        runs.withColumn(
            "shift", explode(sequence(lit(0), length("run") - scheme.window))
        )
        .withColumn("start", col("start") + col("shift"))
        .groupBy(substring("run", col("shift") + 1, scheme.window))
        .agg(first)
        .select(
            "first.doc_id",
            (shiftleft("first.start", _COUNT_BITS) + 1).alias("position"),
        )
    )


def _find_shared_pieces(
    corpus: Corpus, scheme: PieceScheme, max_pieces: int
) -> DataFrame:
    """Return each document's ``pieces`` with a repeated anchor, flagging skew as ``is_crowded``."""
    repeats = find_repeated_anchors(corpus.rows, scheme.find)
    anchor = xxhash64(*FIRST_OCCURRENCE_COLUMNS).alias("anchor")
    leads = stored(repeats.groupBy(*FIRST_OCCURRENCE_COLUMNS).count())
    skewed_anchors = leads.filter(col("count") >= max_pieces).select(
        anchor, lit(True).alias("listed")
    )
    pieces = repeats.select("doc_id", "position", anchor).union(
        leads.select(*FIRST_OCCURRENCE_COLUMNS, anchor)
    )
    piece = struct("position", "anchor", col("listed").isNotNull().alias("is_crowded"))
    sorted_pieces = sort_array(collect_list(piece)).alias("pieces")
    return stored(
        lookup_join(pieces, skewed_anchors, ["anchor"])
        .groupBy("doc_id")
        .agg(sorted_pieces)
    )


def _remove_duplicate_spans(
    scheme: PieceScheme, text: pa.Array, shared: pa.Array, novel: pa.Array
) -> Columns:
    texts = Texts.of(text)
    is_shared, is_novel = (
        spans_to_mask(
            *_window_ranges(texts, *flatten_lists(positions)), len(texts.data)
        )
        for positions in (shared, novel)
    )
    starts, ends, _ = true_runs(is_shared & ~is_novel, texts.offsets)
    removal_mask = spans_to_mask(starts, ends + scheme.window - 1, len(texts.data))
    return texts.keep(~removal_mask).to_arrow(), mask_to_spans(
        removal_mask, texts.offsets
    )


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    *,
    anchor_bytes: int | None = None,
    max_pieces: int = 4096,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings may overlap, never span
    documents, and are matched against the original input. ``anchor_bytes`` (default: 2/5 of the
    window) and ``max_pieces`` (per anchor, per index) do not affect the result.

    Returns the documents with ``kept`` (the remaining bytes) and ``removed_spans``, overwriting any
    columns with those names. Removal may split a multi-byte character. Null texts count as empty.
    Rows with a null ID are dropped. Rows that share an ID are deduplicated to the maximum ``text``.
    """
    scheme = PieceScheme(window, anchor_bytes or max(window * 2 // 5, 1))
    corpus = Corpus(docs)
    shared = _find_shared_pieces(corpus, scheme, max_pieces)
    unskewed_runs = _find_novel_runs_single_block(
        _extract_pieces(corpus, shared, scheme, crowded=False), scheme
    )
    skewed_runs = _find_novel_runs_multi_block(
        _extract_pieces(corpus, shared, scheme, crowded=True), scheme
    )
    novel = (
        unskewed_runs.union(skewed_runs)
        .groupBy("doc_id")
        .agg(collect_list("position").alias("novel"))
    )
    annotations = shared.selectExpr("doc_id", "pieces.position AS shared").join(
        novel, "doc_id", "left"
    )
    cleaned = with_computed_columns(
        corpus.rows.join(annotations, "doc_id", "left"),
        ["text", "shared", "novel"],
        partial(_remove_duplicate_spans, scheme),
        f"kept binary, removed_spans {SPANS_TYPE}",
    )
    return corpus.restored(cleaned, "kept", "removed_spans")
