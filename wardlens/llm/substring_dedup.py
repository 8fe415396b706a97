"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions both fall in it after some
common shift smaller than the period. Short anchors are hashed only at these positions. Two equal
windows therefore share an anchor at the same relative offset, regardless of where they start.

1. Pair each later occurrence of an anchor with its first occurrence (the lead).
2. Extend the match word by word in both directions. Windows inside the match are duplicates.
3. A window around a later occurrence that does not match the lead may still match another later
   occurrence. These unmatched windows are rare and are deduplicated by SHA-256 digest.

A window around a later occurrence is thus removed unless it is the first unmatched window with
its digest.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, collect_set, expr, struct, when

from wardlens.llm.anchors import find_repeated_anchors
from wardlens.llm.arrays import (
    SpanHasher,
    spans_to_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sum_by_list,
    true_runs,
)
from wardlens.llm.batches import (
    SPANS_TYPE,
    Batches,
    Columns,
    map_batches,
    slice_batches,
    mask_to_spans,
    flatten_lists,
    with_computed_columns,
)
from wardlens.llm.documents import Corpus
from wardlens.llm.texts import Texts, Words
from wardlens.operators.lookup import salted_left_join

# Perfect difference sets, keyed by period. These are the sparsest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Lead documents are shuffled as excerpts: blocks of this many words, plus context on both sides.
_BLOCK_WORDS = 64
_BLOCK_KEY = ["lead_doc", "block"]


@dataclass(frozen=True)
class AnchorScheme:
    """Anchor placement and length, chosen so every window contains a full period of anchors."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "AnchorScheme":
        """Return the sparsest scheme with selective anchors (at least a third of the window)."""
        if window < 1:
            raise ValueError("A window needs at least one word.")
        return cls(
            window, max(p for p in DIFFERENCE_COVERS if 3 * (window - p + 1) >= window)
        )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of an anchor within a window that contains it."""
        return self.period - 1

    def find(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return anchor hashes, positions and per-text counts (0 if shorter than a window)."""
        words = Words.of(texts)
        width = self.window - self.reach
        counts = np.where(words.counts >= self.window, words.window_counts(width), 0)
        positions = concat_ranges(0, counts)
        in_cover = np.isin(positions % self.period, DIFFERENCE_COVERS[self.period])
        anchor_starts = concat_ranges(words.offsets[:-1], counts)[in_cover]
        word_hashes = SpanHasher(texts.data)(words.starts, words.ends)
        hashes = SpanHasher(word_hashes)(anchor_starts, anchor_starts + width)
        return (
            hashes,
            positions[in_cover],
            sum_by_list(in_cover, lengths_to_offsets(counts)),
        )

    def windows_around(
        self, words: Words, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the words that start a window containing any of the given anchors."""
        first = np.maximum(positions - self.reach, 0)
        last = np.minimum(positions, words.counts[rows] - self.window)
        return spans_to_mask(
            words.offsets[rows] + first, words.offsets[rows] + last + 1, len(words)
        )


def _extract_excerpts(scheme: AnchorScheme, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches):
        texts = Texts.of(batch["text"])
        words = Words.of(texts)
        blocks, counts = flatten_lists(batch["blocks"])
        rows = parent_indices(counts)
        block_starts = blocks.to_numpy() * _BLOCK_WORDS
        starts = np.maximum(block_starts - scheme.reach, 0)
        ends = np.minimum(
            block_starts + _BLOCK_WORDS - 1 + scheme.window, words.counts[rows]
        )
        doc_offsets = words.offsets[rows]
        excerpts = texts.cut(
            words.starts[doc_offsets + starts], words.ends[doc_offsets + ends - 1]
        )
        yield batch["doc_id"].take(rows), blocks, starts, excerpts.to_arrow()


def _match_lengths(
    word_ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matching words in one direction for each position pair, up to its limit."""
    lengths = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    for distance in range(limits.max(initial=0)):
        active = active[limits[active] > distance]
        shift = step * distance
        active = active[
            word_ids[left[active] + shift] == word_ids[right[active] + shift]
        ]
        lengths[active] = distance + 1
    return lengths


def _extend_anchor_matches(scheme: AnchorScheme, batches: Batches) -> Iterator[Columns]:
    """Extend the match between each anchor and its lead, and yield the unmatched windows."""
    for batch in slice_batches(batches):
        leads, lead_counts = flatten_lists(batch["leads"])
        pairs, pair_counts = flatten_lists(leads.field("pairs"))
        # Dictionary-encode documents and excerpts together so that equal words get the same ID.
        combined = pa.concat_arrays(
            [batch["text"].cast(pa.binary()), leads.field("excerpt")]
        )
        words = Words.of(Texts.of(combined))
        word_ids, _ = words.spaced.numbered()

        lead_indices = parent_indices(pair_counts)
        rows = parent_indices(lead_counts)[lead_indices]
        lead_rows = len(batch) + lead_indices
        doc_pos = pairs.field("position").to_numpy()
        excerpt_starts = leads.field("first_word").to_numpy()[lead_indices]
        excerpt_pos = pairs.field("lead_position").to_numpy() - excerpt_starts
        left = words.offsets[rows] + doc_pos
        right = words.offsets[lead_rows] + excerpt_pos

        max_before = np.minimum(doc_pos, excerpt_pos).clip(max=scheme.reach)
        max_after = np.minimum(
            words.counts[rows] - doc_pos, words.counts[lead_rows] - excerpt_pos
        )
        starts = left - _match_lengths(word_ids, left - 1, right - 1, max_before, -1)
        ends = left + _match_lengths(
            word_ids, left, right, max_after.clip(max=scheme.window), 1
        )
        covers_window = ends - starts >= scheme.window
        matched = spans_to_mask(
            starts[covers_window], ends[covers_window] - scheme.window + 1, len(words)
        )

        unmatched = np.flatnonzero(
            scheme.windows_around(words, rows, doc_pos) & ~matched
        )
        unmatched_rows = np.searchsorted(words.offsets, unmatched, "right") - 1
        digests = [
            hashlib.sha256(text).digest()
            for text in words.phrases(unmatched, scheme.window)
        ]
        yield pa.array(digests), batch["doc_id"].take(
            unmatched_rows
        ), unmatched - words.offsets[unmatched_rows]


def _find_novel_windows(
    corpus: Corpus, anchors: DataFrame, scheme: AnchorScheme
) -> DataFrame:
    """Return each document's ``novel`` windows: first occurrences around a repeated anchor."""
    anchors = anchors.withColumn("block", expr(f"lead_position div {_BLOCK_WORDS}"))
    lead_blocks = anchors.groupBy(col("lead_doc").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    excerpts = map_batches(
        corpus.rows.join(lead_blocks, "doc_id"),
        partial(_extract_excerpts, scheme),
        "lead_doc long, block long, first_word long, excerpt binary",
    )
    pairs = anchors.groupBy("doc_id", *_BLOCK_KEY).agg(
        collect_list(struct("position", "lead_position")).alias("pairs")
    )
    leads = (
        salted_left_join(pairs, excerpts, _BLOCK_KEY)
        .groupBy("doc_id")
        .agg(collect_list(struct("first_word", "excerpt", "pairs")).alias("leads"))
    )
    unmatched = map_batches(
        corpus.rows.join(leads, "doc_id"),
        partial(_extend_anchor_matches, scheme),
        "digest binary, doc_id long, position long",
    )
    earliest = unmatched.groupBy("digest").agg(
        F.min(struct("doc_id", "position")).alias("first")
    )
    return (
        earliest.select("first.*")
        .groupBy("doc_id")
        .agg(collect_list("position").alias("novel"))
    )


def _strip_words(texts: Texts, words: Words, removal_mask: np.ndarray) -> Texts:
    """Remove each masked run of words and its leading whitespace (also trailing at a text's start)."""
    starts, ends, offsets = true_runs(removal_mask, words.offsets)
    rows = parent_indices(np.diff(offsets))
    at_start = starts == words.offsets[rows]
    at_end = ends == words.offsets[rows + 1]
    next_word = np.where(
        at_end, texts.offsets[rows + 1], words.starts.take(ends, mode="clip")
    )
    byte_starts = np.where(at_start, texts.offsets[rows], words.ends[starts - 1])
    byte_ends = np.where(at_start, next_word, words.ends[ends - 1])
    return texts.keep(~spans_to_mask(byte_starts, byte_ends, len(texts.data)))


def _remove_duplicate_spans(
    scheme: AnchorScheme, text: pa.Array, anchors: pa.Array, novel: pa.Array
) -> Columns:
    texts = Texts.of(text)
    words = Words.of(texts)
    positions, counts = flatten_lists(anchors)
    is_duplicate = scheme.windows_around(
        words, parent_indices(counts), positions.to_numpy()
    )
    positions, counts = flatten_lists(novel)
    is_duplicate[words.offsets[parent_indices(counts)] + positions.to_numpy()] = False
    duplicate_starts = np.flatnonzero(is_duplicate)
    removal_mask = spans_to_mask(
        duplicate_starts, duplicate_starts + scheme.window, len(words)
    )
    return (
        _strip_words(texts, words, removal_mask).to_arrow(),
        words.counts,
        sum_by_list(removal_mask, words.offsets),
        mask_to_spans(removal_mask, words.offsets),
    )


def _deduplicate_corpus(corpus: Corpus, window: int) -> DataFrame:
    scheme = AnchorScheme.for_window(window)
    anchors = find_repeated_anchors(corpus.rows, scheme.find)
    positions = anchors.groupBy("doc_id").agg(collect_list("position").alias("anchors"))
    annotations = positions.join(
        _find_novel_windows(corpus, anchors, scheme), "doc_id", "left"
    )
    return with_computed_columns(
        corpus.rows.join(annotations, "doc_id", "left"),
        ["text", "anchors", "novel"],
        partial(_remove_duplicate_spans, scheme),
        f"kept binary, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    ).withColumn("text", when(col("text").isNotNull(), col("kept").cast("string")))


def remove_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by start position. Sequences are matched against
    the original input, ignoring differences in whitespace between words.

    Returns the documents with deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and ``removed_spans`` (in words), overwriting any columns with those names. Texts
    without duplicates are unchanged, even if null or empty; fully duplicated texts become empty.
    Rows with a null ID are dropped. Rows that share an ID are deduplicated to the maximum ``text``.
    """
    corpus = Corpus(docs)
    return corpus.restored(
        _deduplicate_corpus(corpus, window), "n_words", "n_removed", "removed_spans"
    )


def drop_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Like ``remove_repeated_words``, but add no columns and drop fully duplicated documents."""
    corpus = Corpus(docs)
    return corpus.restored(
        _deduplicate_corpus(corpus, window).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )
