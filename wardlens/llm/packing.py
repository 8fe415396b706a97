"""Pack documents into training sequences whose lengths are powers of two.

Each document is split into chunks by the binary decomposition of its length, and each chunk becomes
a separate sequence, bucketed by length. This avoids both padding and cross-document attention
(Pouransari et al., "Dataset decomposition", 2024).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, zeroifnull

from wardlens.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from wardlens.llm.batches import Batches, Columns, map_batches, slice_batches
from wardlens.llm.documents import ordered_texts, stored
from wardlens.llm.tokens import (
    ENCODE_BATCH_BYTES,
    LibraryEncoder,
    pack_ids,
    broadcast_encoder,
)
from wardlens.operators.lookup import lookup_join
from wardlens.sources.published import write_version


def _split_documents(
    encoder: Callable[[], LibraryEncoder],
    max_length: int,
    end_id: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Tokenize and chunk a partition's documents, ranking its chunks within each length bucket."""
    sizes = max_length >> np.arange(max_length.bit_length())
    next_ranks = np.zeros(len(sizes), np.int64)
    first_doc = None
    for batch in slice_batches(batches, ENCODE_BATCH_BYTES):
        first_doc = batch["doc_id"][0].as_py() if first_doc is None else first_doc
        ids, offsets = encoder().documents(batch["text"], end_id)
        doc_tokens = np.diff(offsets)
        counts = doc_tokens[:, None] // sizes
        counts[:, 1:] %= 2
        ranks = concat_ranges(
            (next_ranks + counts.cumsum(axis=0) - counts).ravel(), counts.ravel()
        )
        next_ranks += counts.sum(axis=0)
        rows, buckets = np.divmod(parent_indices(counts.ravel()), len(sizes))
        chunk_offsets = lengths_to_offsets(sizes[buckets])
        yield (
            np.full(len(rows), first_doc),
            ranks,
            batch["doc_id"].take(rows),
            chunk_offsets[:-1] - offsets[rows],
            sizes[buckets],
            doc_tokens[rows],
            pack_ids(ids, chunk_offsets).to_arrow(),
        )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into sequences, longest first.

    Returns ``sequence_id``, ``doc_id``, ``start`` (in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). Sequences are numbered from 0 by descending
    length, then by document and start, so each bucket has a contiguous range of sequence ids.

    A null or empty text yields only ``end_id``. Rows with a null id are dropped, and duplicate ids
    keep the maximum text. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    split = partial(
        _split_documents,
        broadcast_encoder(docs.sparkSession, tokenizer_path),
        max_length,
        end_id,
    )
    schema = """first_doc long, rank long,
                doc_id long, start long, length long, doc_tokens long, ids binary"""
    chunks = stored(map_batches(ordered_texts(docs), split, schema))
    # This global window only processes one count per length and partition, not the chunks.
    window = Window.orderBy(desc("length"), "first_doc")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    base_offsets = stored(
        chunks.groupBy("length", "first_doc")
        .count()
        .select(
            "length",
            "first_doc",
            zeroifnull(F.sum("count").over(preceding)).alias("base"),
        )
    )
    return lookup_join(chunks, base_offsets, ["length", "first_doc"]).select(
        (col("base") + col("rank")).alias("sequence_id"), *chunks.columns[2:]
    )


def write_length_buckets(sequences: DataFrame, path: str) -> str:
    """Publish sequences partitioned by length, and return the output directory."""
    return write_version(sequences, path, partition_by=["length"])
