"""Find repeated anchors in a corpus and the first occurrence of each.

An anchor is a hash at a position in a document. Documents are ordered by id.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first

from wardlens.llm.arrays import parent_indices, is_run_start
from wardlens.llm.batches import Batches, Columns, map_batches, slice_batches
from wardlens.llm.documents import stored
from wardlens.llm.texts import Texts

# Returns the anchor hashes, their ascending positions in each text, and the anchor count per text.
AnchorFinder = Callable[[Texts], tuple[np.ndarray, np.ndarray, np.ndarray]]

FIRST_OCCURRENCE_COLUMNS = ["lead_doc", "lead_position"]

# Map-side combine size. Limits skew: a hot anchor's task receives only one row per batch.
_COMBINE_BATCH_BYTES = 8 * 2**20
_HASH_BATCH_BYTES = 2**18


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the first index of each code. Codes must be assigned in order of appearance."""
    return np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))


def _link_anchors_within_batches(
    find: AnchorFinder, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_batches(batches, _COMBINE_BATCH_BYTES):
        anchors = [
            find(Texts.of(chunk["text"]))
            for chunk in slice_batches([batch], _HASH_BATCH_BYTES)
        ]
        hashes, positions, counts = map(np.concatenate, zip(*anchors))
        hashes, doc_ids = (
            hashes.view(np.int64),
            batch["doc_id"].to_numpy()[parent_indices(counts)],
        )
        codes = pa.array(hashes).dictionary_encode().indices.to_numpy()
        first_idx = first_occurrence_indices(codes)[codes]
        is_first = first_idx == np.arange(len(first_idx))
        first_cols = [
            pa.array(column[first_idx], mask=is_first)
            for column in (doc_ids, positions)
        ]
        yield hashes, doc_ids, positions, *first_cols


def find_repeated_anchors(texts: DataFrame, find: AnchorFinder) -> DataFrame:
    """Link each repeat of an anchor to that anchor's first occurrence.

    Returns the repeat's ``doc_id`` and ``position``, and the first occurrence as ``lead_doc`` and
    ``lead_position``. Only an anchor's first occurrence in each batch is shuffled by hash alone;
    the others inherit its result.
    """
    anchors = map_batches(
        # Sort so that a retried task produces the same batches, and therefore the same links.
        texts.select("doc_id", "text").sortWithinPartitions("doc_id"),
        partial(_link_anchors_within_batches, find),
        "hash long, doc_id long, position long, batch_doc long, batch_position long",
    )
    window = (
        Window.partitionBy("hash", "batch_doc")
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    links = stored(
        anchors.select(
            "doc_id",
            "position",
            coalesce("batch_doc", first("doc_id").over(window)).alias("lead_doc"),
            coalesce("batch_position", first("position").over(window)).alias(
                "lead_position"
            ),
            col("batch_doc").isNull().alias("is_final"),
        ).filter("doc_id != lead_doc OR position != lead_position")
    )
    final_links = links.filter("is_final").drop("is_final")
    final_lookup = final_links.toDF(
        *FIRST_OCCURRENCE_COLUMNS, "final_doc", "final_position"
    )
    inherited_links = (
        links.filter("NOT is_final")
        .join(final_lookup, FIRST_OCCURRENCE_COLUMNS, "left")
        .select(
            "doc_id",
            "position",
            coalesce("final_doc", "lead_doc").alias("lead_doc"),
            coalesce("final_position", "lead_position").alias("lead_position"),
        )
    )
    return final_links.unionByName(stored(inherited_links))
