"""Binary token files: concatenated token IDs with Elias-Fano encoded document boundaries.

A token store is a folder of shards, each holding a range of documents sorted by document ID:

- ``shards/NAME.ids``: raw token IDs as little-endian uint16, or uint32 if the vocabulary requires
  it. The file can be memory-mapped directly.
- ``shards/NAME.idx``: a header followed by two Elias-Fano sequences: the document offsets
  (including the final end offset), and the document IDs relative to the first one.
- ``manifest``: a published table with one row per shard.

Each task attempt writes to unique file names, and only files from attempts that Spark commits are
listed in the manifest. A lost executor or aborted job may leave orphaned files, but never corrupts
the store.
"""

import bisect
import io
import os
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from wardlens.llm.arrays import bounded_slices, lengths_to_offsets
from wardlens.llm.batches import Batches, Columns, map_batches, slice_batches
from wardlens.llm.documents import ordered_texts, stored
from wardlens.llm.elias_fano import EliasFano
from wardlens.llm.tokens import (
    ENCODE_BATCH_BYTES,
    LibraryEncoder,
    pack_ids,
    broadcast_encoder,
)
from wardlens.session import get_parallelism
from wardlens.sources.folders import qualify_path
from wardlens.sources.published import publish, read_published

_MAGIC = b"WLTOKEN1"
# Header fields: magic bytes, bytes per token ID, first document ID.
_HEADER_FORMAT = "<8sIq"

_DOCUMENTS_PER_READ = 2**16
_IDS_PER_READ = 2**20


def _resolve_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to a PyArrow filesystem and path.

    Hadoop paths are not percent-encoded and use the s3a scheme for S3.
    """
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", uri))
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


class TokenShard:
    """Random-access reader for one shard. Works without Spark and keeps only the index in memory."""

    def __init__(self, store: str, name: str):
        self._files, self._path = _resolve_path(f"{store}/shards/{name}")
        with self._files.open_input_stream(f"{self._path}.idx") as source:
            index = io.BytesIO(source.read())
        header = index.read(struct.calcsize(_HEADER_FORMAT))
        magic, id_bytes, self._first_doc = struct.unpack(_HEADER_FORMAT, header)
        if magic != _MAGIC:
            raise ValueError(f"{self._path}.idx is not the index of a token shard.")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self._bounds = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return len(self._doc_ids)

    def _read(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        with self._files.open_input_file(f"{self._path}.ids") as source:
            data = source.read_at((end - start) * id_bytes, start * id_bytes)
        return np.frombuffer(data, self._id_type, end - start)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of one document."""
        index = bisect.bisect_left(self._doc_ids, doc_id - self._first_doc)
        if index == len(self) or self._doc_ids[index] != doc_id - self._first_doc:
            raise KeyError(doc_id)
        return self._read(self._bounds[index], self._bounds[index + 1])

    def scan(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield all documents in bounded batches of (document IDs, shard offsets, token IDs)."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            indices = np.arange(start, min(start + _DOCUMENTS_PER_READ, len(self)) + 1)
            doc_ids = (
                self._doc_ids.take(indices[:-1]).astype(np.int64) + self._first_doc
            )
            bounds = self._bounds.take(indices).astype(np.int64)
            for doc_slice in bounded_slices(bounds, _IDS_PER_READ):
                offsets = bounds[doc_slice.start : doc_slice.stop + 1]
                yield doc_ids[doc_slice], offsets, self._read(offsets[0], offsets[-1])


def _write_shard(
    store: str,
    encoder: LibraryEncoder,
    end_id: int,
    shard_tokens: int,
    batches: Batches,
) -> tuple[str, int, int, int, int]:
    """Write batches until the shard is full or the input ends, and return its manifest row."""
    name = uuid.uuid4().hex
    filesystem, folder = _resolve_path(f"{store}/shards")
    filesystem.create_dir(folder)
    id_dtype = np.dtype("<u2" if max(encoder.id_limit, end_id + 1) <= 2**16 else "<u4")
    doc_ids, lengths, n_tokens = [], [], 0
    with filesystem.open_output_stream(f"{folder}/{name}.ids") as sink:
        for batch in batches:
            token_ids, offsets = encoder.documents(batch["text"], end_id)
            sink.write(token_ids.astype(id_dtype))
            # Copy, because a view would keep the whole batch in memory, including its text.
            doc_ids.append(batch["doc_id"].to_numpy().astype(np.int64, copy=True))
            lengths.append(np.diff(offsets))
            if (n_tokens := n_tokens + len(token_ids)) >= shard_tokens:
                break
    doc_ids = np.concatenate(doc_ids)
    with filesystem.open_output_stream(f"{folder}/{name}.idx") as sink:
        sink.write(struct.pack(_HEADER_FORMAT, _MAGIC, id_dtype.itemsize, doc_ids[0]))
        sink.write(EliasFano.of(lengths_to_offsets(np.concatenate(lengths))).to_bytes())
        sink.write(EliasFano.of((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes())
    return name, int(doc_ids[0]), int(doc_ids[-1]), len(doc_ids), n_tokens


def _write_shards(
    store: str,
    encoder: Callable[[], LibraryEncoder],
    end_id: int,
    shard_tokens: int,
    batches: Batches,
) -> Iterator[Columns]:
    # Each token covers at least one byte, so this slice size limits how far a shard can overshoot.
    batches = slice_batches(batches, min(ENCODE_BATCH_BYTES, shard_tokens))
    for first_batch in batches:
        row = _write_shard(
            store, encoder(), end_id, shard_tokens, chain([first_batch], batches)
        )
        yield [pa.array([value]) for value in row]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 2**28,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and write a token store to ``path``.

    A shard is closed once it reaches ``shard_tokens`` tokens. Returns the manifest: ``shard``,
    ``first_doc``, ``last_doc``, ``n_docs``, ``n_tokens`` and ``start`` (the shard's global token
    offset). Executors access ``path`` through PyArrow filesystems.

    Null or empty text is encoded as just ``end_id``. Rows with a null document ID are dropped, and
    the rest are deduplicated by ID, keeping the lexicographically greatest text. Other columns are
    ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    encoder = broadcast_encoder(spark, tokenizer_path)
    write = partial(
        _write_shards, qualify_path(spark, path), encoder, end_id, shard_tokens
    )
    schema = "shard string, first_doc long, last_doc long, n_docs long, n_tokens long"
    shards = stored(map_batches(ordered_texts(docs), write, schema))
    window = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    manifest = shards.withColumn("start", zeroifnull(F.sum("n_tokens").over(window)))
    return publish(manifest, f"{path}/manifest")


def _read_shards(store: str, batches: Batches) -> Iterator[Columns]:
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        for doc_ids, offsets, token_ids in TokenShard(store, row["shard"]).scan():
            packed_ids = pack_ids(token_ids, offsets - offsets[0]).to_arrow()
            yield doc_ids, row["start"] + offsets[:-1], np.diff(offsets), packed_ids


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store into a DataFrame with one row per document.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``
    (packed as little-endian uint32).
    """
    shards = read_published(spark, f"{path}/manifest").select("shard", "start")
    return map_batches(
        shards.repartitionByRange(get_parallelism(spark), "start"),
        partial(_read_shards, qualify_path(spark, path)),
        "doc_id long, start long, n_tokens long, ids binary",
    )
