"""Batch tokenization that encodes each distinct word only once.

Token IDs are passed around packed, as one byte string of little-endian uint32 values per text.
"""

import os
from collections.abc import Callable
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from wardlens.llm.arrays import lengths_to_offsets
from wardlens.llm.batches import cache_per_worker
from wardlens.llm.texts import Texts, is_space

TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger batches contain more repeated words, so they benefit more from deduplication.
ENCODE_BATCH_BYTES = 2 * 2**20

# These limits keep each worker's chunk cache to about 100 MB.
_MAX_CACHED_CHUNKS = 690_000
_MAX_CACHED_CHUNK_BYTES = 64
_CHUNKS_PER_CALL = 500

# Combines every kind of word ending with every kind of whitespace and word start.
_PROBE_TEXT = "".join(
    "".join(parts)
    for parts in product(
        ["a", "É", "7", ".", "'"], [" ", "  ", "\n", "\r\n\n", "\t "], "sB1("
    )
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> Texts:
    return Texts(
        np.ascontiguousarray(ids, TOKEN_ID_DTYPE).view(np.uint8),
        offsets * TOKEN_ID_DTYPE.itemsize,
    )


def unpack_ids(packed_ids: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Unpack token IDs into a flat array and per-text offsets."""
    return (
        packed_ids.data.view(TOKEN_ID_DTYPE),
        packed_ids.offsets // TOKEN_ID_DTYPE.itemsize,
    )


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that applies the tokenizer's normalizer and pre-tokenizer to a text."""
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _chunk_offsets(texts: Texts) -> np.ndarray:
    """Return chunk offsets, splitting before ASCII whitespace that follows known non-whitespace."""
    data = texts.data
    ends_non_space = (data > 0x20) & (data < 0x7F)
    # No two-byte UTF-8 character from U+00C0 onward is whitespace.
    ends_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_space[:-1] & is_space(data[1:])
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _can_split_on_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether pre-tokenizing chunk by chunk matches pre-tokenizing the whole text."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or token.content.split() != [token.content]
        for token in added_tokens
    ):
        return False
    probe = _PROBE_TEXT.encode()
    pre_tokenize = make_pre_tokenizer(tokenizer)
    boundaries = _chunk_offsets(Texts.of(pa.array([probe])))
    chunks = (probe[start:end].decode() for start, end in pairwise(boundaries))
    return [word for chunk in chunks for word in pre_tokenize(chunk)] == pre_tokenize(
        _PROBE_TEXT
    )


class ChunkEncoder:
    """Base encoder that tokenizes texts chunk by chunk, using a bounded cache with no eviction.

    A chunk is a word with its leading whitespace, or the whole text if the tokenizer's words can
    span whitespace. Subclasses implement ``encode_chunks`` to handle cache misses.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._may_cut = _can_split_on_spaces(tokenizer)
        self._known: dict[bytes, bytes] = {}

    def encode_chunks(self, chunks: list[str]) -> Texts:
        raise NotImplementedError

    def encode(self, texts: Texts) -> Texts:
        """Return the packed token IDs of each text."""
        boundaries = (
            _chunk_offsets(texts) if self._may_cut else np.unique(texts.offsets)
        )
        chunk_indices, distinct = Texts(texts.data, boundaries).numbered()
        chunks = distinct.to_arrow().to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, chunks)), pa.large_binary())
        misses = np.flatnonzero(cached.is_null().to_numpy(zero_copy_only=False))
        encoded = self.encode_chunks(
            [chunk.decode(errors="replace") for chunk in chunks[misses]]
        )
        encoded = encoded.to_arrow()

        free_slots = _MAX_CACHED_CHUNKS - len(self._known)
        cacheable = np.flatnonzero(distinct.lengths[misses] <= _MAX_CACHED_CHUNK_BYTES)[
            :free_slots
        ]
        self._known.update(
            zip(chunks[misses[cacheable]], encoded.take(cacheable).to_numpy(False))
        )

        source_indices = np.arange(len(chunks))
        source_indices[misses] = len(chunks) + np.arange(len(misses))
        ids = Texts.of(
            pa.concat_arrays([cached, encoded]).take(source_indices[chunk_indices])
        )
        return Texts(ids.data, ids.offsets[np.searchsorted(boundaries, texts.offsets)])


class LibraryEncoder(ChunkEncoder):
    """Encoder backed by ``tokenizers``. Does not add special tokens, truncate or pad."""

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1
        super().__init__(self._tokenizer)

    def encode_chunks(self, chunks: list[str]) -> Texts:
        ids, counts = [], np.zeros(len(chunks), np.int64)
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            np.add.at(counts, start + np.array(encoding.word_ids, np.int64), 1)
        return pack_ids(np.array(ids, TOKEN_ID_DTYPE), lengths_to_offsets(counts))

    def documents(self, text: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text, append ``end_id``, and return the token IDs and document offsets."""
        ids, offsets = unpack_ids(self.encode(Texts.of(text)))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, encoder_cls: type = LibraryEncoder
) -> Callable[[], ChunkEncoder]:
    """Return a getter for each worker's encoder. Executors do not need the tokenizer file."""
    return cache_per_worker(
        spark, encoder_cls, Path(tokenizer_path).read_text(encoding="utf-8")
    )
