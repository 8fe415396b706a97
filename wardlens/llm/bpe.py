"""Encode and decode text with a byte-pair vocabulary in the JSON format of ``tokenizers``.

The library is used only for normalization and pre-tokenization; ``merge_tree`` applies the merges.
"""

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from wardlens.llm.arrays import bounded_slices, lengths_to_offsets, sum_by_list
from wardlens.llm.batches import (
    SLICE_BYTES,
    Columns,
    flatten_lists,
    with_computed_columns,
)
from wardlens.llm.merge_tree import TOMBSTONE, MergeRules, merge_words
from wardlens.llm.texts import Texts
from wardlens.llm.tokens import (
    ChunkEncoder,
    pack_ids,
    broadcast_encoder,
    unpack_ids,
    make_pre_tokenizer,
)

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level BPE maps these bytes to their own code points, and the rest, in order, from U+0100 up.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_BYTE_OF_CHARACTER = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(code): byte
    for code, byte in enumerate(sorted({*range(256)} - {*_VISIBLE_BYTES}), 0x100)
}


def _check_supported(description: dict) -> None:
    model = description["model"]
    decoder = description["decoder"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    for token in description["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if model["type"] != "BPE":
        unsupported.append(f"a {model['type']} model")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if unsupported:
        raise ValueError(
            f"This tokenizer needs what is not supported: {', '.join(unsupported)}."
        )


def _token_to_bytes(token: str) -> bytes:
    if all(character in _BYTE_OF_CHARACTER for character in token):
        return bytes(map(_BYTE_OF_CHARACTER.get, token))
    return token.encode()


class BpeCodec(ChunkEncoder):
    """Batch BPE encoder and decoder that matches the output of the ``tokenizers`` library."""

    def __init__(self, description: str):
        config = json.loads(description)
        _check_supported(config)
        model = config["model"]
        self._is_byte_level = config["decoder"] is not None
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": {"vocab": {}, "merges": []}})
        )
        super().__init__(tokenizer)
        self._split_words = make_pre_tokenizer(tokenizer)

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._rules = MergeRules(
            {
                (vocab[left], vocab[right]): (rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            }
        )
        # Add one sentinel entry; code points above the vocabulary's range are clipped to it.
        alphabet = [chr(code) for code in range(ord(max("".join(vocab))) + 2)]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab.get(char, TOMBSTONE) for char in alphabet])
        self._last_ids = np.array(
            [vocab.get(char + word_suffix, TOMBSTONE) for char in alphabet]
        )

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        to_bytes = _token_to_bytes if self._is_byte_level else str.encode
        tokens = {
            token_id: to_bytes(token)
            for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())

    def encode_chunks(self, chunks: list[str]) -> Texts:
        words, chunk_offsets, added_ids = [], [0], {}
        for chunk in chunks:
            for segment in self._added_pattern.split(chunk):
                if segment in self._added:
                    # Use a one-symbol placeholder for the added token, so no merge applies to it.
                    added_ids[len(words)] = self._added[segment]
                    words.append(" ")
                else:
                    words += filter(None, self._split_words(segment))
            chunk_offsets.append(len(words))
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<i4")
        symbols = self._inner_ids.take(code_points, mode="clip")
        last_idx = offsets[1:] - 1
        symbols[last_idx] = self._last_ids.take(code_points[last_idx], mode="clip")
        symbols[offsets[list(added_ids)]] = list(added_ids.values())
        ids, offsets = merge_words(symbols, offsets, self._rules)
        return pack_ids(ids, offsets[chunk_offsets])

    def id_lists(self, text: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(self.encode(Texts.of(text)))
        return pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each id list to text. Without a decoder, tokens are joined with spaces."""
        ids, counts = flatten_lists(id_lists)
        ids = ids.fill_null(TOMBSTONE).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        counts = sum_by_list(
            tokens.is_valid().to_numpy(False), lengths_to_offsets(counts)
        )
        token_lists = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self._is_byte_level else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_texts(
    docs: DataFrame, tokenizer_path: str, *, round_trip: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. With ``round_trip``, also add ``decoded``.

    Existing columns with these names are replaced. No special tokens are inserted, and there is no
    truncation, padding or shuffle. A special token that appears in the text is encoded as its id.
    Null or empty text produces no ids.
    """
    get_codec = broadcast_encoder(docs.sparkSession, tokenizer_path, BpeCodec)

    def encode(text: pa.Array) -> Columns:
        ids = get_codec().id_lists(text)
        return [ids, get_codec().decode(ids)] if round_trip else [ids]

    schema = "ids array<int>, decoded string" if round_trip else "ids array<int>"
    return with_computed_columns(docs, ["text"], encode, schema)


def _id_slices(id_lists: pa.Array) -> Iterator[slice]:
    return bounded_slices(lengths_to_offsets(flatten_lists(id_lists)[1]), SLICE_BYTES)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null and unknown ids are skipped, a null list is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    get_codec = broadcast_encoder(df.sparkSession, tokenizer_path, BpeCodec)
    return with_computed_columns(
        df, ["ids"], lambda ids: [get_codec().decode(ids)], "decoded string", _id_slices
    )
