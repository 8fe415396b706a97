"""Elias-Fano coding: n ascending integers below u in about 2 + log2(u / n) bits each.

The low bits of each value are stored verbatim. Value ``i`` with the high part ``h`` sets bit
``h + i`` of a bit vector, so ``h`` can be recovered from the position of the ``i``-th set bit.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Sampling interval, in set bits. Each sample is a 32-bit position from which select starts to scan.
SELECT_STEP = 128

_WORD, _SAMPLE = np.dtype("<u8"), np.dtype("<u4")
_ALL_ONES = np.uint64(2**64 - 1)
# Fields: value count, low bits per value, low-bit word count, bit-vector word count, sample count.
_HEADER = "<5I"


def _pack_fields(values: np.ndarray, bit_offsets: np.ndarray) -> np.ndarray:
    """Pack values into 64-bit words at the given bit offsets, with one extra word of padding."""
    words = np.zeros(int(bit_offsets.max(initial=0)) // 64 + 2, _WORD)
    word_idx = (bit_offsets >> 6).astype(np.intp)
    shifts = bit_offsets & 63
    np.bitwise_or.at(words, word_idx, values << shifts)
    np.bitwise_or.at(words, word_idx + 1, values >> 1 >> (63 - shifts))
    return words


def _select_in_words(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the position of the set bit with the given zero-based rank in each word."""
    positions = np.zeros(len(words), np.uint64)
    for width in (32, 16, 8, 4, 2, 1):
        popcounts = np.bitwise_count(words >> positions & np.uint64(2**width - 1))
        is_above = ranks >= popcounts
        ranks = ranks - popcounts * is_above
        positions = positions + np.uint64(width) * is_above
    return positions


@dataclass(frozen=True)
class EliasFano:
    """A non-decreasing sequence of unsigned 64-bit integers with random access."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.uint64)
        if np.any(values[1:] < values[:-1]) or len(values) > 2**30:
            raise ValueError("Expected at most 2**30 values that never fall.")
        mean_gap = int(values[-1]) // len(values) if len(values) else 0
        low_bits = max(mean_gap.bit_length() - 1, 0)
        indices = np.arange(len(values), dtype=np.uint64)
        bit_positions = (values >> low_bits) + indices
        return cls(
            len(values),
            low_bits,
            lows=_pack_fields(values & (2**low_bits - 1), indices * low_bits),
            highs=_pack_fields(np.ones_like(bit_positions), bit_positions),
            samples=bit_positions[::SELECT_STEP].astype(_SAMPLE),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the bit vector's i-th set bit for each zero-based index i."""
        starts = self.samples[indices // SELECT_STEP]
        ranks = indices % SELECT_STEP
        word_idx = (starts >> 6).astype(np.intp)
        words = self.highs[word_idx] & (_ALL_ONES << (starts & 63))
        pending = np.arange(len(indices))
        while len(
            pending := pending[ranks[pending] >= np.bitwise_count(words[pending])]
        ):
            ranks[pending] -= np.bitwise_count(words[pending])
            word_idx[pending] += 1
            words[pending] = self.highs[word_idx[pending]]
        return word_idx.astype(np.uint64) * 64 + _select_in_words(words, ranks)

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices`` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError(f"The sequence has {self.count} values.")
        word_idx, shifts = np.divmod(indices * self.low_bits, 64)
        shifts = shifts.astype(np.uint64)
        lows = self.lows[word_idx] >> shifts | self.lows[word_idx + 1] << 1 << (
            63 - shifts
        )
        highs = self.select(indices) - indices.astype(np.uint64)
        return highs << self.low_bits | lows & (2**self.low_bits - 1)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.take([index])[0])

    def to_bytes(self) -> bytes:
        arrays = (self.lows, self.highs, self.samples)
        header = struct.pack(_HEADER, self.count, self.low_bits, *map(len, arrays))
        return header + b"".join(array.tobytes() for array in arrays)

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        """Deserialize one sequence written by ``to_bytes``, without reading past its end."""
        count, low_bits, *sizes = struct.unpack(
            _HEADER, stream.read(struct.calcsize(_HEADER))
        )
        arrays = [
            np.frombuffer(stream.read(size * dtype.itemsize), dtype, size)
            for size, dtype in zip(sizes, (_WORD, _WORD, _SAMPLE))
        ]
        return cls(count, low_bits, *arrays)
