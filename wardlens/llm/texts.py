"""NumPy representations of a batch of texts and their words.

Words are delimited by ASCII whitespace only: U+0009 to U+000D, and U+0020.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wardlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    sum_by_list,
    true_runs,
)

SPACE = ord(" ")


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= ord("\t")) & (data <= ord("\r")))


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary column, treating nulls as empty texts."""
        if len(column) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract each given span of ``data`` as a separate text."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def keep(self, mask: np.ndarray) -> "Texts":
        """Filter each text to the bytes where ``mask`` is true."""
        return Texts(
            self.data[mask], lengths_to_offsets(sum_by_list(mask, self.offsets))
        )

    def numbered(self) -> tuple[np.ndarray, "Texts"]:
        """Dictionary-encode the texts, returning indices and distinct values in first-seen order."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), Texts.of(encoded.dictionary)


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into words.

    ``starts`` and ``ends`` are byte offsets into the batch, and ``offsets`` delimits each text's
    range of words. ``spaced`` holds every word followed by a single space.
    """

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    spaced: Texts

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        in_word = ~is_space(texts.data)
        starts, ends, offsets = true_runs(in_word, texts.offsets)
        spaced_offsets = lengths_to_offsets(ends - starts + 1)
        is_word_byte = np.ones(spaced_offsets[-1], bool)
        is_word_byte[spaced_offsets[1:] - 1] = False
        spaced = np.full(len(is_word_byte), SPACE, np.uint8)
        spaced[is_word_byte] = texts.data[in_word]
        return cls(starts, ends, offsets, Texts(spaced, spaced_offsets))

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def window_counts(self, width: int) -> np.ndarray:
        """Return the number of sliding windows of ``width`` words in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def phrases(self, start_indices: np.ndarray, widths: np.ndarray | int) -> map:
        """Return an iterator of word n-grams as bytes, with words joined by single spaces."""
        starts = self.spaced.offsets[start_indices]
        ends = self.spaced.offsets[start_indices + widths] - 1
        return map(
            self.spaced.data.tobytes().__getitem__, map(slice, starts.data, ends.data)
        )
