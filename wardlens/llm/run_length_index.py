"""A run-length Burrows-Wheeler transform (BWT) index, with suffix array samples at run boundaries.

The BWT of a block of texts lists the symbol preceding each suffix, in sorted suffix order.
Repetitive text yields few runs, and the index stores a few integers per run and per text, not per
byte (Gagie, Navarro and Prezza, "Optimal-time text indexing in BWT-runs bounded space", 2018).
"""

from dataclasses import dataclass

import numpy as np

from wardlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    find_roots,
    run_offsets,
    is_run_start,
)
from wardlens.llm.texts import Texts

# Alphabet: the end-of-block sentinel, the end-of-text separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS = 9
_SYMBOLS_PER_KEY = 5


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative keys. Packing the index into spare bits is much faster than ``argsort``."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed >> index_bits, packed & (1 << index_bits) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, np.int64))
    keys = np.zeros(size, np.int64)
    for shift in range(_SYMBOLS_PER_KEY):
        keys = keys << _SYMBOL_BITS | padded[shift : shift + size]
    suffixes = np.arange(size)
    ranks = np.empty(size, np.int64)
    tied_rows = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(tied_rows):
        keys, order = _sort_with_indices(keys)
        suffixes[tied_rows] = tied_suffixes = suffixes[tied_rows[order]]
        is_group_start = is_run_start(keys)
        ranks[tied_suffixes] = tied_ranks = np.maximum.accumulate(
            tied_rows * is_group_start
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied_rows = tied_rows[unresolved]
        keys = (
            tied_ranks[unresolved] * size
            + ranks[tied_suffixes[unresolved] + prefix_length]
        )
        prefix_length *= 2
    return suffixes


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's longest common prefix (LCP) length, stopping at text boundaries."""
    lengths = np.zeros(len(left), np.int64)
    active_pairs, offset = np.arange(len(left)), 0
    while len(active_pairs):
        current = symbols[left + offset]
        matches = np.flatnonzero(
            (current == symbols[right + offset]) & (current >= _FIRST_BYTE)
        )
        active_pairs = active_pairs[matches]
        left = left[matches]
        right = right[matches]
        offset += 1
        lengths[active_pairs] = offset
    return lengths


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length BWT index.

    A row is a suffix's rank. A position counts bytes plus one separator per text.
    """

    # Per run: its first row, and that row's LF mapping (the row of the suffix one symbol longer).
    run_rows: np.ndarray
    longer_rows: np.ndarray
    # Per run: the position of the suffix preceding the LF-mapped row, and their LCP length.
    # The position comes from the sample at the end of the previous run of the same symbol.
    sampled_sources: np.ndarray
    sampled_lengths: np.ndarray
    # Per text: its length, and the row of its separator.
    text_lengths: np.ndarray
    separator_rows: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "RunLengthIndex":
        """Build the index for ``texts``. The full suffix array is only needed at build time."""
        symbols = np.insert(
            texts.data + np.int16(_FIRST_BYTE), texts.offsets[1:], _SEPARATOR
        )
        symbols = np.append(symbols, np.int16(_END))
        suffixes = build_suffix_array(symbols)
        bwt = symbols[suffixes - 1]
        runs = run_offsets(bwt)
        symbol_order = np.argsort(bwt[runs[:-1]], kind="stable")
        lf_rows, previous_runs = np.empty((2, len(symbol_order)), np.int64)
        lf_rows[symbol_order] = lengths_to_offsets(np.diff(runs)[symbol_order])[:-1]
        previous_runs[symbol_order] = np.roll(symbol_order, 1)
        first_samples = suffixes[runs[:-1]] - 1
        last_samples = suffixes[runs[1:] - 1] - 1
        sources = last_samples[previous_runs]
        return cls(
            run_rows=runs[:-1],
            longer_rows=lf_rows,
            sampled_sources=sources,
            sampled_lengths=_common_prefix_lengths(symbols, first_samples, sources),
            text_lengths=texts.lengths,
            separator_rows=1 + np.argsort(suffixes[1 : len(texts) + 1]),
        )

    @property
    def separators(self) -> np.ndarray:
        """The position of each text's separator."""
        return np.cumsum(self.text_lengths + 1) - 1

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and position of each suffix's longest match among smaller suffixes.

        Results are indexed by position. All texts are traversed backwards in one vectorized pass.
        Within a run, a match extends by the run's byte; at a run's first row it restarts from the
        samples.
        """
        separators = self.separators
        all_lengths, all_sources = np.zeros((2, separators[-1] + 1), np.int64)
        longest_first = np.argsort(-self.text_lengths)
        rows = self.separator_rows[longest_first]
        ends = separators[longest_first]
        sources = separators[np.argsort(self.separator_rows)][rows - 2]
        lengths = np.zeros(len(rows), np.int64)
        active_counts = len(rows) - np.cumsum(np.bincount(self.text_lengths))
        # Temporary lookups: find a row's run without searching, and keep run fields contiguous.
        row_to_run = parent_indices(np.diff(self.run_rows, append=len(all_lengths) + 1))
        run_table = np.column_stack(
            [
                self.run_rows,
                self.longer_rows,
                self.sampled_lengths,
                self.sampled_sources,
            ]
        )
        for step, count in enumerate(active_counts[:-1], 1):
            runs = run_table.take(row_to_run.take(rows[:count]), axis=0)
            run_rows, lf_rows, sampled_lengths, sampled_sources = runs.T
            offset_in_run = rows[:count] - run_rows
            lengths = np.where(offset_in_run, lengths[:count] + 1, sampled_lengths)
            sources = np.where(offset_in_run, sources[:count] - 1, sampled_sources)
            rows = lf_rows + offset_in_run
            positions = ends[:count] - step
            all_lengths[positions], all_sources[positions] = lengths, sources
        return all_lengths, all_sources

    def starts_repeat(self, length: int) -> np.ndarray:
        """Return a mask of the bytes that start a previously seen substring of ``length`` bytes.

        Matches of at least ``length`` link all occurrences of a substring into one component.
        Every occurrence but the earliest is marked as a duplicate.
        """
        lengths, sources = self.matching_statistics()
        positions = np.arange(len(lengths))
        roots = find_roots(np.where(lengths >= length, sources, positions))
        earliest = positions.copy()
        np.minimum.at(earliest, roots, positions)
        return np.delete(earliest[roots] < positions, self.separators)
