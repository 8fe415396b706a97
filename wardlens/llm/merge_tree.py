"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf ``i`` packs the rank of the pair starting at symbol ``i`` (high bits) with ``i`` (low bits).
Each internal node holds the minimum of its children, so the root identifies the leftmost pair of
lowest rank. A merge updates three leaves, each propagating to the root in logarithmic time.
"""

from collections.abc import Mapping

import numpy as np

from wardlens.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sum_by_list,
)

# Sentinel for a symbol removed by a merge, or for a position outside the word.
TOMBSTONE = -1

_MAX_POSITIONS = 2**32
_NO_RANK = 2**30
_NO_PAIR = _NO_RANK * _MAX_POSITIONS

# With fewer words than this in a size bucket, NumPy's call overhead makes plain Python faster.
_MIN_VECTORIZED_WORDS = 24


class MergeRules:
    """Lookup table from each mergeable pair of token ids to its rank and merged id."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        self.by_pair = dict(rules)
        rows = sorted(
            (left * _MAX_POSITIONS + right, *rule)
            for (left, right), rule in rules.items()
        )
        sentinel = (np.iinfo(np.int64).max, _NO_RANK, TOMBSTONE)
        self._pairs, self._ranks, self._merged = np.array([*rows, sentinel]).T.copy()

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each pair's rank and merged id. Pairs without a rule get rank ``_NO_RANK``."""
        pairs = left * _MAX_POSITIONS + right
        rows = np.searchsorted(self._pairs, pairs)
        return (
            np.where(self._pairs[rows] == pairs, self._ranks[rows], _NO_RANK),
            self._merged[rows],
        )


def merge_word(word: list[int], rules: MergeRules) -> list[int]:
    """Merge one word until no rule applies. Removed symbols are returned as ``TOMBSTONE``."""
    size, symbols = len(word), [*word, TOMBSTONE]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))

    def get_leaf_key(pos: int) -> int:
        rule = rules.by_pair.get((symbols[pos], symbols[next_pos[pos]]))
        return rule[0] * _MAX_POSITIONS + pos if rule else _NO_PAIR

    tree = [_NO_PAIR] * size + [get_leaf_key(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def update_tree(pos: int) -> None:
        node, min_key = size + pos, get_leaf_key(pos)
        while node and tree[node] != min_key:
            tree[node] = min_key
            node, min_key = node // 2, min(min_key, tree[node ^ 1])

    while size and tree[1] < _NO_PAIR:
        left = tree[1] % _MAX_POSITIONS
        right = next_pos[left]
        symbols[left], symbols[right] = (
            rules.by_pair[symbols[left], symbols[right]][1],
            TOMBSTONE,
        )
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, left, max(prev_pos[left], 0)):
            update_tree(pos)
    return symbols[:-1]


def merge_words_vectorized(words: np.ndarray, rules: MergeRules) -> np.ndarray:
    """Vectorized ``merge_word`` for a matrix padded with ``TOMBSTONE`` to a power-of-two width.

    Each word has its own tree, and each iteration applies one merge to every unfinished word.
    """
    num_words, size = words.shape
    symbols = np.column_stack([words, np.full(num_words, TOMBSTONE)])
    next_pos = np.tile(np.arange(1, size + 2), (num_words, 1))
    prev_pos = np.maximum(next_pos - 2, 0)
    tree = np.empty((num_words, 2 * size), np.int64)
    tree[:, size:] = rules.find(symbols[:, :-1], symbols[:, 1:])[
        0
    ] * _MAX_POSITIONS + np.arange(size)
    level_widths = [size >> height for height in range(1, size.bit_length())]
    for width in level_widths:
        children = tree[:, 2 * width : 4 * width]
        tree[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    flat_tree = tree.reshape(-1)

    def update_trees(rows: np.ndarray, positions: np.ndarray) -> None:
        ranks, _ = rules.find(
            symbols[rows, positions], symbols[rows, next_pos[rows, positions]]
        )
        base = rows * 2 * size
        node = size + positions
        min_key = ranks * _MAX_POSITIONS + positions
        for _ in level_widths:
            flat_tree[base + node] = min_key
            node, min_key = node >> 1, np.minimum(min_key, flat_tree[base + (node ^ 1)])
        flat_tree[base + 1] = min_key

    rows = np.arange(num_words)
    while len(rows := rows[tree[rows, 1] < _NO_PAIR]):
        left = tree[rows, 1] % _MAX_POSITIONS
        right = next_pos[rows, left]
        _, symbols[rows, left] = rules.find(symbols[rows, left], symbols[rows, right])
        symbols[rows, right] = TOMBSTONE
        next_pos[rows, left] = successor = next_pos[rows, right]
        prev_pos[rows, successor] = left
        for positions in (right, left, prev_pos[rows, left]):
            update_trees(rows, positions)
    return symbols[:, :-1]


def _drop_tombstones(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return symbols[symbols != TOMBSTONE], lengths_to_offsets(
        sum_by_list(symbols != TOMBSTONE, offsets)
    )


def merge_words(
    symbols: np.ndarray, offsets: np.ndarray, rules: MergeRules
) -> tuple[np.ndarray, np.ndarray]:
    """Apply merges to each word, dropping ``TOMBSTONE`` symbols. Return token ids and offsets."""
    symbols, offsets = _drop_tombstones(symbols, offsets)
    lengths = np.diff(offsets)
    _, heights = np.frexp(np.maximum(lengths - 1, 0))
    for height in np.unique(heights[lengths > 1]).tolist():
        word_idx = np.flatnonzero(heights == height)
        if len(word_idx) < _MIN_VECTORIZED_WORDS:
            for start, end in zip(offsets[word_idx], offsets[word_idx + 1]):
                symbols[start:end] = merge_word(symbols[start:end].tolist(), rules)
        else:
            positions = concat_ranges(offsets[word_idx], lengths[word_idx])
            matrix_idx = parent_indices(lengths[word_idx]), concat_ranges(
                0, lengths[word_idx]
            )
            words = np.full((len(word_idx), 2**height), TOMBSTONE)
            words[matrix_idx] = symbols[positions]
            symbols[positions] = merge_words_vectorized(words, rules)[matrix_idx]
    return _drop_tombstones(symbols, offsets)
