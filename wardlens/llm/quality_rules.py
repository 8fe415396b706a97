"""Filter documents using word-level heuristics and a calibrated quality model."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wardlens.llm.arrays import (
    spans_to_mask,
    parent_indices,
    concat_ranges,
    sum_by_list,
)
from wardlens.llm.batches import (
    Columns,
    columns_except,
    flatten_lists,
    with_computed_columns,
)
from wardlens.llm.logistic import QualityModel
from wardlens.llm.texts import Texts, Words, is_space, is_char_start

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
               n_repeat_words long, probability double"""


@dataclass(frozen=True)
class QualityThresholds:
    """A document must meet all three thresholds to be kept. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def _count_duplicate_lines(texts: Texts) -> np.ndarray:
    lines, counts = flatten_lists(pc.split_pattern(texts.to_arrow(), b"\n"))
    lines = Texts.of(lines)
    has_word = sum_by_list(~is_space(lines.data), lines.offsets) > 0
    rows = parent_indices(counts)[has_word]
    line_ids = lines.numbered()[0][has_word]
    _, first_indices = np.unique(rows * len(lines) + line_ids, return_index=True)
    return np.bincount(np.delete(rows, first_indices), minlength=len(texts))


def _count_repeated_words(words: Words, word_ids: np.ndarray) -> np.ndarray:
    counts = words.window_counts(REPEAT_WINDOW)
    starts = concat_ranges(words.offsets[:-1], counts)
    ngram_ids = parent_indices(counts)
    for shift in range(REPEAT_WINDOW):
        ngram_ids = _dictionary_encode(
            ngram_ids * len(words) + word_ids[starts + shift]
        )
    repeats = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return sum_by_list(
        spans_to_mask(repeats, repeats + REPEAT_WINDOW, len(words)), words.offsets
    )


def _compute_metrics(model: QualityModel, text: pa.Array) -> Columns:
    texts = Texts.of(text)
    words = Words.of(texts)
    ngrams = model.hasher.ngrams(words)
    return (
        words.counts,
        sum_by_list(is_char_start(texts.data) & ~is_space(texts.data), texts.offsets),
        sum_by_list(_IS_SYMBOL[texts.data], texts.offsets),
        _count_duplicate_lines(texts),
        _count_repeated_words(words, ngrams.word_numbers),
        model.probabilities(ngrams),
    )


def apply_quality_rules(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and flags without a shuffle, replacing any columns of the same name.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``SYMBOLS``)
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``probability``: the model's predicted probability that the text is high quality
    - ``base_failed``: the text has too few words, or too high a fraction of repeated words
    - ``kept``: not ``base_failed``, and ``probability`` meets the threshold

    Each row is evaluated independently on its full ``text``. Null text is treated as empty, so
    it fails.
    """
    metrics = with_computed_columns(
        docs, ["text"], partial(_compute_metrics, model), _METRICS_SCHEMA
    )
    word_count = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    base_failed = (word_count < thresholds.min_words) | is_repetitive
    is_kept = ~base_failed & (col("probability") >= thresholds.min_probability)
    return metrics.withColumns({"base_failed": base_failed, "kept": is_kept})


def keep_by_rules(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with their original columns unchanged."""
    rows = docs.select("text", struct(*columns_except(docs)).alias("row"))
    return apply_quality_rules(rows, model, thresholds).filter("kept").select("row.*")
