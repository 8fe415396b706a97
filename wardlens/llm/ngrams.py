"""Feature hashing for word and character n-grams, and sampling of labelled training data."""

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, xxhash64

from wardlens.llm.arrays import (
    SpanHasher,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    sum_by_list,
)
from wardlens.llm.batches import Batches, Columns, map_batches, text_slices
from wardlens.llm.texts import SPACE, Texts, Words, is_char_start

# A text's sparse feature vector: distinct buckets and their relative n-gram frequencies.
NgramBag = tuple[np.ndarray, np.ndarray]

# Upweight word bigrams, which a word's dozen or so character n-grams would otherwise dominate.
_PAIR_WEIGHT = 4


@dataclass(frozen=True)
class NgramBatch:
    """Hashed n-grams for a batch of texts. Subword n-grams are stored once per distinct word."""

    # Per text: its word offsets. Per word: its index in the batch vocabulary and its bigram bucket.
    word_offsets: np.ndarray
    word_numbers: np.ndarray
    pair_buckets: np.ndarray
    # For whole words and for each n-gram length: the buckets, and their offsets by distinct word.
    subwords: list[tuple[np.ndarray, np.ndarray]]

    def mean_of(self, weights: np.ndarray) -> np.ndarray:
        """Return the mean bucket weight over each text's n-grams, or 0 for a text with no words."""
        sums = sum(
            sum_by_list(weights[buckets], offsets, float)
            for buckets, offsets in self.subwords
        )
        sizes = _PAIR_WEIGHT + sum(np.diff(offsets) for _, offsets in self.subwords)
        word_sums = sums[self.word_numbers] + _PAIR_WEIGHT * weights[self.pair_buckets]
        counts = sum_by_list(sizes[self.word_numbers], self.word_offsets)
        return sum_by_list(word_sums, self.word_offsets, float) / np.maximum(counts, 1)

    def bag(self, row: int) -> NgramBag:
        """Return one text's sparse vector, whose dot product with weights equals ``mean_of``."""
        word_slice = slice(self.word_offsets[row], self.word_offsets[row + 1])
        word_ids = self.word_numbers[word_slice]
        subword_buckets = [
            buckets[
                concat_ranges(
                    offsets[word_ids], offsets[word_ids + 1] - offsets[word_ids]
                )
            ]
            for buckets, offsets in self.subwords
        ]
        all_buckets = np.concatenate(
            [self.pair_buckets[word_slice].repeat(_PAIR_WEIGHT), *subword_buckets]
        )
        buckets, counts = np.unique(all_buckets, return_counts=True)
        return buckets, (counts / max(len(all_buckets), 1)).astype(np.float32)


@dataclass(frozen=True)
class NgramHasher:
    """Hashes words, word bigrams and each word's character n-grams into buckets.

    Words are padded with a space on each side before n-gram extraction. Hashing is case-sensitive.
    """

    buckets: int = 2**18
    character_lengths: tuple[int, ...] = (2, 3, 4)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.buckets >> 32).astype(np.int32)

    def ngrams(self, words: Words) -> NgramBatch:
        word_ids, vocabulary = words.spaced.numbered()
        data = np.append(np.uint8(SPACE), vocabulary.data)
        hash_spans = SpanHasher(data)
        word_hashes = hash_spans(vocabulary.offsets[:-1], vocabulary.offsets[1:] + 1)
        subwords = [(self._bucket(word_hashes), np.arange(len(vocabulary) + 1))]
        char_offsets = np.append(np.flatnonzero(is_char_start(data)), len(data))
        space_indices = np.searchsorted(char_offsets, vocabulary.offsets)
        for length in self.character_lengths:
            counts = np.maximum(np.diff(space_indices) + 2 - length, 0)
            starts = concat_ranges(space_indices[:-1], counts)
            hashes = hash_spans(char_offsets[starts], char_offsets[starts + length])
            subwords.append((self._bucket(hashes), lengths_to_offsets(counts)))
        # Hash bigrams by the difference of their word hashes, so all doubled words share a bucket.
        current = word_hashes[word_ids]
        previous = np.roll(current, 1)
        previous[words.offsets[:-1][words.counts > 0]] = 0
        return NgramBatch(
            words.offsets, word_ids, self._bucket(mix64(current - previous)), subwords
        )

    def bags(self, texts: pa.Array) -> list[NgramBag]:
        bags = []
        for rows in text_slices(texts):
            ngrams = self.ngrams(Words.of(Texts.of(texts[rows])))
            bags += map(ngrams.bag, range(rows.stop - rows.start))
        return bags


@dataclass(frozen=True)
class SampleLimits:
    """Row and byte limits for a training sample. Texts are never truncated.

    Any text larger than a tenth of ``text_bytes`` is excluded.
    """

    rows: int = 4000
    text_bytes: int = 16 * 2**20


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> DataFrame:
    """Sample ``text`` and a binary ``label`` into one partition, selected and sorted by id hash.

    Labels other than 0 or 1 and rows with a null id are ignored. Conflicting labels for an id
    resolve to 0, and duplicate ids keep the maximum text.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("int").alias("label"))
        .orderBy(*sort_keys)
        .limit(limits.rows)
    )
    num_bytes = octet_length("text")
    return (
        docs.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(num_bytes <= limits.text_bytes // 10)
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes_so_far", F.sum(num_bytes).over(Window.orderBy(*sort_keys)))
        .filter(col("bytes_so_far") <= limits.text_bytes)
        .select("text", "label")
    )


def fit_on_executor(
    sample: DataFrame,
    hasher: NgramHasher,
    fit: Callable[[list[NgramBag], np.ndarray], Sequence[np.ndarray]],
) -> Sequence[np.ndarray]:
    """Run ``fit`` on hashed ``sample_labelled_docs`` output, collecting only the fitted arrays."""

    def fit_partition(batches: Batches) -> Iterator[Columns]:
        bags, labels, buffer = [], [], io.BytesIO()
        for batch in batches:
            bags += hasher.bags(batch["text"])
            labels += batch["label"].to_pylist()
        np.savez(buffer, *fit(bags, np.array(labels, np.int64)))
        yield [pa.array([buffer.getvalue()])]

    fitted = map_batches(sample, fit_partition, "arrays binary").collect()
    if not fitted:
        # Spark schedules no task if it can determine that the sample is empty.
        return fit([], np.zeros(0, np.int64))
    return list(np.load(io.BytesIO(fitted[0].arrays)).values())
