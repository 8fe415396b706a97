"""A fastText-style text classifier using learned subword embeddings.

Word and character n-grams are hashed into buckets, each with its own embedding. A document's
n-gram embeddings are mean-pooled, and a softmax layer maps the result to class probabilities
(Joulin et al., "Bag of tricks for efficient text classification", 2016).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from wardlens.llm.batches import Columns, columns_except, with_computed_columns
from wardlens.llm.ngrams import (
    NgramBag,
    NgramHasher,
    SampleLimits,
    fit_on_executor,
    sample_labelled_docs,
)
from wardlens.llm.texts import Texts, Words

_NUM_CLASSES = 2
# Each n-gram has a tiny weight in the document mean, so embeddings need a much higher learning
# rate than the output layer.
_EMBEDDING_BOOST = 300.0
# Skip the update when an example's prediction error is below this, as its gradient is negligible.
_ERROR_TOLERANCE = 1e-3


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class SubwordClassifier:
    """Model parameters: one embedding per hash bucket, and the softmax weights and biases."""

    hasher: NgramHasher
    embeddings: np.ndarray
    output: np.ndarray
    biases: np.ndarray


@dataclass(frozen=True)
class TrainingSchedule:
    """SGD settings, with one example per step and a learning rate that decays linearly to 0.

    Training runs for ``epochs`` epochs, or more if needed to reach ``min_steps``.
    """

    epochs: int = 4
    min_steps: int = 4000
    rate: float = 0.1
    seed: int = 42


def _train(
    size: int,
    dimensions: int,
    schedule: TrainingSchedule,
    bags: Sequence[NgramBag],
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rng = np.random.default_rng(schedule.seed)
    embeddings = np.zeros((size, dimensions), np.float32)
    biases = np.zeros(_NUM_CLASSES, np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, _NUM_CLASSES)).astype(
        np.float32
    )
    epochs = (
        max(schedule.epochs, math.ceil(schedule.min_steps / len(bags))) if bags else 1
    )
    rows = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for row, lr in zip(
        rows, np.linspace(schedule.rate, 0, len(rows), dtype=np.float32)
    ):
        buckets, weights = bags[row]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = weights @ vectors
        errors = softmax(doc_embedding @ output + biases)
        errors[labels[row]] -= 1
        if -errors[labels[row]] < _ERROR_TOLERANCE:
            continue
        embeddings[buckets] = vectors - np.outer(
            weights, _EMBEDDING_BOOST * lr * output @ errors
        )
        output -= lr * np.outer(doc_embedding, errors)
        biases -= lr * errors
    return embeddings, output, biases


def fit_subword_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(),
    hasher: NgramHasher = NgramHasher(),
    dimensions: int = 16,
    schedule: TrainingSchedule = TrainingSchedule(),
) -> SubwordClassifier:
    """Train a binary (0/1) classifier on a sample of labelled documents, capped by ``limits``.

    Training is deterministic regardless of input partitioning. If there are no labelled rows, the
    model scores every text as 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label_col, limits)
    train_fn = partial(_train, hasher.buckets, dimensions, schedule)
    return SubwordClassifier(hasher, *fit_on_executor(sample, hasher, train_fn))


def _score(
    hasher: NgramHasher, votes: np.ndarray, biases: np.ndarray, text: pa.Array
) -> Columns:
    ngrams = hasher.ngrams(Words.of(Texts.of(text)))
    logits = (
        np.column_stack([ngrams.mean_of(bucket_logits) for bucket_logits in votes])
        + biases
    )
    return [softmax(logits)[:, 1]]


def classify(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Existing columns with these names are overwritten. Each row is scored independently on its full
    ``text``, without a shuffle. Null texts and texts with no words embed to the zero vector, so
    their score depends only on the biases.
    """
    # Mean pooling and the output layer are both linear, so tasks only need per-bucket logits.
    bucket_logits = model.output.T @ model.embeddings.T
    score_fn = partial(_score, model.hasher, bucket_logits, model.biases)
    scored = with_computed_columns(docs, ["text"], score_fn, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def keep_by_classifier(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.3
) -> DataFrame:
    """Return the rows for which ``classify`` predicts 1, with the input columns unchanged."""
    rows = docs.select("text", struct(*columns_except(docs)).alias("row"))
    return classify(rows, model, threshold).filter("predicted = 1").select("row.*")
