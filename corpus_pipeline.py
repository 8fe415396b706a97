"""Build training sequences from raw documents: quality filtering, deduplication and packing.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Both models are trained on the labelled documents in
the data directory, since a stage's own input may have no negative examples left.

The first stage filters out null, empty and short texts. From the third stage on, rows with a null
id are dropped and rows are deduplicated by id. Every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardlens.llm import queries
from wardlens.llm.documents import materialize_with_cleanup
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality_rules import keep_by_rules
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.llm.substring_dedup import drop_repeated_passages
from wardlens.llm.subword_classifier import keep_by_classifier
from wardlens.llm.tokens import resolve_tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or scored low by the calibrated quality model."""
    return keep_by_rules(docs, queries.fit_rules_model(spark, sf_dir))


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the subword classifier rejects."""
    return keep_by_classifier(docs, queries.fit_classifier_model(spark, sf_dir))


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated passages, drop fully duplicated documents, and recompute ``n_chars``."""
    return drop_repeated_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences of up to 2,048 token ``ids``, one row per sequence."""
    tokenizer_path = resolve_tokenizer_path(queries.BYTE_VOCABULARY)
    sequences = pack_documents(docs, tokenizer_path, end_id=queries.SEQUENCE_END_ID)
    return queries.summarize_sequences(sequences)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized to shared scratch space and freed once the next is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read_corpus_table(spark, sf_dir)
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)
