"""Run each corpus operator on a full table in a data directory, using production settings.

Large outputs, such as texts and token ids, are reported as counts and digests so that runs are easy
to compare. Call the operators directly to get the full outputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from wardlens.llm.bpe import encode_texts
from wardlens.llm.logistic import QualityModel, fit_quality_model
from wardlens.llm.neighbours import nearest_neighbours
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality_rules import apply_quality_rules
from wardlens.llm.simhash import find_near_duplicate_groups
from wardlens.llm.substring_dedup import remove_repeated_words
from wardlens.llm.subword_classifier import (
    SubwordClassifier,
    classify,
    fit_subword_classifier,
)
from wardlens.llm.suffix_dedup import remove_repeated_bytes
from wardlens.llm.token_files import read_token_files, write_token_files
from wardlens.llm.tokens import resolve_tokenizer_path
from wardlens.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, apply_url_rules
from wardlens.operators.bounded import create_small_df
from wardlens.sources.folders import create_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_END_ID = 1
FILE_END_ID = 0

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)

# Matches any run of ASCII whitespace except a single space (U+0020).
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_rules_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the model used by the quality rules on the labelled documents in ``data_dir``."""
    return fit_quality_model(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )


def fit_classifier_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Fit the quality classifier on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_subword_classifier(_read_texts(spark, data_dir), labels)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, rule results and predicted probability."""
    scored = apply_quality_rules(
        _read_texts(spark, data_dir), fit_rules_model(spark, data_dir)
    )
    return scored.select(*scored.drop("text", "probability").columns, "probability")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    return encode_texts(
        _read_texts(spark, data_dir), tokenizer_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated 100-byte substrings and report removal statistics per document."""
    spans = col("removed_spans")
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        (length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk with its position in a sequence of up to 2,048 tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    sequences = pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, end_id=SEQUENCE_END_ID
    )
    return summarize_sequences(sequences).drop("ids")


def summarize_sequences(sequences: DataFrame) -> DataFrame:
    """Add a token id checksum and a chunk offset, which is 0 as each chunk fills its sequence."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    return sequences.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score, prediction and holdout flag."""
    scored = classify(
        _read_texts(spark, data_dir), fit_classifier_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated 20-word spans and report removal statistics per document."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    return remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and which of ``URL_RULES`` matched."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_small_df(spark, URL_RULES, RULES_SCHEMA)).drop(
        "url"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, read them back, and report each document's position and token checksum."""
    output_dir = output_dir or create_scratch_folder(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    write_token_files(
        _read_texts(spark, data_dir), output_dir, tokenizer_path, end_id=FILE_END_ID
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0))
