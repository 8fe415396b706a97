"""Transfer small data, such as column names or class counts, between Spark and the driver."""

import json
import zlib
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import crc32, from_json, get, inline, lit, try_element_at

from wardlens.options import Option

_ENTRIES_PER_MAP = 16


def collect_bounded(df: DataFrame, limit_option: Option, description: str) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds the row limit."""
    limit = limit_option.of(df.sparkSession)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"Found more than {limit:,} {description}. Raise {limit_option.name} to allow that."
        )
    return rows


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small, possibly empty DataFrame that does not require a Python worker."""
    rows_literal = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    df = spark.range(1, numPartitions=1).select(inline(rows_literal))
    # limit(0) lets the optimizer detect the empty relation and prune joins and unions with it.
    return df if rows else df.limit(0)


def map_lookup(key: Column, mapping: Mapping[str, Any], value_type: str) -> Column:
    """Look up ``key`` in an in-memory mapping, returning null if it is absent.

    Spark map lookups are linear scans, so the mapping is hash-bucketed into small maps by CRC32.
    """
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_MAP + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    buckets_literal = from_json(
        lit(json.dumps(buckets)), f"array<map<string, {value_type}>>"
    )
    bucket_index = (crc32(key) % len(buckets)).cast("int") if len(buckets) > 1 else 0
    return try_element_at(get(buckets_literal, bucket_index), key)
