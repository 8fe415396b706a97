"""Skew-resistant lookup joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    zeroifnull,
)

from wardlens.options import BROADCAST_BYTES
from wardlens.session import get_parallelism
from wardlens.sources.folders import materialize

# A key is hot if it has at least this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001

_BYTES_PER_VALUE = 16
# Arrays and structs take up to this multiple of their JSON-encoded size.
_NESTED_OVERHEAD = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold. Scans the data once."""
    row_bytes = lit(_BYTES_PER_VALUE * len(df.columns))
    for column, sql_type in df.dtypes:
        if sql_type in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(column))
        elif "<" in sql_type:
            row_bytes += _NESTED_OVERHEAD * zeroifnull(octet_length(to_json(column)))
    total_bytes = df.agg(zeroifnull(F.sum(row_bytes))).first()[0]
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` is small, else a sort-merge join. Assumes no hot keys."""
    return df.hint("broadcast" if fits_broadcast(df) else "merge")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join with a shuffle, salting hot keys to spread their rows across all partitions.

    A frequent-items sketch finds the hot keys, including null, and their ``lookup_df`` rows are
    replicated to every partition. The salt is the row's input partition ID, which also spreads
    identical rows and routes each row to the same partition on a retry.
    """
    num_partitions = get_parallelism(df.sparkSession)
    key_hash = f"xxhash64({', '.join(key)})"
    hot_hashes = (
        df.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = expr(
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )
    default_salt = expr(f"int(pmod({key_hash}, {num_partitions}))")
    row_salt = when(is_hot, spark_partition_id() % num_partitions).otherwise(
        default_salt
    )
    lookup_salts = when(is_hot, sequence(lit(0), lit(num_partitions - 1))).otherwise(
        array(default_salt)
    )

    def partition_by_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.withColumn("task", salt).repartitionById(num_partitions, "task")

    joined_df = partition_by_salt(df, row_salt).join(
        partition_by_salt(lookup_df, explode(lookup_salts)), [*key, "task"], "left"
    )
    return joined_df.drop("task")


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Left-join a materialized table with few rows per key: broadcast if small, otherwise salted."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(key), "left")
    return salted_left_join(df, lookup_df, key)


def inner_lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run ``lookup_join`` as an inner join."""
    joined_df = lookup_join(df, lookup_df.withColumn("is_listed", lit(True)), key)
    return joined_df.filter("is_listed").drop("is_listed")


def prefilter_by_keys(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Drop unmatched rows ahead of a later join, if the keys can be broadcast to avoid a shuffle."""
    keys_df = lookup_df.select(key)
    return (
        df.join(broadcast(keys_df), key, "left_semi") if fits_broadcast(keys_df) else df
    )


def anti_join_aggregated(
    aggregated_df: DataFrame, lookup_df: DataFrame, key: str
) -> DataFrame:
    """Return the aggregated rows whose key is not in ``lookup_df``.

    Uses a left join and a filter because Spark would push an anti join below the aggregate, where
    a hot key still has all its rows.
    """
    keys_df = lookup_df.select(key, lit(True).alias("matched"))
    return (
        aggregated_df.join(keys_df, key, "left")
        .filter(col("matched").isNull())
        .drop("matched")
    )


class KeySet:
    """The unique keys of a materialized table, for membership tests. Their size is checked once."""

    def __init__(self, df: DataFrame, key: str):
        self._keys = df.select(col(key).alias("sought"))
        self._is_small = fits_broadcast(self._keys)

    def flag(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add a boolean column ``name``: whether ``value`` is in the key set, and false for null.

        If the key set is too large to broadcast, the unmatched values are computed first. There
        are usually few of them, so ``df`` itself still avoids a shuffle.
        """
        probe_df = df.withColumn("sought", value)
        is_matched = col("listed").isNotNull()
        if self._is_small:
            lookup_df = broadcast(self._keys.withColumn("listed", lit(True)))
            joined_df = probe_df.join(lookup_df, "sought", "left")
            is_member = is_matched
        else:
            unmatched_df = anti_join_aggregated(
                probe_df.select("sought").distinct(), self._keys, "sought"
            )
            lookup_df = materialize(unmatched_df).withColumn("listed", lit(True))
            joined_df = lookup_join(probe_df, lookup_df, ["sought"])
            is_member = ~is_matched & col("sought").isNotNull()
        return joined_df.withColumn(name, is_member).drop("sought", "listed")

    def others(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is not in the key set."""
        return self.flag(df, col(column), "is_key").filter("NOT is_key").drop("is_key")
