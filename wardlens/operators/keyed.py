"""Deduplicate rows by key and upsert changes into a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, max_by, min_by, struct


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in key]
    deduped_df = df.groupBy(*key).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("picked")
    )
    return deduped_df.select(*key, "picked.*").selectExpr(*df.columns)


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of skew.
    """
    return _select_row_per_key(df, key, order, max_by)


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key."""
    return _select_row_per_key(df, key, order, min_by)


def merge(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the upserted target rows with an ``action`` column: inserted, updated or unchanged.

    A source row replaces the target row only if they differ in one of ``compare_columns``, so
    other columns, such as a load timestamp, still reflect the row's last change. Both sides must
    have unique, non-null keys.
    """
    value_columns = [column for column in target_df.columns if column not in key]

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(*key, f"struct({', '.join(value_columns)}) AS {alias}")

    unchanged_sql = " AND ".join(
        f"old.{column} <=> new.{column}" for column in compare_columns
    )
    action = f"""CASE WHEN old IS NULL THEN 'inserted'
                      WHEN new IS NULL OR ({unchanged_sql}) THEN 'unchanged'
                      ELSE 'updated' END"""
    return (
        pack_values(target_df, "old")
        .join(pack_values(source_df, "new"), list(key), "full")
        .withColumn("action", expr(action))
        .withColumn("kept", expr("if(action = 'unchanged', old, new)"))
        .select(*key, "kept.*", "action")
        .selectExpr(*target_df.columns, "action")
    )
