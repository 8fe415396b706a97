"""Test that skew-resistant operators match their Spark equivalents and distribute hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, lag, spark_partition_id

from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    collect_tuples,
)
from wardlens.functions.numbers import percent_label, rounded_quotient
from wardlens.operators.bounded import collect_bounded, map_lookup
from wardlens.operators.keyed import merge, latest_per_key
from wardlens.operators.lookup import KeySet, lookup_join
from wardlens.operators.ordering import with_row_number, with_lag
from wardlens.options import BROADCAST_BYTES, Option
from wardlens.session import run_concurrently, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    key_expr = (
        "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN concat('k', id % 500) END AS key"
    )
    return spark.range(24_000, numPartitions=8).selectExpr("id", key_expr)


@pytest.fixture
def keyed(spark):
    return spark.range(400).selectExpr("concat('k', id) AS key", "id * 2 AS value")


@pytest.mark.usefixtures("either_join")
def test_lookup_join_matches_left_join(skewed, keyed):
    expected_df = skewed.join(keyed, "key", "left")
    assert_same_rows(
        collect_dicts(lookup_join(skewed, keyed, ["key"])), collect_dicts(expected_df)
    )


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed, keyed):
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES.name: 100_000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(skewed, keyed, ["key"])
        )
    with settings(spark, NO_BROADCAST_CONF | {BROADCAST_BYTES.name: 1_000}):
        assert "Broadcast" not in get_physical_plan(lookup_join(skewed, keyed, ["key"]))


def test_shuffle_lookup_join_distributes_hot_keys_evenly(spark, skewed, keyed):
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined_df = lookup_join(skewed, keyed, ["key"]).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = joined_df.toPandas()["task"].value_counts()
    assert len(partition_sizes) == 8
    assert partition_sizes.max() < 1.3 * partition_sizes.mean()


@pytest.mark.usefixtures("either_join")
def test_key_set_flags_members_and_returns_false_for_null_keys(skewed, keyed):
    keys = {row["key"] for row in collect_dicts(keyed)}
    flagged_df = KeySet(keyed, "key").flag(skewed, col("key"), "is_key")
    expected = [row | {"is_key": row["key"] in keys} for row in collect_dicts(skewed)]
    assert_same_rows(collect_dicts(flagged_df), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).selectExpr(
        "id", "string(id % 3) AS kind", "hash(id) % 7 AS score"
    )
    order_by = [desc("score"), asc("id")]
    row_number = F.row_number().over(Window.partitionBy("kind").orderBy(*order_by))
    with settings(spark, NO_COALESCE_CONF):
        actual = collect_dicts(with_row_number(df, order_by, within="kind"))
    assert actual == collect_dicts(
        df.withColumn("position", row_number).orderBy("kind", "position")
    )


def test_with_lag_matches_window_lag_across_partitions_and_gaps(spark):
    df = spark.range(300).selectExpr("id % 2 AS kind", "id * id AS moment")
    actual_df = with_lag(
        df,
        col("moment"),
        group="kind",
        order=["moment"],
        slice_by=expr("moment div 500"),
    )
    window_lag = lag("moment").over(Window.partitionBy("kind").orderBy("moment"))
    assert_same_rows(
        collect_dicts(actual_df), collect_dicts(df.withColumn("previous", window_lag))
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.sql("VALUES ('a', 1, 9, 'old'), ('a', 2, 1, NULL), ('b', 1, 1, 'only')")
    latest_df = latest_per_key(
        df.toDF("key", "day", "serial", "value"), ["key"], ["day", "serial"]
    )
    assert sorted(collect_tuples(latest_df)) == [("a", 2, 1, None), ("b", 1, 1, "only")]


def test_map_lookup_handles_large_mapping(spark):
    mapping = {f"é{number}": number for number in range(500)}
    keys_df = spark.range(-1, 502).selectExpr("concat('é', nullif(id, 501)) AS key")
    actual = collect_tuples(
        keys_df.select("key", map_lookup(col("key"), mapping, "int"))
    )
    assert dict(actual) == mapping | dict.fromkeys(["é-1", "é500", None])


def test_merge_updates_only_changed_rows(spark):
    target_df = spark.sql(
        "VALUES (1, NULL, 'then'), (2, 'x', 'then'), (3, 'x', 'then')"
    )
    source_df = spark.sql("VALUES (1, NULL, 'now'), (2, NULL, 'now'), (4, 'x', 'now')")
    input_dfs = (df.toDF("key", "value", "stamp") for df in (target_df, source_df))
    assert sorted(collect_tuples(merge(*input_dfs, ["key"], ["value"]))) == [
        (1, None, "then", "unchanged"),
        (2, None, "now", "updated"),
        (3, "x", "then", "unchanged"),
        (4, "x", "now", "inserted"),
    ]


def test_collect_bounded_raises_instead_of_truncating(spark):
    limit = Option("spark.wardlens.maxThings", 3)
    assert len(collect_bounded(spark.range(3), limit, "things")) == 3
    with pytest.raises(
        ValueError, match="more than 3 things. Raise spark.wardlens.maxThings"
    ):
        collect_bounded(spark.range(4), limit, "things")
    with settings(spark, {limit.name: 4}):
        assert len(collect_bounded(spark.range(4), limit, "things")) == 4


def test_rounded_quotient_rounds_half_away_from_zero_without_double_rounding(spark):
    operands_df = spark.sql(
        "VALUES (201, 200), (-201, 200), (100499999999, 100000000000), (1, 0)"
    )
    rounded_df = operands_df.select(rounded_quotient(col("col1"), col("col2"), 2))
    assert collect_tuples(rounded_df) == [(1.01,), (-1.01,), (1.0,), (None,)]


def test_percent_label_rounds_exact_double_half_to_even(spark):
    shares_df = spark.range(2_001).select((col("id") / 2_000 * 100).alias("share"))
    for share, label in collect_tuples(
        shares_df.select("share", percent_label(col("share")))
    ):
        assert label == f"{share:.1f}%"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
