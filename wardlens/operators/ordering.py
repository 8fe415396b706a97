"""Distributed ``row_number`` and ``lag`` for groups that are too large for one task.

A regular window sorts each group in a single task. These operators process slices of a group
independently, then carry over row offsets or last values from the preceding slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wardlens.operators.lookup import lookup_join
from wardlens.sources.folders import materialize, materialize_in_order


def with_row_number(
    df: DataFrame, order: Sequence[Column], within: str | None = None
) -> DataFrame:
    """Sort by ``order``, which must have no ties, and add a one-based ``position`` column.

    ``within`` restarts the numbering for each value of a column. That column must not be null.
    """
    group = col(within) if within else lit("")
    # Range partition bounds are sampled, so materialize the slices before counting their rows.
    sliced_df = materialize_in_order(
        df.withColumn("group", group)
        .orderBy("group", *order)
        .withColumns(
            {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    preceding_window = (
        Window.partitionBy("group")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_count = zeroifnull(F.sum("size").over(preceding_window))
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .agg(count("*").alias("size"), F.min("serial").alias("first"))
        .select("group", "slice", (preceding_count + 1 - col("first")).alias("shift"))
    )
    if within:
        joined_df = lookup_join(sliced_df, materialize(offsets_df), ["group", "slice"])
    else:
        # There is only one offset per partition, so broadcasting is safe.
        joined_df = sliced_df.join(broadcast(offsets_df), ["group", "slice"])
    return joined_df.select(
        *df.columns, (col("serial") + col("shift")).alias("position")
    )


def with_lag(
    df: DataFrame, value: Column, *, group: str, order: Sequence[str], slice_by: Column
) -> DataFrame:
    """Add a ``previous`` column: the preceding row's ``value``, or null for a group's first row.

    ``slice_by`` must be non-decreasing in the sort order, such as a timestamp truncated to the
    hour. ``slice_by``, ``group`` and ``value`` must all be non-null.
    """
    sliced_df = df.withColumns({"slice": slice_by, "own": value})
    group_window = Window.partitionBy(group).orderBy("slice")
    carryover_df = (
        sliced_df.groupBy(group, "slice")
        .agg(max_by("own", struct(*order)).alias("last"))
        .select(group, "slice", lag("last").over(group_window).alias("carried"))
    )
    slice_window = Window.partitionBy(group, "slice").orderBy(*order)
    previous = coalesce(lag("own").over(slice_window), "carried")
    return sliced_df.join(carryover_df, [group, "slice"]).select(
        *df.columns, previous.alias("previous")
    )
