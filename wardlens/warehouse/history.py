"""Detect changes between consecutive raw snapshots.

Rows are first deduplicated by key and snapshot. A window partitioned by key therefore contains at
most one row per snapshot, no matter how often the key was redelivered.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc, col, expr, lag, lead, max_by, row_number, struct

from wardlens.functions.tiers import DEFAULT_TIER_RULE, TierRule
from wardlens.operators.lookup import lookup_join
from wardlens.operators.ordering import with_row_number
from wardlens.schema import DETAIL, HOSPITALS, RATIO, Table
from wardlens.sources.folders import materialize
from wardlens.warehouse.screening import filter_valid_rows

# A change in any of these hospital columns starts a new version in the history.
TRACKED_COLUMNS = (
    "hospital_ownership",
    "hospital_type",
    "emergency_services",
    "hospital_overall_rating",
)


def _latest_per_snapshot(
    raw_df: DataFrame, table: Table, *value_columns: str
) -> DataFrame:
    """Return ``value_columns`` from the latest valid record for each key and snapshot."""
    latest_values = (
        max_by(column, "record_id").alias(column) for column in value_columns
    )
    return (
        filter_valid_rows(raw_df, table)
        .groupBy(*table.key, "snapshot_at")
        .agg(*latest_values)
    )


def _build_snapshot_calendar(raw_df: DataFrame) -> DataFrame:
    """Materialize one row per snapshot with its 1-based ``position`` and ``next_snapshot_at``."""
    numbered_df = with_row_number(
        raw_df.select("snapshot_at").distinct(), [asc("snapshot_at")]
    )
    next_df = numbered_df.selectExpr(
        "position - 1 AS position", "snapshot_at AS next_snapshot_at"
    )
    return materialize(numbered_df.join(next_df, "position", "left"))


def hospital_snapshot_diff(raw_hospitals: DataFrame) -> DataFrame:
    """Return the hospitals added, removed or changed in each snapshot, with the changed columns."""
    value_columns = sorted(HOSPITALS.values)
    window = Window.partitionBy("facility_id").orderBy("snapshot_at")
    enriched_df = lookup_join(
        raw_hospitals, _build_snapshot_calendar(raw_hospitals), ["snapshot_at"]
    )
    values = struct(*value_columns)
    position = col("position")
    snapshots_df = _latest_per_snapshot(
        enriched_df, HOSPITALS, *value_columns, "position", "next_snapshot_at"
    ).select(
        "*",
        lag(values).over(window).alias("old"),
        lag(position, default=0).over(window).alias("last_seen"),
        lead(position).over(window).alias("next_seen"),
    )
    diff_sql = ", ".join(
        f"if(old.{name} <=> {name}, NULL, '{name}')" for name in value_columns
    )
    # Each row can emit an event for its own snapshot, plus a removal if it is absent from the next.
    events_sql = """stack(3,
        snapshot_at, 'added', NULL, last_seen < position - 1,
        snapshot_at, 'changed', differences,
            position > 1 AND last_seen = position - 1 AND differences != '',
        next_snapshot_at, 'removed', NULL,
            next_snapshot_at IS NOT NULL AND NOT next_seen <=> position + 1
    ) AS (snapshot_at, change, changed_columns, happened)"""
    return (
        snapshots_df.withColumn("differences", expr(f"concat_ws(',', {diff_sql})"))
        .selectExpr("facility_id", events_sql)
        .filter("happened")
        .select("snapshot_at", "facility_id", "change", "changed_columns")
    )


def hospital_history(raw_hospitals: DataFrame) -> DataFrame:
    """Build an SCD Type 2 hospital history with a new version when ``TRACKED_COLUMNS`` change."""
    window = Window.partitionBy("facility_id").orderBy("snapshot_at")
    tracked_values = struct(*TRACKED_COLUMNS)
    return (
        _latest_per_snapshot(raw_hospitals, HOSPITALS, *TRACKED_COLUMNS)
        .withColumn(
            "is_new", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("is_new")
        .select(
            "facility_id",
            row_number().over(window).alias("version_no"),
            *TRACKED_COLUMNS,
            col("snapshot_at").alias("valid_from"),
            lead("snapshot_at").over(window).alias("valid_to"),
        )
    )


def ratio_restatements(
    raw_readmissions: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return the ratios restated in a later snapshot, flagging those that crossed the threshold."""
    window = Window.partitionBy(*DETAIL.key).orderBy("snapshot_at")
    was_over, is_over = (
        rule.is_over(name).eqNullSafe(True) for name in ("old_ratio", "new_ratio")
    )
    return (
        _latest_per_snapshot(raw_readmissions, DETAIL, RATIO)
        .select(
            *DETAIL.key,
            "snapshot_at",
            lag(RATIO).over(window).alias("old_ratio"),
            col(RATIO).alias("new_ratio"),
            lag("snapshot_at").over(window).isNotNull().alias("seen_before"),
        )
        .filter("seen_before AND NOT old_ratio <=> new_ratio")
        .drop("seen_before")
        .withColumn("crossed", was_over != is_over)
    )
