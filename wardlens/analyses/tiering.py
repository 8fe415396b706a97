"""Hospital risk tiers, tier transitions between periods and threshold sensitivity."""

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count_if,
    desc,
    inline,
    lag,
    lit,
    min_by,
    struct,
    when,
)

from wardlens.functions.numbers import percent
from wardlens.functions.tiers import DEFAULT_TIER_RULE, TIERS, TierRule
from wardlens.operators.bounded import create_small_df
from wardlens.schema import RATIO

# The groups whose measures are compared with the national average.
COMPARED_GROUPS = ("mortality", "readmission", "safety")

SWEPT_THRESHOLDS = tuple(map(Decimal, ("0.95", "0.98", "1.00", "1.02", "1.05", "1.10")))


def facility_tiers(
    detail: DataFrame, *extra_aggs: Column, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return each facility's over-threshold and total row counts, risk tier and ``extra_aggs``.

    Each period of a condition counts separately, and the total includes rows with a null ratio.
    """
    over_threshold_count = count_if(rule.is_over())
    return detail.groupBy("facility_id").agg(
        over_threshold_count.alias("conditions_over_expected"),
        F.count("*").alias("conditions_reported"),
        rule.tier(over_threshold_count).alias("risk_tier"),
        *extra_aggs,
    )


def hospital_tiers(
    hospitals: DataFrame, detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return the tier, name and state of every hospital that has detail rows, unsorted."""
    hospital_attributes = hospitals.select("facility_id", "facility_name", "state")
    return hospital_attributes.join(facility_tiers(detail, rule=rule), "facility_id")


def risk_tiers(
    hospitals: DataFrame, detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return hospital tiers sorted by ``conditions_over_expected``, descending."""
    tiers = hospital_tiers(hospitals, detail, rule=rule)
    return tiers.orderBy(desc("conditions_over_expected"), "facility_id")


def facility_scorecard(
    hospitals: DataFrame,
    summary: DataFrame,
    detail: DataFrame,
    *,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Return every hospital's worse measure counts by group, risk tier and worst condition."""
    group = col("measure_group")
    worse_counts = {
        f"worse_{name}": F.max(when(group == name, col("count_worse")))
        for name in COMPARED_GROUPS
    }
    pivoted_counts = (
        summary.filter(group.isin(*COMPARED_GROUPS))
        .groupBy("facility_id")
        .agg(*(count.alias(name) for name, count in worse_counts.items()))
    )
    ratio = col(RATIO)
    sort_key = when(ratio.isNotNull(), struct(-ratio, "measure_name"))
    tiers = facility_tiers(
        detail,
        min_by("measure_name", sort_key).alias("worst_measure"),
        F.max(ratio).alias("worst_ratio"),
        rule=rule,
    )
    count_columns = ["conditions_reported", "conditions_over_expected"]
    return (
        hospitals.join(pivoted_counts, "facility_id", "left")
        .join(tiers, "facility_id", "left")
        .fillna(0, count_columns)
        .select(
            "facility_id",
            "facility_name",
            "state",
            *worse_counts,
            *count_columns,
            "risk_tier",
            "worst_measure",
            "worst_ratio",
        )
    )


def tier_moves_between_periods(
    detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Assign each facility a tier per period and count transitions from its previous period."""
    period_window = Window.partitionBy("facility_id").orderBy("start_date")
    from_tier_total = F.sum("hospitals").over(
        Window.partitionBy("start_date", "from_tier")
    )
    return (
        detail.groupBy("facility_id", "start_date")
        .agg(rule.tier(count_if(rule.is_over())).alias("to_tier"))
        .withColumn("from_tier", lag("to_tier").over(period_window))
        .filter(col("from_tier").isNotNull())
        .groupBy("start_date", "from_tier", "to_tier")
        .agg(F.count("*").alias("hospitals"))
        .withColumn("pct_of_from_tier", percent(col("hospitals"), from_tier_total))
    )


def tier_threshold_sweep(
    hospitals: DataFrame,
    detail: DataFrame,
    *,
    thresholds: Sequence[Decimal] = SWEPT_THRESHOLDS,
    rule: TierRule = DEFAULT_TIER_RULE,
) -> DataFrame:
    """Count hospitals per threshold and tier, and how many moved from a different baseline tier.

    All thresholds are evaluated in a single pass. They may have up to two decimal places.
    """

    def compute_tier(threshold: Decimal) -> Column:
        return rule.tier(count_if(replace(rule, threshold=threshold).is_over()))

    threshold_array = array(
        *(lit(threshold).cast("decimal(3,2)") for threshold in thresholds)
    )
    tier_counts = (
        detail.groupBy("facility_id")
        .agg(
            compute_tier(rule.threshold).alias("usual"),
            array(*map(compute_tier, thresholds)).alias("at"),
        )
        .join(hospitals, "facility_id", "left_semi")
        .groupBy("usual", "at")
        .count()
        .select(
            "*",
            inline(arrays_zip(threshold_array, "at")).alias("threshold", "risk_tier"),
        )
    )
    threshold_tier_grid = create_small_df(
        detail.sparkSession,
        [
            {"threshold": str(value), "risk_tier": tier}
            for value in thresholds
            for tier in TIERS
        ],
        "threshold decimal(3,2), risk_tier string",
    )
    moved_count = when(col("risk_tier") != col("usual"), col("count"))
    return (
        tier_counts.unionByName(threshold_tier_grid, allowMissingColumns=True)
        .groupBy("threshold", "risk_tier")
        .agg(F.sum("count").alias("hospitals"), F.sum(moved_count).alias("moved_in"))
        .fillna(0, ["hospitals", "moved_in"])
    )
