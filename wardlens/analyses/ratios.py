"""Rankings of hospitals, conditions and states by their excess readmission ratios.

Detail rows are aggregated per facility before joining to the hospital table, so a facility with
many rows cannot skew the join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    lag,
    lit,
    pmod,
    row_number,
    struct,
    when,
    zeroifnull,
)

from wardlens.functions.numbers import (
    RATIO_SCALE,
    mean_ratio,
    percent,
    ratio_units,
    rounded_quotient,
)
from wardlens.functions.tiers import DEFAULT_TIER_RULE, TierRule
from wardlens.schema import DETAIL, RATIO
from wardlens.session import get_parallelism

PERIOD_KEY = ("measure_name", "start_date")


def filter_non_null_ratios(detail: DataFrame) -> DataFrame:
    return detail.filter(col(RATIO).isNotNull())


def highest_risk_hospitals(
    hospitals: DataFrame,
    detail: DataFrame,
    *,
    min_discharges: int = 100,
    limit: int = 25
) -> DataFrame:
    """Return the top hospitals by unweighted mean ratio, among those above ``min_discharges``.

    Rows with a null ratio are excluded from both the condition count and the discharge total.
    """
    metric_columns = (
        "conditions_reported",
        "avg_excess_readmission_ratio",
        "total_discharges",
    )
    return (
        filter_non_null_ratios(detail)
        .groupBy("facility_id")
        .agg(count("*"), mean_ratio(), F.sum("number_of_discharges"))
        .toDF("facility_id", *metric_columns)
        .filter(col("total_discharges") > min_discharges)
        .join(hospitals, "facility_id")
        .orderBy(desc("avg_excess_readmission_ratio"), "facility_id")
        .limit(limit)
        .select("facility_name", "state", "hospital_ownership", *metric_columns)
    )


def risk_by_condition(
    detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return each condition's national mean ratio across all reporting periods, highest first."""
    return (
        filter_non_null_ratios(detail)
        .groupBy("measure_name")
        .agg(
            count("*").alias("hospitals_reporting"),
            mean_ratio().alias("avg_ratio"),
            count_if(rule.is_over()).alias("hospitals_worse_than_expected"),
        )
        .orderBy(desc("avg_ratio"), "measure_name")
    )


def state_risk_exposure(
    detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE, limit: int = 15
) -> DataFrame:
    """Return the top states by share of hospitals with any condition over the threshold.

    The state comes from the detail rows and may differ from the one in the hospital table.
    """
    reporting_count = count("*")
    at_risk_count = count_if("at_risk")
    return (
        filter_non_null_ratios(detail)
        .groupBy("state", "facility_id")
        .agg(bool_or(rule.is_over()).alias("at_risk"))
        .groupBy("state")
        .agg(
            reporting_count.alias("hospitals_reporting"),
            at_risk_count.alias("hospitals_at_risk"),
            rounded_quotient(at_risk_count * 100, reporting_count, 1).alias(
                "pct_hospitals_at_risk"
            ),
        )
        .orderBy(desc("pct_hospitals_at_risk"), asc_nulls_last("state"))
        .limit(limit)
    )


def volume_weighted_risk_by_state(
    hospitals: DataFrame,
    detail: DataFrame,
    *,
    min_discharges: int = 100,
    limit: int = 25
) -> DataFrame:
    """Return each state's highest-risk hospitals by discharge-weighted ratio.

    Spark applies the rank limit within each task first, so a large state shuffles few rows.
    """
    discharges = col("number_of_discharges")
    total_discharges = F.sum(discharges)
    weighted_units = F.sum((ratio_units() * discharges).cast("decimal(20,0)"))
    weighted_ratio = rounded_quotient(
        weighted_units, total_discharges.cast("decimal(20,0)") * RATIO_SCALE, 3
    )
    rank_window = Window.partitionBy("state").orderBy(
        desc("weighted_ratio"), "facility_id"
    )
    return (
        filter_non_null_ratios(detail)
        .filter(discharges > 0)
        .groupBy("facility_id")
        .agg(
            weighted_ratio.alias("weighted_ratio"),
            total_discharges.alias("total_discharges"),
        )
        .filter(col("total_discharges") > min_discharges)
        .join(hospitals, "facility_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= limit)
        .select(
            "state", "position", "facility_id", "weighted_ratio", "total_discharges"
        )
    )


def condition_peer_ranks(detail: DataFrame) -> DataFrame:
    """Rank each ratio within its condition and period, nationally and by state.

    One condition and period may hold much of the table, so detail rows are never sorted. Ranks are
    computed on a histogram of ratios, which is small because ratios have four decimal places, and
    joined back. The join is salted to split large bins: each bin is replicated once per distinct
    salt among its rows.
    """
    num_salts = get_parallelism(detail.sparkSession)
    # Wrap the state in a struct to make the join key null-safe.
    salted_rows = filter_non_null_ratios(detail).select(
        *DETAIL.key,
        RATIO,
        struct("state").alias("place"),
        pmod(F.hash("facility_id"), lit(num_salts)).alias("salt"),
    )
    bin_key = [*PERIOD_KEY, "place", RATIO]
    bins = salted_rows.groupBy(*bin_key).agg(
        count("*").alias("n"), collect_set("salt").alias("salts")
    )

    def count_rows_above(*partition_columns: str):
        rank_window = Window.partitionBy(*partition_columns).orderBy(desc(RATIO))
        return zeroifnull(
            F.sum("n").over(rank_window.rowsBetween(Window.unboundedPreceding, -1))
        )

    peer_count = F.sum("n").over(Window.partitionBy(*PERIOD_KEY))
    above_count = count_rows_above(*PERIOD_KEY)
    national_ranks = (
        salted_rows.groupBy(*PERIOD_KEY, RATIO)
        .agg(count("*").alias("n"))
        .select(
            *PERIOD_KEY,
            RATIO,
            peer_count.alias("peers"),
            (above_count + 1).alias("national_rank"),
            percent(peer_count - above_count - col("n"), peer_count).alias("pct_below"),
        )
    )
    ranks = (
        bins.withColumn("state_rank", count_rows_above(*PERIOD_KEY, "place") + 1)
        .join(national_ranks, [*PERIOD_KEY, RATIO])
        .withColumn("salt", explode("salts"))
    )
    return salted_rows.join(ranks, [*bin_key, "salt"]).select(
        *DETAIL.key, "peers", "national_rank", "state_rank", "pct_below"
    )


def condition_trend(
    detail: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Return over-threshold counts, pooled readmission rate and its change by condition and period."""
    readmissions = col("number_of_readmissions")
    discharges = col("number_of_discharges")
    pooled_rate = percent(
        F.sum(when(discharges.isNotNull(), readmissions)),
        F.sum(when(readmissions.isNotNull(), discharges)),
    )
    period_window = Window.partitionBy("measure_name").orderBy("start_date")
    return (
        detail.groupBy(*PERIOD_KEY)
        .agg(
            count(RATIO).alias("hospitals_reporting"),
            count_if(rule.is_over()).alias("hospitals_worse_than_expected"),
            pooled_rate.alias("observed_rate"),
        )
        .withColumn(
            "rate_change",
            col("observed_rate") - lag("observed_rate").over(period_window),
        )
    )
