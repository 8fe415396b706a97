"""Approximate aggregations that use fixed-size sketches to avoid shuffling row-level data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    percentile_approx,
    struct,
    when,
)

from wardlens.analyses.ratios import PERIOD_KEY, filter_non_null_ratios
from wardlens.functions.raw_text import clean_text
from wardlens.functions.tiers import DEFAULT_TIER_RULE, TierRule
from wardlens.schema import DETAIL, RATIO
from wardlens.warehouse.screening import filter_valid_rows

# 2**14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_state_exposure(
    raw_readmissions_df: DataFrame, *, rule: TierRule = DEFAULT_TIER_RULE
) -> DataFrame:
    """Estimate the number of reporting and at-risk hospitals per raw snapshot and state."""

    def estimate_distinct_count(column):
        return hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS))

    reporting_count = estimate_distinct_count(col("facility_id"))
    at_risk_count = estimate_distinct_count(when(rule.is_over(), col("facility_id")))
    return (
        filter_non_null_ratios(filter_valid_rows(raw_readmissions_df, DETAIL))
        .groupBy("snapshot_at", "state")
        .agg(
            reporting_count.alias("hospitals_reporting"),
            least(at_risk_count, reporting_count).alias("hospitals_at_risk"),
        )
    )


def approx_ratio_quantiles(
    detail_df: DataFrame, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate ratio quantiles per condition and period.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = percentile_approx(RATIO, list(QUANTILES.values()), accuracy)
    return (
        filter_non_null_ratios(detail_df)
        .groupBy(*PERIOD_KEY)
        .agg(
            count("*").alias("hospitals"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_resent_facilities(
    raw_readmissions_df: DataFrame, *, share: float = 0.02
) -> DataFrame:
    """Return facilities that account for at least ``share`` of the raw rows with a facility ID.

    A frequent-items sketch finds at most ``2 / share`` candidates. A second pass counts each
    candidate and groups all other facilities together, so the reported counts are exact.
    """
    ids_df = raw_readmissions_df.selectExpr(
        f"{clean_text('facility_id')} AS facility_id"
    ).dropna()
    candidate_ids = ids_df.freqItems(["facility_id"], share / 2).first()[0]
    facility_id = col("facility_id")
    return (
        ids_df.groupBy(
            when(facility_id.isin(candidate_ids), facility_id).alias("facility_id")
        )
        .agg(count("*").alias("estimated_rows"))
        .agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("estimated_rows").alias("total"),
        )
        .select(inline("counts"), "total")
        .filter(
            facility_id.isNotNull() & (col("estimated_rows") / col("total") >= share)
        )
        .drop("total")
    )
