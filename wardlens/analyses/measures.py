"""Compare measure summary results with the national average by state and hospital attributes.

A hospital has at most one summary row per measure group, so joins are one-to-one within a group
and row counts equal hospital counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    sqrt,
    try_divide,
)

from wardlens.functions.numbers import rounded_mean

READMISSION = "readmission"


def _join_measure_group(
    hospitals: DataFrame, summary: DataFrame, group: str
) -> DataFrame:
    return hospitals.join(summary.filter(col("measure_group") == group), "facility_id")


def worse_by_state(
    hospitals: DataFrame,
    summary: DataFrame,
    *,
    group: str = READMISSION,
    limit: int = 15,
) -> DataFrame:
    """Return the top states by count of hospitals with a worse-than-average measure in the group."""
    return (
        _join_measure_group(hospitals, summary, group)
        .filter(col("count_worse") > 0)
        .groupBy("state")
        .agg(
            count("*").alias("hospitals_with_worse_readmissions"),
            F.sum("count_worse").alias("total_worse_measures"),
        )
        .orderBy(desc("hospitals_with_worse_readmissions"), asc_nulls_last("state"))
        .limit(limit)
    )


def readmissions_by_ownership(
    hospitals: DataFrame, summary: DataFrame, *, group: str = READMISSION
) -> DataFrame:
    """Return the mean worse and better measure counts per ownership type, worst first."""
    return (
        _join_measure_group(hospitals, summary, group)
        .groupBy("hospital_ownership")
        .agg(
            count("*").alias("num_hospitals"),
            rounded_mean("count_worse", 2).alias("avg_worse_measures"),
            rounded_mean("count_better", 2).alias("avg_better_measures"),
        )
        .orderBy(
            desc_nulls_first("avg_worse_measures"), asc_nulls_last("hospital_ownership")
        )
    )


def readmissions_by_rating(
    hospitals: DataFrame, summary: DataFrame, *, group: str = READMISSION
) -> DataFrame:
    """Return the mean number of worse-than-average measures per star rating."""
    return (
        _join_measure_group(hospitals, summary, group)
        .filter(col("hospital_overall_rating").isNotNull())
        .groupBy("hospital_overall_rating")
        .agg(
            count("*").alias("num_hospitals"),
            rounded_mean("count_worse", 2).alias("avg_worse_readmission_measures"),
        )
        .orderBy("hospital_overall_rating")
    )


def watch_list(
    hospitals: DataFrame,
    summary: DataFrame,
    *,
    group: str = READMISSION,
    min_worse: int = 1,
    limit: int = 25,
) -> DataFrame:
    """Rank hospitals known to lack emergency services by most worse measures, then lowest rating."""
    return (
        _join_measure_group(hospitals, summary, group)
        .filter(~col("emergency_services") & (col("count_worse") >= min_worse))
        .orderBy(
            desc("count_worse"),
            asc_nulls_last("hospital_overall_rating"),
            "facility_id",
        )
        .limit(limit)
        .select(
            "facility_name",
            "state",
            "hospital_type",
            "hospital_overall_rating",
            col("count_worse").alias("worse_readmission_measures"),
        )
    )


def unreported_hospitals(
    hospitals: DataFrame, summary: DataFrame, *, group: str = READMISSION
) -> DataFrame:
    """Count hospitals that have no row for the group or report zero measures in it.

    A null measure count is not treated as zero, so those hospitals are excluded.
    """
    reported = summary.filter(
        (col("measure_group") == group) & ~col("facility_measure_count").eqNullSafe(0)
    )
    return hospitals.join(reported, "facility_id", "left_anti").agg(
        count("*").alias("hospitals_with_no_readmission_data")
    )


def rating_worse_correlation(hospitals: DataFrame, summary: DataFrame) -> DataFrame:
    """Compute the correlation and slope of worse measure count on star rating per measure group.

    Moments are summed with exact integer arithmetic, so a constant column has exactly zero
    variance and yields null rather than floating-point noise.
    """
    pair_counts = (
        hospitals.join(summary, "facility_id")
        .filter("hospital_overall_rating IS NOT NULL AND count_worse IS NOT NULL")
        .groupBy("measure_group", "hospital_overall_rating", "count_worse")
        .count()
    )
    weight = col("count").cast("decimal(19,0)")
    rating = col("hospital_overall_rating")
    worse = col("count_worse")

    def scaled_cov(x, y):
        moment = F.sum(weight) * F.sum(weight * x * y) - F.sum(weight * x) * F.sum(
            weight * y
        )
        return moment.cast("double")

    cov = scaled_cov(rating, worse)
    rating_var = scaled_cov(rating, rating)
    worse_var = scaled_cov(worse, worse)
    return pair_counts.groupBy("measure_group").agg(
        F.sum("count").alias("hospitals"),
        try_divide(cov, sqrt(rating_var * worse_var)).alias("correlation"),
        try_divide(cov, rating_var).alias("worse_per_star"),
    )
