"""Classification metrics computed from ``rows`` counts by ``risk_tier`` and ``predicted_tier``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, inline, try_divide, zeroifnull

SCORES = ("precision", "recall", "f1_score")


def _count_per_tier(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``hits`` (true positives), ``support`` and ``predicted`` rows per tier.

    Includes every tier that appears as either a label or a prediction.
    """
    unpivot_sql = """stack(2, risk_tier, if(risk_tier = predicted_tier, rows, 0L), rows, 0L,
                             predicted_tier, 0L, 0L, rows) AS (tier, hits, support, predicted)"""
    return (
        predictions.selectExpr(*group_cols, unpivot_sql)
        .filter(col("tier").isNotNull())
        .groupBy(*group_cols, "tier")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("hits", "support", "predicted")
            )
        )
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return zeroifnull(try_divide(numerator, denominator))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Return per-tier precision, recall, F1 and support, plus accuracy and macro/weighted averages.

    Division by zero yields 0. The accuracy row repeats its value in all four metric columns.
    """
    true_positives = col("hits")
    support = col("support")
    predicted = col("predicted")
    tier_metrics = _count_per_tier(predictions).select(
        col("tier").alias("report_row"),
        _safe_divide(true_positives, predicted).alias("precision"),
        _safe_divide(true_positives, support).alias("recall"),
        _safe_divide(true_positives * 2, support + predicted).alias("f1_score"),
        support.cast("double"),
        true_positives,
    )
    overall = {
        "accuracy": ["sum(hits) / sum(support)"] * 4,
        "macro avg": [*(f"avg({score})" for score in SCORES), "sum(support)"],
        "weighted avg": [
            *(f"sum({s} * support) / sum(support)" for s in SCORES),
            "sum(support)",
        ],
    }
    entries = ", ".join(
        f"struct('{name}', {', '.join(row)})" for name, row in overall.items()
    )
    summaries = (
        tier_metrics.selectExpr(f"array({entries}) AS summaries", "count(*) AS tiers")
        .filter(col("tiers") > 0)
        .select(inline("summaries"))
    )
    return tier_metrics.drop("hits").union(summaries)


def round_report(report: DataFrame) -> DataFrame:
    """Round the report to two decimal places for display, using half-even rounding."""
    rounded_exprs = (
        f"rint({name} * 100) / 100 AS {name}" for name in (*SCORES, "support")
    )
    return report.selectExpr("report_row", *rounded_exprs)


def overall_scores(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's row count, accuracy and macro recall over the tiers in its labels."""
    return (
        _count_per_tier(predictions, *group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("support").alias("test_rows"),
            try_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
            avg(try_divide("hits", "support")).alias("macro_recall"),
        )
    )
