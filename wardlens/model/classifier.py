"""The fitted classifier, stored as a coefficient table, and its scoring logic.

Scoring uses only native column expressions, so it tolerates nulls, works on streaming DataFrames
and needs no Python worker.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from wardlens.operators.bounded import collect_bounded, create_small_df, map_lookup
from wardlens.options import MAX_COEFFICIENTS
from wardlens.sources.published import publish, read_published

INTERCEPT = "intercept"

_COEFFICIENTS_SCHEMA = "risk_tier string, term string, coefficient double"


@dataclass(frozen=True)
class TierModel:
    """A fitted model with one coefficient per term and tier.

    The terms are the intercept, the numeric columns and the ``column=value`` indicators, so they
    also define the one-hot encoding. A model trained on no rows has no tiers and predicts null.
    """

    tiers: list[str]
    coefficients: dict[str, list[float]]
    training_rows: int = 0

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` by tier, the ``predicted_tier`` and its ``probability``.

        Null or unseen categories are encoded as all zeros. A null numeric feature makes all three
        output columns null.
        """
        tiers = lit(self.tiers).cast("array<string>")
        tier_indices = range(len(self.tiers))
        odds_sql = ", ".join(
            f"exp(margins[{i}] - array_max(margins))" for i in tier_indices
        )
        total_sql = " + ".join(f"odds[{i}]" for i in tier_indices)
        softmax_sql = ", ".join(f"odds[{i}] / ({total_sql})" for i in tier_indices)
        p_max = array_max("shares")
        predicted_index = (array_position("shares", p_max) - 1).cast("int")
        return (
            df.withColumn("margins", array(*map(self._margin, tier_indices)))
            .withColumn("odds", expr(f"array({odds_sql})"))
            .withColumn("shares", expr(f"CAST(array({softmax_sql}) AS array<double>)"))
            .withColumns(
                {
                    "probabilities": when(
                        p_max.isNotNull(), map_from_arrays(tiers, "shares")
                    ),
                    "predicted_tier": get(tiers, predicted_index),
                    "probability": p_max,
                }
            )
            .drop("margins", "odds", "shares")
        )

    def _margin(self, tier_index: int) -> Column:
        """Build the expression for one tier's logit (log-odds up to an additive constant)."""
        weights = {
            term: values[tier_index] for term, values in self.coefficients.items()
        }
        linear_terms = [f"{weights.pop(INTERCEPT)!r}D"]
        category_weights: dict[str, dict[str, float]] = {}
        for term, coefficient in weights.items():
            column, is_indicator, value = term.partition("=")
            if is_indicator:
                category_weights.setdefault(column, {})[value] = coefficient
            else:
                linear_terms.append(f"{coefficient!r}D * `{column}`")
        category_effects = (
            zeroifnull(
                map_lookup(col(column).cast("string"), weight_by_value, "double")
            )
            for column, weight_by_value in category_weights.items()
        )
        return sum(category_effects, expr(" + ".join(linear_terms)))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame with one row per tier and term."""
        rows = [
            {"risk_tier": tier, "term": term, "coefficient": value}
            for term, values in self.coefficients.items()
            for tier, value in zip(self.tiers, values, strict=True)
        ]
        return create_small_df(spark, rows, _COEFFICIENTS_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Publish the model and return the coefficient table read back from storage."""
        row_count = lit(self.training_rows).cast("bigint")
        saved = publish(self.table(spark).withColumn("training_rows", row_count), path)
        return saved.drop("training_rows")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TierModel":
        saved = read_published(
            spark, path, f"{_COEFFICIENTS_SCHEMA}, training_rows bigint"
        )
        rows = sorted(collect_bounded(saved, MAX_COEFFICIENTS, "coefficients"))
        coefficients: dict[str, list[float]] = {}
        for row in rows:
            coefficients.setdefault(row.term, []).append(row.coefficient)
        tiers = sorted({row.risk_tier for row in rows})
        return cls(tiers, coefficients, rows[0].training_rows if rows else 0)


def tier_probability(tier: str | Column) -> Column:
    """Return the probability of ``tier``: 0 if unseen in training, null for unscored rows."""
    probabilities = col("probabilities")
    return when(probabilities.isNotNull(), zeroifnull(probabilities[tier]))


def rank_tiers(scored: DataFrame) -> DataFrame:
    """Explode scores into one row per ``candidate_tier``, with ``probability`` and ``position``.

    Position 1 is the most probable tier. Rows that could not be scored are dropped.
    """
    ranked = "array_sort(transform(map_entries(probabilities), t -> (-t.value AS negated, t.key)))"
    return scored.selectExpr("*", f"posexplode({ranked}) AS (index, tier)").withColumns(
        {
            "candidate_tier": col("tier.key"),
            "probability": -col("tier.negated"),
            "position": col("index") + 1,
        }
    )
