"""Feature definitions and encoding for the risk tier classifier."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    struct,
)

from wardlens.operators.bounded import collect_bounded, map_lookup
from wardlens.options import MAX_CATEGORIES

LABEL = "risk_tier"
RATING = "hospital_overall_rating"


@dataclass(frozen=True)
class Features:
    """The feature columns used by a model.

    ``conditions_reported`` partially leaks the label, since the High tier requires at least four
    conditions; ``leakage_ablation`` measures the impact.
    """

    categorical: tuple[str, ...] = (
        "hospital_ownership",
        "hospital_type",
        "emergency_services",
    )
    numeric: tuple[str, ...] = (RATING, "total_discharges", "conditions_reported")

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    def without(self, column: str) -> "Features":
        return Features(
            tuple(name for name in self.categorical if name != column),
            tuple(name for name in self.numeric if name != column),
        )


ALL_FEATURES = Features()

_MISSING_COUNT_COLUMNS = {
    "hospital_ownership": "no_ownership",
    "emergency_services": "no_emergency_flag",
    RATING: "no_rating",
    "total_discharges": "no_discharges",
    "conditions_reported": "no_conditions",
    LABEL: "no_label",
}


def is_complete() -> Column:
    """Return a predicate for rows usable in training: all features and the label are non-null."""
    return expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*ALL_FEATURES.columns, LABEL))
    )


def indicator(column: str) -> Column:
    """The name of the indicator that a row's category sets, such as ``hospital_type=Rural``."""
    return expr(f"concat('{column}=', CAST({column} AS string))")


def learn_indicators(rows: DataFrame, features: Features = ALL_FEATURES) -> list[str]:
    """Collect the distinct indicator names in ``rows``, ordered by feature, then by code point."""
    indicators = rows.select(posexplode(array(*map(indicator, features.categorical))))
    vocabulary = collect_bounded(
        indicators.dropna().distinct(), MAX_CATEGORIES, "categories"
    )
    return [name for _, name in sorted(vocabulary)]


def encode_features(dataset: DataFrame, features: Features = ALL_FEATURES) -> DataFrame:
    """Return each row's feature vector in long format: active indicators, then numeric features.

    Categories are learned from the complete rows. Null or unseen categories produce no indicator.
    """
    names = [
        *learn_indicators(dataset.filter(is_complete()), features),
        *features.numeric,
    ]
    terms = [(indicator(column), lit(1.0)) for column in features.categorical]
    terms += [(lit(column), col(column).cast("double")) for column in features.numeric]
    entries = (
        struct(name.alias("feature"), value.alias("value")) for name, value in terms
    )
    feature_no = map_lookup(
        col("feature"), {name: i for i, name in enumerate(names)}, "int"
    )
    return (
        dataset.select("line_no", inline(array(*entries)))
        .select("line_no", feature_no.alias("feature_no"), "feature", "value")
        .filter(col("feature_no").isNotNull())
    )


def complete_case_losses(dataset: DataFrame) -> DataFrame:
    """Count total rows, complete rows and nulls in each required column, by hospital type."""
    return dataset.groupBy("hospital_type").agg(
        count("*").alias("total_rows"),
        count_if(is_complete()).alias("complete_rows"),
        *(
            count_if(isnull(column)).alias(name)
            for column, name in _MISSING_COUNT_COLUMNS.items()
        ),
    )
