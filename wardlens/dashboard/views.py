"""DataFrames that back the dashboard views for a given filter selection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from wardlens.functions.numbers import count_label, percent, percent_label
from wardlens.functions.tiers import HIGH, TIERS
from wardlens.operators.keyed import first_per_key
from wardlens.operators.ordering import with_row_number

# Maps each Filters field to the dataset column it applies to.
FILTERED_COLUMNS = {
    "states": "state",
    "ownerships": "hospital_ownership",
    "tiers": "risk_tier",
}

# Facets whose options come from the unfiltered dataset.
FACETS = ("state", "hospital_ownership")

_DISPLAY_COLUMNS = (
    "state",
    "hospital_ownership",
    "hospital_type",
    "hospital_overall_rating",
    "conditions_reported",
    "conditions_over_expected",
)
TABLE_COLUMNS = ("facility_name", *_DISPLAY_COLUMNS, "risk_tier")
PROFILE_COLUMNS = ("facility_name", "line_no", "facility_id", *_DISPLAY_COLUMNS)


@dataclass(frozen=True)
class Filters:
    """Selected filter values. An empty list matches all rows; a non-empty list excludes nulls."""

    states: Sequence[str] = ()
    ownerships: Sequence[str] = ()
    tiers: Sequence[str] = TIERS

    def condition(self) -> Column:
        predicate = lit(True)
        for name, column in FILTERED_COLUMNS.items():
            if selected := getattr(self, name):
                predicate &= col(column).isin(*selected)
        return predicate


DEFAULT_FILTERS = Filters()


def count_rows(dataset: DataFrame, *group_cols: str) -> DataFrame:
    """Count total ``rows`` and ``high_rows`` per group, as a pre-aggregation for the KPIs."""
    is_high = col("risk_tier") == HIGH
    return dataset.groupBy(*group_cols).agg(
        count("*").alias("rows"), count_if(is_high).alias("high_rows")
    )


def kpi_aggregates() -> list[Column]:
    """Return the four dashboard KPIs as aggregates over ``count_rows`` grouped by state."""
    total = zeroifnull(F.sum("rows"))
    high_risk = zeroifnull(F.sum("high_rows"))
    return [
        total.alias("hospitals_shown"),
        high_risk.alias("high_risk"),
        (try_divide(high_risk, total) * 100).alias("pct_high_risk"),
        count_distinct("state").alias("states_covered"),
    ]


def with_labels(kpis: DataFrame) -> DataFrame:
    """Add formatted display labels for the KPIs."""
    return kpis.withColumns(
        {
            "shown_label": count_label(col("hospitals_shown")),
            "high_risk_label": count_label(col("high_risk")),
            "pct_label": percent_label(col("pct_high_risk")),
        }
    )


def compute_kpis(dataset: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Return one row of KPIs and labels, even if no rows match the filters."""
    state_counts = count_rows(dataset.filter(filters.condition()), "state")
    return with_labels(state_counts.agg(*kpi_aggregates()))


def facet_kpi_totals(
    dataset: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Compute the KPIs nationally, by state, by ownership type, and by both."""
    counts = count_rows(
        dataset.filter(filters.condition()), "state", "hospital_ownership"
    )
    levels_expr = """stack(3, 'state', state, NULL, state IS NOT NULL,
                         'ownership', NULL, hospital_ownership, hospital_ownership IS NOT NULL,
                         'state_ownership', state, hospital_ownership,
                             state IS NOT NULL AND hospital_ownership IS NOT NULL
                ) AS (level, level_state, level_ownership, counts_here)"""
    subtotals = (
        counts.selectExpr("*", levels_expr)
        .filter("counts_here")
        .groupBy("level", "level_state", "level_ownership")
        .agg(*kpi_aggregates())
        .withColumnsRenamed(
            {"level_state": "state", "level_ownership": "hospital_ownership"}
        )
    )
    grand_total = counts.agg(lit("all").alias("level"), *kpi_aggregates())
    return subtotals.unionByName(grand_total, allowMissingColumns=True)


def get_facet_options(df: DataFrame, *facets: str) -> DataFrame:
    """Return the distinct non-null values of each facet column, numbered in ascending order."""
    options = df.unpivot([], facets, "facet", "value").dropna().distinct()
    return with_row_number(options, [asc("value")], within="facet")


def facet_values(dataset: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Return the options for each facet. Only facility names depend on the filters."""
    filtered_name = when(filters.condition(), col("facility_name"))
    return get_facet_options(
        dataset.withColumn("facility_name", filtered_name), *FACETS, "facility_name"
    )


def state_high_risk_share(dataset: DataFrame) -> DataFrame:
    """Compute map data: each state's High-risk rows as a percentage of its rows with an ID."""
    total = count("facility_id")
    high_risk = count_if(col("risk_tier") == HIGH)
    return (
        dataset.filter(col("state").isNotNull())
        .groupBy("state")
        .agg(
            total.alias("total_hospitals"),
            high_risk.alias("high_risk_hospitals"),
            percent(high_risk, total).alias("pct_high_risk"),
        )
    )


def table_order() -> list[Column]:
    return [desc_nulls_last("conditions_over_expected"), asc("line_no")]


def facility_table(dataset: DataFrame, filters: Filters = DEFAULT_FILTERS) -> DataFrame:
    """Return the filtered rows, numbered by ``conditions_over_expected`` in descending order."""
    filtered = dataset.filter(filters.condition()).selectExpr("line_no", *TABLE_COLUMNS)
    return with_row_number(filtered, table_order()).selectExpr(
        "line_no", "position", *TABLE_COLUMNS
    )


def first_row_per_name(
    dataset: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Deduplicate filtered rows by facility name for lookup, keeping the first in file order."""
    filtered = dataset.filter(filters.condition() & col("facility_name").isNotNull())
    return first_per_key(filtered, ["facility_name"], ["line_no"])


def facility_profiles(
    dataset: DataFrame, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the lookup profile for each name. Hospitals with the same name share one profile."""
    return first_row_per_name(dataset, filters).selectExpr(*PROFILE_COLUMNS)
