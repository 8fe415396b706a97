"""Precompute and publish the tables for the dashboard's initial view."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when, zeroifnull

from wardlens.dashboard import views
from wardlens.dashboard.export import quarantine_invalid_rows
from wardlens.model.splits import TEST, TRAIN
from wardlens.model.training import train_and_publish
from wardlens.session import run_concurrently
from wardlens.sources.published import publish


def _publish_model_tables(
    dataset: DataFrame, filters: views.Filters, output: str
) -> DataFrame:
    """Train once, publish the model, its report and scored profiles, and return the split sizes."""
    training_result = train_and_publish(dataset, output)
    profiles = training_result.model.score(
        views.first_row_per_name(dataset, filters)
    ).select(*views.PROFILE_COLUMNS, "predicted_tier", "probabilities")
    split_sizes = training_result.tallies.groupBy("split").agg(
        F.sum("rows").alias("rows")
    )
    published_sizes, _ = run_concurrently(
        dataset.sparkSession,
        partial(publish, split_sizes, f"{output}/split_sizes"),
        partial(publish, profiles, f"{output}/profiles"),
    )
    return published_sizes


def _build_summary(
    kpis: DataFrame,
    filter_options: DataFrame,
    state_summary: DataFrame,
    split_sizes: DataFrame,
) -> DataFrame:
    """Combine summary metrics from the published tables into a single row."""

    def count_options(facet: str):
        return count_if(col("facet") == facet)

    def count_split_rows(split: str):
        return zeroifnull(F.sum(when(col("split") == split, col("rows"))))

    summaries = (
        kpis.select("hospitals_shown", "high_risk", "pct_high_risk", "states_covered"),
        filter_options.agg(
            count_options("facility_name").alias("name_options"),
            count_options("state").alias("state_options"),
            count_options("hospital_ownership").alias("ownership_options"),
        ),
        state_summary.agg(
            zeroifnull(F.sum("total_hospitals")).alias("mapped_hospitals")
        ),
        split_sizes.agg(
            count_split_rows(TRAIN).alias("training_rows"),
            count_split_rows(TEST).alias("test_rows"),
        ),
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), summaries
    )
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def refresh_dashboard(
    parsed: DataFrame, output: str, filters: views.Filters = views.DEFAULT_FILTERS
) -> DataFrame:
    """Publish the dashboard tables from a parsed export and return a one-row summary.

    The export is read once. Filters do not apply to the state summary or to model training.
    """
    dataset = quarantine_invalid_rows(parsed, output)
    *summary_inputs, _ = run_concurrently(
        dataset.sparkSession,
        lambda: publish(views.compute_kpis(dataset, filters), f"{output}/headline"),
        lambda: publish(
            views.facet_values(dataset, filters), f"{output}/filter_options"
        ),
        lambda: publish(
            views.state_high_risk_share(dataset), f"{output}/state_summary"
        ),
        lambda: _publish_model_tables(dataset, filters, output),
        lambda: publish(
            views.facility_table(dataset, filters), f"{output}/hospital_table"
        ),
    )
    return _build_summary(*summary_inputs)
