"""Publish the full dashboard page for each selection (a set of filters and a hospital name)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col

from wardlens.dashboard import selections as saved
from wardlens.dashboard import views
from wardlens.model.training import train_and_publish
from wardlens.operators.lookup import lookup_join
from wardlens.operators.ordering import with_row_number
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize, scratch_scope
from wardlens.sources.published import publish

_NAME_KEY = ["selection_id", "facility_name"]


def _publish_profiles(dataset: DataFrame, drilldown: DataFrame, output: str) -> None:
    model = train_and_publish(dataset, output).model
    profiles = model.score(drilldown.join(dataset, "line_no")).select(
        "selection_id", *views.PROFILE_COLUMNS, "predicted_tier", "probabilities"
    )
    publish(profiles, f"{output}/profiles")


def _publish_lists(
    selected_rows: DataFrame, drilldown: DataFrame, output: str
) -> DataFrame:
    """Publish name options and hospital tables for the selected rows, and return the tables."""
    names = selected_rows.select(*_NAME_KEY).dropna().distinct()
    name_options, tables = run_concurrently(
        selected_rows.sparkSession,
        lambda: publish(
            with_row_number(names, [asc("facility_name")], "selection_id"),
            f"{output}/name_options",
        ),
        lambda: with_row_number(selected_rows, views.table_order(), "selection_id"),
    )
    tables = lookup_join(
        tables, name_options.withColumnRenamed("position", "name_position"), _NAME_KEY
    )
    tables = lookup_join(
        tables, drilldown.withColumnRenamed("line_no", "shown_line"), ["selection_id"]
    )
    is_drilldown_row = col("line_no").eqNullSafe(col("shown_line")).alias("looked_up")
    columns = (
        "selection_id",
        "line_no",
        "position",
        *views.TABLE_COLUMNS,
        "name_position",
    )
    return publish(
        tables.select(*columns, is_drilldown_row), f"{output}/hospital_tables"
    )


@scratch_scope()
def publish_pages(dataset: DataFrame, selections: DataFrame, output: str) -> DataFrame:
    """Publish all tables for the selections' pages and return the hospital tables.

    All pages share one classifier, its report, the state summary and the state and ownership
    options. The other tables hold rows for all pages, keyed by ``selection_id``. A selection with
    no matches gets zero-valued KPIs and no other rows.
    """
    selected_rows = saved.selected_rows(dataset, selections)
    selected_rows = selected_rows.select(
        "selection_id", "line_no", *views.TABLE_COLUMNS
    )
    drilldown = saved.selection_drilldown(dataset, selections).select(
        "selection_id", "line_no"
    )
    drilldown = materialize(drilldown)
    tables, *_ = run_concurrently(
        dataset.sparkSession,
        lambda: _publish_lists(selected_rows, drilldown, output),
        lambda: _publish_profiles(dataset, drilldown, output),
        lambda: publish(
            saved.dashboard_kpis(dataset, selections), f"{output}/headlines"
        ),
        lambda: publish(
            views.get_facet_options(dataset, *views.FACETS), f"{output}/filter_options"
        ),
        lambda: publish(
            views.state_high_risk_share(dataset), f"{output}/state_summary"
        ),
    )
    return tables
