"""Jobs that build dashboard data from the tables in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.dashboard import export, selections, views
from wardlens.dashboard.pages import publish_pages
from wardlens.dashboard.refresh import refresh_dashboard
from wardlens.functions.tiers import TIERS
from wardlens.model.training import train
from wardlens.operators.bounded import create_small_df
from wardlens.schema import DATASET, DETAIL, EXPORT, HOSPITALS, SELECTIONS
from wardlens.sources.folders import create_scratch_folder
from wardlens.sources.inputs import read_table, read_tables


def build_modeling_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one CSV row per hospital from the warehouse, then read back and return the rows."""
    path = f"{output or create_scratch_folder(spark)}/{EXPORT.name}"
    dataset = export.modeling_dataset(*read_tables(spark, data_dir, HOSPITALS, DETAIL))
    export.write_export(dataset, path)
    return export.read_export(spark, path)


def read_modeling_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the CSV export into typed rows and quarantine invalid lines."""
    return export.quarantine_invalid_rows(
        export.load_parsed_export(spark, data_dir),
        output or create_scratch_folder(spark),
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    states: Sequence[str] = (),
    ownerships: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """Read the CSV export, train the classifier and publish page tables for all hospital names."""
    parsed = export.load_parsed_export(spark, data_dir)
    filters = views.Filters(states, ownerships, tiers)
    return refresh_dashboard(parsed, output or create_scratch_folder(spark), filters)


def dashboard_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full page for every saved selection and return the hospital tables."""
    dataset, saved_selections = read_tables(spark, data_dir, DATASET, SELECTIONS)
    return publish_pages(
        dataset, saved_selections, output or create_scratch_folder(spark)
    )


def dashboard_page(
    spark: SparkSession,
    data_dir: str,
    output: str,
    states: Sequence[str] = (),
    ownerships: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
    name: str | None = None,
) -> DataFrame:
    """Publish the full page for the given filters and hospital name, and return its hospital table."""
    criteria = {
        "states": states,
        "ownerships": ownerships,
        "tiers": tiers,
        "facility_name": name,
    }
    selection = create_small_df(
        spark, [{"selection_id": 1, **criteria}], SELECTIONS.ddl
    )
    return publish_pages(read_table(spark, data_dir, DATASET), selection, output)


def facet_values(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = (),
    ownerships: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """List the sorted options for the state, ownership and hospital name facets."""
    filters = views.Filters(states, ownerships, tiers)
    return views.facet_values(read_table(spark, data_dir, DATASET), filters)


def facet_kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs nationally, by state, by ownership type and by both."""
    return views.facet_kpi_totals(read_table(spark, data_dir, DATASET))


def state_high_risk_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's share of High-risk hospitals for the map."""
    return views.state_high_risk_share(read_table(spark, data_dir, DATASET))


def facility_table(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = (),
    ownerships: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
) -> DataFrame:
    """List matching hospitals, most conditions over expected first. Empty filters match all rows."""
    filters = views.Filters(states, ownerships, tiers)
    return views.facility_table(read_table(spark, data_dir, DATASET), filters)


def facility_profiles(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = (),
    ownerships: Sequence[str] = (),
    tiers: Sequence[str] = TIERS,
    names: Sequence[str] = (),
) -> DataFrame:
    """Return the hospital lookup profile for the given names, or for all names by default."""
    dataset = read_table(spark, data_dir, DATASET)
    if names:
        dataset = dataset.filter(dataset.facility_name.isin(*names))
    return views.facility_profiles(dataset, views.Filters(states, ownerships, tiers))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs and their labels for every saved selection."""
    return selections.dashboard_kpis(*read_tables(spark, data_dir, DATASET, SELECTIONS))


def selection_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drilldown hospital for each saved selection."""
    return selections.selection_drilldown(
        *read_tables(spark, data_dir, DATASET, SELECTIONS)
    )


def selection_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tier probabilities for each saved selection's drilldown hospital, highest first."""
    dataset, saved_selections = read_tables(spark, data_dir, DATASET, SELECTIONS)
    return selections.selection_predictions(
        dataset, saved_selections, train(dataset).model
    )
