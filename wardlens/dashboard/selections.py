"""Evaluate all saved selections in one batch, without a cross join against the dataset.

Filters depend only on a row's *cell*: its combination of state, ownership and tier. Rows are
aggregated by cell, then matched to selections with an equi-join that produces only matching pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    expr,
    posexplode,
    sort_array,
    struct,
)

from wardlens.dashboard.views import (
    FILTERED_COLUMNS,
    count_rows,
    kpi_aggregates,
    with_labels,
)
from wardlens.model.classifier import TierModel, rank_tiers
from wardlens.operators.keyed import first_per_key
from wardlens.operators.lookup import inner_lookup_join
from wardlens.sources.folders import materialize

FILTER_KEY = tuple(FILTERED_COLUMNS.values())

_DRILLDOWN_COLUMNS = (
    "line_no",
    "facility_id",
    "state",
    "conditions_reported",
    "conditions_over_expected",
)


def _match_selections(selections: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair each ``selection_id`` exactly once with every row of ``cells`` that matches its filters.

    For each filter, a selection is exploded into ``=value`` join keys, or the wildcard ``*`` if
    the filter is empty. Each cell is exploded into both its ``=value`` key and the wildcard.
    """
    exploded_selections = selections
    exploded_cells = cells
    for name, column in FILTERED_COLUMNS.items():
        value_keys_sql = (
            f"transform(array_distinct({name}), value -> concat('=', value))"
        )
        exploded_selections = exploded_selections.withColumn(
            name,
            expr(f"explode(if(array_size({name}) > 0, {value_keys_sql}, array('*')))"),
        )
        exploded_cells = exploded_cells.withColumn(
            name, expr(f"explode(array('*', concat('=', {column})))")
        )
    join_keys = list(FILTERED_COLUMNS)
    return (
        exploded_selections.select("selection_id", *join_keys)
        .join(exploded_cells, join_keys)
        .drop(*join_keys)
    )


def selected_rows(dataset: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each dataset row once per ``selection_id`` whose filters it matches."""
    cell = struct(*FILTER_KEY).alias("cell")
    matched_cells = _match_selections(
        selections, dataset.select(*FILTER_KEY).distinct()
    )
    selections_by_cell = materialize(matched_cells.select(cell, "selection_id"))
    return inner_lookup_join(
        dataset.select("*", cell), selections_by_cell, ["cell"]
    ).drop("cell")


def dashboard_kpis(dataset: DataFrame, selections: DataFrame) -> DataFrame:
    """Compute the KPIs and their labels for every selection, including those with no matches."""
    matched_cells = _match_selections(selections, count_rows(dataset, *FILTER_KEY))
    kpis = (
        selections.select("selection_id")
        .unionByName(matched_cells, allowMissingColumns=True)
        .groupBy("selection_id")
        .agg(*kpi_aggregates())
    )
    return with_labels(kpis)


def _name_options(name_cells: DataFrame, matched_cells: DataFrame) -> DataFrame:
    """Return each selection's count of distinct hospital names and the first in sort order.

    Names that occur in the same set of cells match the same selections, so they are
    pre-aggregated into one group. Most names occur in a single cell, so there are few groups.
    """
    name_groups = (
        name_cells.groupBy("facility_name")
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .groupBy("cells")
        .agg(count("*").alias("names"), F.min("facility_name").alias("first_name"))
        .select(explode("cells").alias("cell"), "names", "first_name")
    )
    return (
        matched_cells.join(name_groups, "cell")
        .select("selection_id", "names", "first_name")
        .distinct()
        .groupBy("selection_id")
        .agg(
            F.sum("names").alias("name_options"),
            F.min("first_name").alias("first_name"),
        )
    )


def selection_drilldown(dataset: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the row displayed in each selection's hospital lookup.

    This is the first row with the selected name that matches the filters. If there is none, the
    lookup falls back to the first available name in sort order.
    """
    cell = struct(*FILTER_KEY).alias("cell")
    named_rows = dataset.filter(col("facility_name").isNotNull())
    name_cells = first_per_key(
        named_rows.select("facility_name", cell, *_DRILLDOWN_COLUMNS),
        ["facility_name", "cell"],
        ["line_no"],
    )
    matched_cells = _match_selections(
        selections, named_rows.select(*FILTER_KEY).distinct()
    ).select("selection_id", cell)
    candidate_names = posexplode(array("facility_name", "first_name"))
    candidates = selections.join(
        _name_options(name_cells, matched_cells), "selection_id"
    ).select(
        "selection_id",
        "name_options",
        candidate_names.alias("preference", "facility_name"),
    )
    matched_candidates = (
        candidates.join(matched_cells, "selection_id")
        .join(name_cells, ["facility_name", "cell"])
        .withColumnRenamed("facility_name", "shown_name")
    )
    drilldown = first_per_key(
        matched_candidates, ["selection_id"], ["preference", "line_no"]
    )
    return (
        selections.select("selection_id")
        .join(drilldown, "selection_id", "left")
        .fillna(0, ["name_options"])
        .select("selection_id", "name_options", "shown_name", *_DRILLDOWN_COLUMNS)
    )


def selection_predictions(
    dataset: DataFrame, selections: DataFrame, model: TierModel
) -> DataFrame:
    """Return tier probabilities for each selection whose drilldown hospital can be scored."""
    drilldown = selection_drilldown(dataset, selections).select(
        "selection_id", "line_no"
    )
    scored = model.score(drilldown.join(dataset, "line_no"))
    return rank_tiers(scored).select(
        "selection_id",
        "line_no",
        "facility_name",
        "candidate_tier",
        "probability",
        "position",
    )
