"""Run the nine standard analyses as a single report."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wardlens.analyses import measures, ratios, tiering
from wardlens.session import run_concurrently
from wardlens.sources.published import publish


def standard_analyses(
    hospitals: DataFrame, summary: DataFrame, detail: DataFrame
) -> dict[str, DataFrame]:
    """Return the standard analyses as lazy DataFrames keyed by name, in report order."""
    return {
        "worse_by_state": measures.worse_by_state(hospitals, summary),
        "readmissions_by_ownership": measures.readmissions_by_ownership(
            hospitals, summary
        ),
        "readmissions_by_rating": measures.readmissions_by_rating(hospitals, summary),
        "watch_list": measures.watch_list(hospitals, summary),
        "unreported_hospitals": measures.unreported_hospitals(hospitals, summary),
        "highest_risk_hospitals": ratios.highest_risk_hospitals(hospitals, detail),
        "risk_by_condition": ratios.risk_by_condition(detail),
        "state_risk_exposure": ratios.state_risk_exposure(detail),
        "risk_tiers": tiering.risk_tiers(hospitals, detail),
    }


def save_analyses(
    hospitals: DataFrame, summary: DataFrame, detail: DataFrame, output: str
) -> DataFrame:
    """Publish each standard analysis under its name and return the row count of each."""
    analyses = standard_analyses(hospitals, summary, detail)
    published = run_concurrently(
        hospitals.sparkSession,
        *(
            partial(publish, result, f"{output}/{name}")
            for name, result in analyses.items()
        ),
    )
    row_counts = (
        result.agg(
            lit(name).alias("analysis"),
            lit(analysis_no).alias("analysis_no"),
            count("*").alias("result_rows"),
        )
        for analysis_no, (name, result) in enumerate(
            zip(analyses, published, strict=True), start=1
        )
    )
    return reduce(DataFrame.unionByName, row_counts)
