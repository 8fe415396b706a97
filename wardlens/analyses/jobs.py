"""Job entry points that run the analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.analyses import estimates, measures, ratios, tiering
from wardlens.analyses.report import save_analyses
from wardlens.schema import DETAIL, HOSPITALS, RAW_READMISSIONS, STAR_TABLES, SUMMARY
from wardlens.sources.folders import create_scratch_folder
from wardlens.sources.inputs import read_table, read_tables
from wardlens.warehouse.store import Warehouse


def _load_readmission_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the hospital and summary tables.

    If the summary is stored in a warehouse, only its readmission partition is read.
    """
    warehouse = Warehouse(spark, data_dir)
    if not warehouse.has(SUMMARY):
        return read_tables(spark, data_dir, HOSPITALS, SUMMARY)
    return [
        read_table(spark, data_dir, HOSPITALS),
        warehouse.read_group(measures.READMISSION),
    ]


def run_analyses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the nine standard analyses and save each result, overwriting previous results."""
    input_dfs = *_load_readmission_tables(spark, data_dir), read_table(
        spark, data_dir, DETAIL
    )
    return save_analyses(*input_dfs, output or create_scratch_folder(spark))


def worse_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the most hospitals that are worse than average on readmissions."""
    return measures.worse_by_state(*_load_readmission_tables(spark, data_dir))


def readmissions_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean counts of worse and better readmission measures per ownership type."""
    return measures.readmissions_by_ownership(
        *_load_readmission_tables(spark, data_dir)
    )


def readmissions_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean count of worse readmission measures per star rating."""
    return measures.readmissions_by_rating(*_load_readmission_tables(spark, data_dir))


def watch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 hospitals without emergency services that have the most worse measures."""
    return measures.watch_list(*_load_readmission_tables(spark, data_dir))


def unreported_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hospitals that report no readmission measures."""
    return measures.unreported_hospitals(*_load_readmission_tables(spark, data_dir))


def rating_worse_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between star rating and worse-measure count per measure group."""
    return measures.rating_worse_correlation(
        *read_tables(spark, data_dir, HOSPITALS, SUMMARY)
    )


def highest_risk_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 25 hospitals with the highest mean ratio among those with over 100 discharges."""
    return ratios.highest_risk_hospitals(
        *read_tables(spark, data_dir, HOSPITALS, DETAIL)
    )


def risk_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank medical conditions by national mean ratio, highest first."""
    return ratios.risk_by_condition(read_table(spark, data_dir, DETAIL))


def state_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the highest share of hospitals that are worse than expected."""
    return ratios.state_risk_exposure(read_table(spark, data_dir, DETAIL))


def volume_weighted_risk_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's 25 highest-risk hospitals by discharge-weighted ratio."""
    return ratios.volume_weighted_risk_by_state(
        *read_tables(spark, data_dir, HOSPITALS, DETAIL)
    )


def condition_peer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ratio's national and state rank within its condition and period."""
    return ratios.condition_peer_ranks(read_table(spark, data_dir, DETAIL))


def condition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period trend in each condition's pooled readmission rate."""
    return ratios.condition_trend(read_table(spark, data_dir, DETAIL))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each hospital a High, Medium or Low tier from its worse-than-expected conditions."""
    return tiering.risk_tiers(*read_tables(spark, data_dir, HOSPITALS, DETAIL))


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hospital with worse measures by group, risk tier and worst condition."""
    return tiering.facility_scorecard(*read_tables(spark, data_dir, *STAR_TABLES))


def tier_moves_between_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hospitals by tier transition between consecutive reporting periods."""
    return tiering.tier_moves_between_periods(read_table(spark, data_dir, DETAIL))


def tier_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tier distribution for ratio thresholds from 0.95 to 1.10."""
    return tiering.tier_threshold_sweep(
        *read_tables(spark, data_dir, HOSPITALS, DETAIL)
    )


def approx_state_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of at-risk hospitals per state directly from each raw snapshot."""
    return estimates.approx_state_exposure(
        read_table(spark, data_dir, RAW_READMISSIONS)
    )


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ratio quantiles per condition and period."""
    return estimates.approx_ratio_quantiles(read_table(spark, data_dir, DETAIL))


def approx_resent_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facilities that account for at least 2% of the raw readmission rows."""
    return estimates.approx_resent_facilities(
        read_table(spark, data_dir, RAW_READMISSIONS)
    )
