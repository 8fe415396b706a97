"""Streaming jobs that process all available data in a data folder and then stop.

Rerunning a job with the same ``output`` resumes it from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.ingest.pages import landed_records
from wardlens.model.classifier import TierModel
from wardlens.model.training import MODEL_FOLDER, train_final
from wardlens.schema import (
    ARRIVAL_COLUMNS,
    DATASET,
    EXPORT_LINES,
    HOSPITALS,
    PULLS,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    RESPONSES,
)
from wardlens.sources.folders import create_scratch_folder
from wardlens.sources.inputs import read_table
from wardlens.sources.published import is_published
from wardlens.streaming import feeds
from wardlens.streaming.arrivals import stream_table
from wardlens.streaming.flow import AppendFlow


def stream_page_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse pages as they arrive and append their records to a table exactly once."""
    folder = output or create_scratch_folder(spark)
    responses = stream_table(spark, data_dir, RESPONSES, folder)
    return AppendFlow(landed_records(responses), folder).catch_up()


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the source's request and failure counts per dataset and hour."""
    folder = output or create_scratch_folder(spark)
    responses = stream_table(spark, data_dir, RESPONSES, folder)
    return feeds.FetchHealthFlow(
        responses, read_table(spark, data_dir, PULLS), folder
    ).catch_up()


def stream_hospital_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert raw rows into the current hospital table, handling out-of-order arrivals."""
    folder = output or create_scratch_folder(spark)
    raw_df = stream_table(
        spark,
        data_dir,
        RAW_HOSPITALS.only(*ARRIVAL_COLUMNS, *HOSPITALS.columns),
        folder,
    )
    return feeds.CurrentHospitalsFlow(raw_df, folder).catch_up()


def stream_risk_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update each hospital's risk tier as readmission rows and restatements arrive."""
    folder = output or create_scratch_folder(spark)
    raw_df = stream_table(spark, data_dir, RAW_READMISSIONS, folder)
    return feeds.CurrentTiersFlow(
        raw_df, read_table(spark, data_dir, HOSPITALS), folder
    ).catch_up()


def stream_condition_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update national metrics per snapshot and condition as readmission rows arrive."""
    folder = output or create_scratch_folder(spark)
    raw_df = stream_table(spark, data_dir, RAW_READMISSIONS, folder)
    return feeds.ConditionRiskFlow(raw_df, folder).catch_up()


def stream_arrival_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Accept or quarantine readmission rows as they arrive, and report daily data quality."""
    folder = output or create_scratch_folder(spark)
    raw_df = stream_table(spark, data_dir, RAW_READMISSIONS, folder)
    return feeds.ArrivalQualityFlow(
        raw_df, read_table(spark, data_dir, HOSPITALS), folder
    ).catch_up()


def stream_tier_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the lines of a CSV export as they arrive, with a model that is trained only once."""
    folder = output or create_scratch_folder(spark)
    model_path = f"{folder}/{MODEL_FOLDER}"
    if not is_published(spark, model_path):
        train_final(read_table(spark, data_dir, DATASET)).save(spark, model_path)
    lines = stream_table(spark, data_dir, EXPORT_LINES, folder)
    scores_df = feeds.score_lines(lines, TierModel.load(spark, model_path))
    return AppendFlow(scores_df, folder).catch_up()
