"""Jobs that run the data quality reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.quality import checks, profiles
from wardlens.schema import DETAIL, HOSPITALS, RAW_HOSPITALS, RAW_READMISSIONS, SUMMARY
from wardlens.sources.inputs import read_table, read_tables

_RAW_TABLES = (RAW_HOSPITALS, RAW_READMISSIONS)


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that are invalid for their numeric, date or boolean column."""
    return checks.check_value_types(*read_tables(spark, data_dir, *_RAW_TABLES))


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw strings that exceed their column's maximum length."""
    return checks.check_text_lengths(*read_tables(spark, data_dir, *_RAW_TABLES))


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing key values and hospital names in raw rows."""
    return checks.check_required_values(*read_tables(spark, data_dir, *_RAW_TABLES))


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse keys that occur more than once within a raw snapshot."""
    return checks.check_duplicate_keys(*read_tables(spark, data_dir, *_RAW_TABLES))


def check_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facilities in raw readmission rows that are missing from the hospital table."""
    tables = read_tables(spark, data_dir, RAW_READMISSIONS, HOSPITALS, RAW_HOSPITALS)
    return checks.check_orphan_facts(*tables)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing, padded and distinct values in each string column of each raw snapshot."""
    return profiles.raw_field_profile(
        {t.name: read_table(spark, data_dir, t) for t in _RAW_TABLES}
    )


def state_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report facilities whose state differs between readmission rows and the hospital table."""
    return profiles.state_mismatches(*read_tables(spark, data_dir, HOSPITALS, DETAIL))


def reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of non-reporting hospitals by hospital type and measure group."""
    return profiles.reporting_coverage(
        *read_tables(spark, data_dir, HOSPITALS, SUMMARY)
    )
