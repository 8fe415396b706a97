"""Report the raw values and rows that would violate warehouse constraints.

The value checks filter before deduplicating redelivered records, so only violations are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, trim, when

from wardlens.functions import raw_text
from wardlens.operators.lookup import KeySet
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    WIDE_GROUP_FIELDS,
    Field,
    Table,
)

# The target warehouse fields for each raw table's columns.
_TARGET_FIELDS = {
    RAW_HOSPITALS: (*HOSPITALS.delivered, *WIDE_GROUP_FIELDS),
    RAW_READMISSIONS: DETAIL.fields,
}

_CELL_KEY = ("source_table", "record_id", "column_name")


def _unpivot_cells(
    raw_hospitals: DataFrame,
    raw_readmissions: DataFrame,
    should_check: Callable[[Field], bool],
) -> DataFrame:
    """Unpivot to one row per checked cell, with ``raw_value``, ``sql_type`` and ``max_length``."""

    def unpivot_table(source: Table, raw_df: DataFrame) -> DataFrame:
        stack_args = [
            f"'{field.name}', {field.name}, '{field.type}', {field.max_length or 0}"
            for field in _TARGET_FIELDS[source]
            if should_check(field)
        ]
        stack_sql = f"stack({len(stack_args)}, {', '.join(stack_args)})"
        return raw_df.selectExpr(
            f"'{source.name}' AS source_table",
            "record_id",
            f"{stack_sql} AS (column_name, raw_value, sql_type, max_length)",
        )

    return unpivot_table(RAW_HOSPITALS, raw_hospitals).union(
        unpivot_table(RAW_READMISSIONS, raw_readmissions)
    )


def _type_error_sql(sql_type: str) -> str:
    """Build SQL that returns why a value cannot be cast to ``sql_type``, or null if it can."""
    return f"""CASE WHEN {raw_text.all_castable([Field("raw_value", sql_type)])} THEN NULL
                    WHEN {raw_text.is_number("raw_value", sql_type)} THEN 'out_of_range'
                    ELSE 'malformed' END"""


def check_value_types(
    raw_hospitals: DataFrame, raw_readmissions: DataFrame
) -> DataFrame:
    """Return malformed or out-of-range values in numeric, date and boolean columns.

    A fractional value in an integer column is malformed. Only invalid rows are unpivoted.
    """
    invalid_dfs = (
        raw_df.filter(f"NOT {raw_text.all_castable(_TARGET_FIELDS[source])}")
        for source, raw_df in (
            (RAW_HOSPITALS, raw_hospitals),
            (RAW_READMISSIONS, raw_readmissions),
        )
    )
    when_clauses = " ".join(
        f"WHEN '{sql_type}' THEN {_type_error_sql(sql_type)}"
        for sql_type in raw_text.TYPE_PATTERNS
    )
    return (
        _unpivot_cells(*invalid_dfs, lambda field: field.type != "string")
        .selectExpr(
            *_CELL_KEY, f"CASE sql_type {when_clauses} END AS problem", "raw_value"
        )
        .filter("problem IS NOT NULL")
        .distinct()
    )


def check_text_lengths(
    raw_hospitals: DataFrame, raw_readmissions: DataFrame
) -> DataFrame:
    """Return strings that exceed their column's maximum length in code points."""
    return (
        _unpivot_cells(
            raw_hospitals, raw_readmissions, lambda field: field.max_length is not None
        )
        .filter(raw_text.is_too_long("raw_value", "max_length"))
        .selectExpr(
            *_CELL_KEY, "length(trim(raw_value)) AS actual_length", "max_length"
        )
        .distinct()
    )


def check_required_values(
    raw_hospitals: DataFrame, raw_readmissions: DataFrame
) -> DataFrame:
    """Return required keys and names that are null, blank or a null placeholder."""
    value = col("raw_value")
    missing_as = (
        when(value.isNull(), "null").when(trim(value) == "", "blank").otherwise("word")
    )
    return (
        _unpivot_cells(raw_hospitals, raw_readmissions, lambda field: field.required)
        .filter(raw_text.is_missing("raw_value"))
        .select(*_CELL_KEY, missing_as.alias("missing_as"))
        .distinct()
    )


def check_duplicate_keys(
    raw_hospitals: DataFrame, raw_readmissions: DataFrame
) -> DataFrame:
    """Return warehouse keys shared by two or more distinct records in the same snapshot."""

    def find_duplicates(source: Table, raw_df: DataFrame, target: Table) -> DataFrame:
        key_fields = target.key_fields
        return (
            raw_df.filter(
                " AND ".join(raw_text.is_present(field.name) for field in key_fields)
            )
            .filter(raw_text.all_castable(key_fields))
            .selectExpr(
                f"'{source.name}' AS source_table",
                "snapshot_at",
                "record_id",
                *(
                    f"{raw_text.cast_text(field.name, field.type)} AS {field.name}"
                    for field in key_fields
                ),
            )
            .groupBy("source_table", "snapshot_at", *target.key)
            .agg(
                count_distinct("record_id").alias("records"),
                F.min("record_id").alias("first_record_id"),
                F.max("record_id").alias("last_record_id"),
            )
            .filter(col("records") > 1)
        )

    return find_duplicates(RAW_READMISSIONS, raw_readmissions, DETAIL).unionByName(
        find_duplicates(RAW_HOSPITALS, raw_hospitals, HOSPITALS),
        allowMissingColumns=True,
    )


def check_orphan_facts(
    raw_readmissions: DataFrame, hospitals: DataFrame, raw_hospitals: DataFrame
) -> DataFrame:
    """Return facilities that have raw readmission rows but no hospital dimension row.

    ``hospital_arrived`` indicates whether a raw hospital row has been received.
    """
    facility_id_sql = f"{raw_text.clean_text('facility_id')} AS facility_id"
    received_df = raw_hospitals.selectExpr(
        facility_id_sql, "true AS hospital_arrived"
    ).distinct()
    facts_df = raw_readmissions.selectExpr(
        facility_id_sql, "record_id", "snapshot_at"
    ).dropna()
    return (
        KeySet(hospitals, "facility_id")
        .flag(facts_df, col("facility_id"), "is_known")
        .filter("NOT is_known")
        .groupBy("facility_id")
        .agg(
            count_distinct("record_id").alias("records"),
            F.min("snapshot_at").alias("first_snapshot_at"),
            F.max("snapshot_at").alias("last_snapshot_at"),
        )
        .join(received_df, "facility_id", "left")
        .fillna(False, ["hospital_arrived"])
    )
