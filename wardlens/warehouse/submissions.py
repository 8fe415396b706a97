"""Load each facility's submission atomically: either all of its rows are loaded or none are."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from wardlens.functions.raw_text import clean_text
from wardlens.operators.lookup import lookup_join
from wardlens.schema import DETAIL, RECENCY_COLUMNS, SNAPSHOT_AT, Table
from wardlens.session import run_concurrently
from wardlens.sources.folders import materialize
from wardlens.warehouse import screening
from wardlens.warehouse.store import Warehouse

# A submission is the set of records one facility sent for one snapshot.
SUBMISSION_KEY = ("snapshot_at", "facility_id")

SUBMISSION_DETAIL = Table(
    "readmission_submissions",
    key=("snapshot_at", *DETAIL.key),
    fields=(SNAPSHOT_AT, *DETAIL.fields),
)


def validate_submissions(raw: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return each submission's total, invalid and duplicate record counts and acceptance status."""
    is_valid = col("is_valid")
    valid_key = when(is_valid, col("measure_name")), when(is_valid, col("start_date"))
    counts = (
        raw.withColumn("is_valid", screening.is_valid(DETAIL))
        .withColumns(screening.typed_columns(DETAIL.key_fields))
        .select(*RECENCY_COLUMNS, *DETAIL.key, is_valid)
        .distinct()
        .groupBy(*SUBMISSION_KEY)
        .agg(
            count("*").alias("records"),
            count_if(~is_valid).alias("invalid_records"),
            (count_if(is_valid) - count_distinct(*valid_key)).alias(
                "duplicate_records"
            ),
        )
    )
    facilities = screening.known_facilities(hospitals)
    has_no_errors = col("invalid_records") + col("duplicate_records") == 0
    return facilities.flag(counts, col("facility_id"), "known_facility").withColumn(
        "accepted", col("known_facility") & has_no_errors
    )


def _with_rejection_reason(raw: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Add the submission's rejection reason to each raw row, or null if it was accepted.

    Rejections are uncommon, so the lookup join rarely needs a shuffle.
    """
    rejection_reason = (
        when(~col("known_facility"), screening.UNKNOWN_FACILITY_REASON)
        .when(col("invalid_records") > 0, "its submission has invalid records")
        .otherwise("its submission repeats a key")
    )
    rejections = validation_results.filter(~col("accepted")).select(
        "snapshot_at",
        expr("nvl(facility_id, '') AS sender"),
        rejection_reason.alias("refusal"),
    )
    # A cleaned id is never empty, so the empty string is a safe sentinel for a null join key.
    submitted = raw.selectExpr(
        *RECENCY_COLUMNS,
        *DETAIL.columns,
        f"nvl({clean_text('facility_id')}, '') AS sender",
    )
    return lookup_join(submitted, rejections, ["snapshot_at", "sender"]).drop("sender")


def load_submissions(
    warehouse: Warehouse, raw: DataFrame, hospitals: DataFrame
) -> DataFrame:
    """Validate all submissions, write the accepted ones and quarantine rejected ones in full.

    Returns each submission's validation result and the number of rows written for it.
    """
    validation_results = materialize(validate_submissions(raw, hospitals))
    annotated = _with_rejection_reason(raw, validation_results)
    # Keys are unique within an accepted submission, so identical rows are copies of one record.
    accepted = (
        annotated.filter(col("refusal").isNull())
        .withColumns(screening.typed_columns(DETAIL.fields))
        .select(*SUBMISSION_DETAIL.columns)
        .distinct()
    )
    row_errors = when(~screening.is_valid(DETAIL), screening.validation_errors(DETAIL))
    rejected = annotated.filter(col("refusal").isNotNull()).select(
        *RECENCY_COLUMNS,
        *DETAIL.columns,
        coalesce(row_errors, "refusal").alias("reason"),
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        partial(warehouse.replace, SUBMISSION_DETAIL, accepted),
        partial(warehouse.quarantine, SUBMISSION_DETAIL, rejected),
    )
    written_counts = stored.groupBy(*SUBMISSION_KEY).agg(
        count("*").alias("rows_written")
    )
    return validation_results.join(written_counts, list(SUBMISSION_KEY), "left").fillna(
        0, ["rows_written"]
    )
