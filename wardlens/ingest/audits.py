"""Download audits: snapshot file profiles, retry metrics and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    parse_json,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from wardlens.functions.json_text import (
    allow_repeated_keys,
    is_json,
    json_type,
    variant_kind,
)
from wardlens.ingest.pages import FIRST_ERROR_STATUS, has_good_status
from wardlens.ingest.paging import (
    STANDARD_PAGING,
    Paging,
    completed_pulls,
    failed_pulls,
)
from wardlens.ingest.snapshots import SnapshotStore
from wardlens.operators.keyed import first_per_key
from wardlens.operators.lookup import inner_lookup_join
from wardlens.operators.ordering import with_lag
from wardlens.sources.folders import materialize


def json_profile(store: SnapshotStore) -> DataFrame:
    """Profile the JSON files: value count and total string length per pull, key and JSON type."""
    allow_repeated_keys(store.spark)
    entries = explode(parse_json("record").cast("map<string, variant>"))
    length = when(col("kind") == "STRING", F.length(col("value").cast("string")))
    return (
        store.read_json()
        .select("pull_id", entries.alias("field", "value"))
        .withColumn("kind", variant_kind(col("value")))
        .groupBy("pull_id", "field", json_type(col("kind")).alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            zeroifnull(F.sum(length)).alias("characters"),
        )
    )


def csv_profile(store: SnapshotStore) -> DataFrame:
    """Profile each pull's CSV columns: position, row count, non-empty cells and total length.

    Files are scanned once, including headers. Header rows are then subtracted from the totals.
    """
    name = F.max("name")
    file_count = count_distinct("file_no")
    cell_values = transform("cells", lambda cell: coalesce(cell, lit("")))
    return (
        store.read_csv(skip_header=False)
        .select(
            "pull_id",
            "place.file_no",
            (cell_values == col("header")).alias("names"),
            "cells",
        )
        .select(
            "pull_id",
            "file_no",
            "names",
            posexplode(cell_values).alias("index", "cell"),
        )
        .groupBy(
            "pull_id", "index", "file_no", when(col("names"), col("cell")).alias("name")
        )
        .agg(
            count("*").alias("rows"),
            count_if(col("cell") != "").alias("filled"),
            F.sum(F.length("cell")).alias("characters"),
        )
        .groupBy("pull_id", "index")
        .agg(
            name.alias("column_name"),
            (col("index") + 1).alias("position"),
            (F.sum("rows") - file_count).alias("row_count"),
            (F.sum("filled") - when(name != "", file_count).otherwise(0)).alias(
                "filled_cells"
            ),
            (F.sum("characters") - file_count * F.length(name)).alias("characters"),
        )
        .drop("index")
    )


def record_counts(store: SnapshotStore) -> DataFrame:
    """Return each committed snapshot's run number and its JSON and CSV record counts."""
    json_counts = (
        store.read_json().groupBy("pull_id").agg(count("*").alias("json_records"))
    )
    csv_counts = (
        store.read_csv().groupBy("pull_id").agg(count("*").alias("csv_records"))
    )
    return (
        store.ledger()
        .groupBy("pull_id", "snapshot_name")
        .agg(F.max("finished_in_run").alias("finished_in_run"))
        .join(json_counts, "pull_id", "left")
        .join(csv_counts, "pull_id", "left")
        .fillna(0, ["json_records", "csv_records"])
    )


def _succeeded() -> Column:
    """Check whether a response has a non-error status and valid JSON, which stops retries."""
    return when(has_good_status(), is_json(col("body"))).otherwise(False)


def pull_failure_causes(
    pulls: DataFrame, responses: DataFrame, paging: Paging = STANDARD_PAGING
) -> DataFrame:
    """Report each failed pull's failing offset, lost records and the response that caused it.

    That response is the first with valid JSON (but an invalid page shape), or else the last attempt.
    """
    failed = materialize(failed_pulls(pulls, responses, paging))
    join_keys = ["pull_id", "page_offset"]
    response_cols = ["response_id", "attempt", "http_status", "body"]
    succeeded = col("succeeded")
    attempt = col("attempt")
    cause = (
        when(succeeded, "bad_shape")
        .when(col("http_status").isNull(), "timeout")
        .when(has_good_status(), "bad_body")
        .otherwise("http_error")
    )
    precedence = struct(~succeeded, when(succeeded, attempt).otherwise(-attempt))
    failed_page_attempts = (
        inner_lookup_join(
            responses.filter(paging.counts_attempt()),
            failed.select(*join_keys),
            join_keys,
        )
        .withColumn("succeeded", _succeeded())
        .select(
            "pull_id",
            cause.alias("cause"),
            precedence.alias("precedence"),
            *response_cols
        )
    )
    causes = first_per_key(
        failed_page_attempts, ["pull_id"], ["precedence", "response_id"]
    )
    failed_with_cause = failed.join(causes.drop("precedence"), "pull_id", "left")
    return failed_with_cause.fillna("no_response", ["cause"])


def fetch_retry_audit(
    pulls: DataFrame, responses: DataFrame, paging: Paging = STANDARD_PAGING
) -> DataFrame:
    """Report pages requested, failed attempts, pages out of retries and backoff seconds per pull.

    Attempts logged more than once are deduplicated, and attempts after a success are ignored.
    """
    allow_repeated_keys(pulls.sparkSession)
    first_success = F.min(when(col("succeeded"), col("attempt")))
    failed = collect_list(when(~col("succeeded"), col("attempt")))
    failures = F.filter(
        failed, lambda attempt: first_success.isNull() | (attempt < first_success)
    )
    backoff = aggregate(
        "failures",
        lit(0.0),
        lambda total, attempt: total
        + F.pow(2, attempt - 1) * paging.first_backoff_seconds,
    )
    totals = (
        responses.filter(paging.counts_attempt())
        .select(
            "pull_id",
            "page_offset",
            "attempt",
            "response_id",
            _succeeded().alias("succeeded"),
        )
        .groupBy("pull_id", "page_offset", "attempt")
        .agg(min_by("succeeded", "response_id").alias("succeeded"))
        .groupBy("pull_id", "page_offset")
        .agg(failures.alias("failures"))
        .groupBy("pull_id")
        .agg(
            count("*").alias("pages_requested"),
            F.sum(size("failures")).alias("failed_attempts"),
            count_if(size("failures") == paging.attempts).alias("pages_given_up"),
            F.round(F.sum(backoff)).cast("bigint").alias("backoff_seconds"),
        )
    )
    return pulls.select("pull_id").join(totals, "pull_id", "left").fillna(0)


def _truncate_to_hour(timestamp_col: str) -> Column:
    # Avoid date_trunc and date_format, which are subject to DST gaps in the session time zone.
    hour_prefix = substring_index(col(timestamp_col).cast("string"), ":", 1)
    return concat(hour_prefix, lit(":00:00")).cast("timestamp_ntz")


def fetch_health(pulls: DataFrame, responses: DataFrame) -> DataFrame:
    """Count requests and failures by type per pull and hour, with the pull's ``dataset_name``."""
    allow_repeated_keys(responses.sparkSession)
    status = col("http_status")
    return (
        responses.groupBy(
            "pull_id", _truncate_to_hour("fetched_at").alias("hour_start")
        )
        .agg(
            count("*").alias("requests"),
            count_if(status.isNull()).alias("timeouts"),
            count_if(status >= FIRST_ERROR_STATUS).alias("http_errors"),
            count(when(has_good_status() & ~is_json(col("body")), 1)).alias(
                "bad_bodies"
            ),
        )
        .join(pulls.select("pull_id", "dataset_name"), "pull_id", "left")
    )


def snapshot_schema_drift(pages: DataFrame) -> DataFrame:
    """Return the fields added or dropped between consecutive snapshots of each dataset."""
    snapshot_pairs = with_lag(
        completed_pulls(pages).filter(col("records") > 0),
        struct("pull_id", "keys"),
        group="dataset_name",
        order=["started_at", "pull_id"],
        slice_by=_truncate_to_hour("started_at"),
    )
    changes = """stack(2, 'added', array_except(keys, previous.keys),
                          'dropped', array_except(previous.keys, keys)) AS (change, fields)"""
    return snapshot_pairs.selectExpr("*", changes).selectExpr(
        "pull_id",
        "explode(fields) AS field",
        "dataset_name",
        "previous.pull_id AS previous_pull_id",
        "change",
    )
