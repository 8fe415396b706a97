"""Ingestion jobs that process the pulls and logged responses in a data folder."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.ingest import audits, pages, paging, raw_tables, records
from wardlens.ingest.download import download, new_pulls
from wardlens.ingest.snapshots import SnapshotStore
from wardlens.schema import PULLS, RESPONSES
from wardlens.sources.appended import append
from wardlens.sources.folders import (
    SMALL_ROW_GROUPS,
    materialize,
    create_scratch_folder,
)
from wardlens.sources.inputs import (
    get_append_path,
    has_table,
    read_download_log,
    read_table,
)
from wardlens.sources.web import WebSource


def download_snapshots(
    spark: SparkSession,
    data_dir: str,
    url: str,
    datasets: Sequence[str] = (),
    connections: int = 1,
) -> DataFrame:
    """Download datasets from a web source into the data folder, and save them as snapshots.

    ``url`` contains a ``{dataset_id}`` placeholder, and ``datasets`` are NAME=ID pairs.
    Their pulls and responses are appended to the folder's tables. Every pull without a response
    is fetched, so rerunning without datasets resumes an interrupted download.
    """
    if datasets:
        dataset_ids = dict(dataset.split("=", 1) for dataset in datasets)
        append(new_pulls(spark, dataset_ids), get_append_path(data_dir, PULLS))
    pending = read_table(spark, data_dir, PULLS).filter(~paging.is_placeholder())
    if has_table(spark, data_dir, RESPONSES):
        fetched_ids = (
            read_table(spark, data_dir, RESPONSES).select("pull_id").distinct()
        )
        pending = materialize(pending.join(fetched_ids, "pull_id", "left_anti"))
    fingerprint = pending.selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]
    if fingerprint or not has_table(spark, data_dir, RESPONSES):
        log = download(
            pending, WebSource(url, connections), f"{data_dir}/downloads/{fingerprint}"
        )
        append(log, get_append_path(data_dir, RESPONSES), **SMALL_ROW_GROUPS)
    return ingest_snapshots(spark, data_dir, f"{data_dir}/snapshots")


def ingest_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save every completed pull as a JSON and a CSV snapshot, and report each pull's outcome."""
    store = SnapshotStore(spark, output or create_scratch_folder(spark))
    return store.ingest(*read_download_log(spark, data_dir))


def json_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save JSON snapshots, and profile the keys, types and nulls found in their files."""
    store = SnapshotStore(
        spark, output or create_scratch_folder(spark), formats=["json"]
    )
    store.ingest(*read_download_log(spark, data_dir))
    return audits.json_profile(store)


def csv_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save CSV snapshots, and profile the columns and cells found in their files."""
    store = SnapshotStore(
        spark, output or create_scratch_folder(spark), formats=["csv"]
    )
    store.ingest(*read_download_log(spark, data_dir))
    return audits.csv_profile(store)


def resume_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_at: str = "2026-12-01 00:00:00",
) -> DataFrame:
    """Simulate an interrupted ingest, restart it, and count the records in every snapshot.

    The first run commits the pulls started before ``stop_at`` and is interrupted after staging the
    next snapshot's JSON file. The second recovers its progress from the output folder alone. If
    the folder already contains snapshots, the first run is skipped.
    """
    folder = output or create_scratch_folder(spark)
    pulls, responses = read_download_log(spark, data_dir)
    before_cutoff = col("started_at") < lit(stop_at).cast("timestamp_ntz")
    resumed_store = SnapshotStore(spark, folder, run_no=2)
    with ExitStack() as stack:
        if not resumed_store.batches():
            completed = materialize(
                paging.completed_pages(pulls.filter(before_cutoff), responses)
            )
            SnapshotStore(spark, folder, run_no=1).save(completed, responses)
            next_page = paging.first_filled_page(
                pulls.filter(~before_cutoff), responses
            )
            interrupted_store = SnapshotStore(spark, folder, formats=["json"])
            stack.enter_context(interrupted_store.staged(next_page, responses))
        resumed_store.ingest(pulls, responses)
    return audits.record_counts(resumed_store)


def paged_records(
    spark: SparkSession,
    data_dir: str,
    page_size: int = paging.Paging.page_size,
    attempts: int = paging.Paging.attempts,
) -> DataFrame:
    """Return the records of all completed pulls, numbered in source order."""
    pulls, responses = read_download_log(spark, data_dir)
    completed = paging.completed_pages(
        pulls, responses, paging.Paging(page_size, attempts)
    )
    return records.paged_records(completed, responses)


def widen_records(
    spark: SparkSession, data_dir: str, dataset_name: str | None = None
) -> DataFrame:
    """Return the records of one or all datasets as a wide table with one column per key."""
    pulls, responses = read_download_log(spark, data_dir)
    if dataset_name is not None:
        pulls = pulls.filter(col("dataset_name") == dataset_name)
    return records.widen_records(paging.completed_pages(pulls, responses), responses)


def unpack_raw_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append newly downloaded records to the raw tables for load, validation and streaming jobs."""
    pulls, responses = read_download_log(spark, data_dir)
    return raw_tables.append_raw_tables(
        pulls, responses, output or create_scratch_folder(spark)
    )


def unwrap_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify response bodies as valid or malformed, and count each page's records and keys."""
    _, responses = read_download_log(spark, data_dir)
    return pages.unwrap_pages(responses)


def fetch_retry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's failed attempts, pages that exhausted retries and total backoff time."""
    return audits.fetch_retry_audit(*read_download_log(spark, data_dir))


def pull_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each failed pull's cause, failing offset, last error and lost records."""
    return audits.pull_failure_causes(*read_download_log(spark, data_dir))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields added or dropped between consecutive snapshots of each dataset."""
    return audits.snapshot_schema_drift(
        paging.completed_pages(*read_download_log(spark, data_dir))
    )
