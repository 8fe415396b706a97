"""Warehouse load jobs. ``output`` is the warehouse location; it defaults to scratch space.

If a table that a load depends on is missing from the warehouse, it is read from ``data_dir``.
"""

from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.analyses.tiering import hospital_tiers
from wardlens.quality.profiles import column_fill
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    STAR_TABLES,
    SUMMARY,
    TIERED,
    Table,
)
from wardlens.session import run_concurrently, is_local_mode
from wardlens.sources.database import Database
from wardlens.sources.folders import create_scratch_folder
from wardlens.sources.inputs import read_table, read_tables
from wardlens.sources.published import publish
from wardlens.warehouse import history, increments, loading
from wardlens.warehouse.loading import sift, write_sifted
from wardlens.warehouse.screening import known_facilities, summary_candidates
from wardlens.warehouse.store import Warehouse
from wardlens.warehouse.submissions import load_submissions
from wardlens.warehouse.sync import sync_star
from wardlens.warehouse.tier_table import refresh_tiers


def _open_warehouse(spark: SparkSession, output: str | None) -> Warehouse:
    return Warehouse(spark, output or create_scratch_folder(spark))


def _read_current_table(warehouse: Warehouse, data_dir: str, table: Table) -> DataFrame:
    source_dir = warehouse.location if warehouse.has(table) else data_dir
    return read_table(warehouse.spark, source_dir, table)


def _prepare_load(warehouse: Warehouse, data_dir: str, table: Table) -> DataFrame:
    """Validate and deduplicate a table's raw rows. Facts must reference a current hospital."""
    source = RAW_READMISSIONS if table == DETAIL else RAW_HOSPITALS
    raw = read_table(warehouse.spark, data_dir, source)
    if table == HOSPITALS:
        return sift(raw, table)
    facilities = known_facilities(_read_current_table(warehouse, data_dir, HOSPITALS))
    return sift(summary_candidates(raw) if table == SUMMARY else raw, table, facilities)


def _overwrite(
    warehouse: Warehouse, data_dir: str, table: Table, loaded_at: str | None = None
) -> DataFrame:
    return write_sifted(
        warehouse, table, _prepare_load(warehouse, data_dir, table), loaded_at=loaded_at
    )


def _upsert(
    warehouse: Warehouse, data_dir: str, table: Table, loaded_at: str | None = None
) -> DataFrame:
    staged, _ = run_concurrently(
        warehouse.spark,
        partial(_prepare_load, warehouse, data_dir, table),
        partial(warehouse.seed, table, _read_current_table(warehouse, data_dir, table)),
    )
    return write_sifted(warehouse, table, staged, merge=True, loaded_at=loaded_at)


def create_star_schema(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the three tables, copy in existing rows, rerun creation, and profile the columns.

    Non-empty tables are left unchanged.
    """
    warehouse = _open_warehouse(spark, output)
    warehouse.create()
    copy_tasks = (
        partial(warehouse.fill, t, read_table(spark, data_dir, t)) for t in STAR_TABLES
    )
    run_concurrently(spark, *copy_tasks)
    warehouse.create()
    return column_fill({table.name: warehouse.read(table) for table in STAR_TABLES})


def load_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Load all three tables from the raw snapshots and reconcile the raw row counts."""
    raw_dfs = read_tables(spark, data_dir, RAW_HOSPITALS, RAW_READMISSIONS)
    return loading.load_star(_open_warehouse(spark, output), *raw_dfs, loaded_at)


def load_new_rows(
    spark: SparkSession, data_dir: str, output: str, loaded_at: str | None = None
) -> DataFrame:
    """Upsert new raw rows into all three tables, deferring facts until their hospital is loaded."""
    raw_dfs = read_tables(spark, data_dir, RAW_HOSPITALS, RAW_READMISSIONS)
    return increments.load_new_rows(Warehouse(spark, output), *raw_dfs, loaded_at)


def incremental_star_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_run_at: str = "2026-07-01 00:00:00",
) -> DataFrame:
    """Replay two incremental loads: one at ``first_run_at`` and one after all rows have arrived."""
    warehouse = _open_warehouse(spark, output)
    seed_tasks = (
        partial(warehouse.seed, t, _read_current_table(warehouse, data_dir, t))
        for t in STAR_TABLES
    )
    run_concurrently(spark, *seed_tasks)
    raw_dfs = read_tables(spark, data_dir, RAW_HOSPITALS, RAW_READMISSIONS)
    is_before_cutoff = col("received_at") < lit(first_run_at).cast("timestamp_ntz")
    first_run = increments.load_new_rows(
        warehouse, *(df.filter(is_before_cutoff) for df in raw_dfs)
    )
    second_run = increments.load_new_rows(warehouse, *raw_dfs)
    return first_run.selectExpr("1 AS run_no", "*").union(
        second_run.selectExpr("2", "*")
    )


def quarantine_reasons(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all three tables and count rejected records by table, snapshot and reason."""
    warehouse = _open_warehouse(spark, output)
    loading.load_star(
        warehouse, *read_tables(spark, data_dir, RAW_HOSPITALS, RAW_READMISSIONS)
    )
    return loading.quarantine_reasons(warehouse)


def load_dim_hospital(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Overwrite the hospital table with the latest valid raw row per facility."""
    return _overwrite(_open_warehouse(spark, output), data_dir, HOSPITALS, loaded_at)


def load_measure_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the measure summary with the latest valid group columns from raw hospital rows."""
    return _overwrite(_open_warehouse(spark, output), data_dir, SUMMARY)


def load_readmission_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the readmission detail with the latest valid raw row per key."""
    return _overwrite(_open_warehouse(spark, output), data_dir, DETAIL)


def upsert_dim_hospital(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    loaded_at: str | None = None,
) -> DataFrame:
    """Merge new hospital snapshots into the stored hospital table."""
    return _upsert(_open_warehouse(spark, output), data_dir, HOSPITALS, loaded_at)


def upsert_measure_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the measure counts of new hospital snapshots into the stored summary."""
    return _upsert(_open_warehouse(spark, output), data_dir, SUMMARY)


def upsert_readmission_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge restated figures and new periods into the stored readmission detail."""
    return _upsert(_open_warehouse(spark, output), data_dir, DETAIL)


def refresh_risk_tiers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored tier table from new readmission snapshots and return the tier changes."""
    warehouse = _open_warehouse(spark, output)
    hospitals, detail = (
        _read_current_table(warehouse, data_dir, table) for table in (HOSPITALS, DETAIL)
    )
    staged, _, _ = run_concurrently(
        spark,
        partial(_prepare_load, warehouse, data_dir, DETAIL),
        partial(warehouse.seed, DETAIL, detail),
        partial(warehouse.seed, TIERED, hospital_tiers(hospitals, detail)),
    )
    return refresh_tiers(warehouse, staged, hospitals)


def strict_batch_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each facility's submission atomically and return the validation results."""
    warehouse = _open_warehouse(spark, output)
    raw = read_table(spark, data_dir, RAW_READMISSIONS)
    return load_submissions(
        warehouse, raw, _read_current_table(warehouse, data_dir, HOSPITALS)
    )


def database_star_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Write the warehouse tables to a relational database and verify them by reading them back.

    Without a JDBC ``url``, an embedded Derby database in ``output`` is used. Only one process can
    open it, so ``url`` is required on a cluster.
    """
    if url is None and not is_local_mode(spark):
        raise ValueError(
            "Give the JDBC url of a database that the executors can reach."
        )
    output_dir = output or create_scratch_folder(spark)
    database = Database(
        spark, url or f"jdbc:derby:{urlparse(output_dir).path}/database;create=true"
    )
    return sync_star(
        database, {t: read_table(spark, data_dir, t) for t in STAR_TABLES}, output_dir
    )


def import_database_star(spark: SparkSession, data_dir: str, url: str) -> DataFrame:
    """Import the star schema tables from a JDBC ``url`` into ``data_dir`` and profile them."""
    database = Database(spark, url)
    warehouse = Warehouse(spark, data_dir)
    return column_fill(
        {t.name: warehouse.replace(t, database.read(t)) for t in STAR_TABLES}
    )


def hospital_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hospitals added, removed or changed between consecutive snapshots."""
    return history.hospital_snapshot_diff(read_table(spark, data_dir, RAW_HOSPITALS))


def hospital_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a dated history of each hospital's ownership, type, emergency flag and rating."""
    versions = history.hospital_history(read_table(spark, data_dir, RAW_HOSPITALS))
    return publish(
        versions, f"{output or create_scratch_folder(spark)}/hospital_history"
    )


def ratio_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ratios restated by a later snapshot, flagging any that crossed the threshold of 1."""
    return history.ratio_restatements(read_table(spark, data_dir, RAW_READMISSIONS))
