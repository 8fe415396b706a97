"""Incremental load: merge only unprocessed raw rows into a warehouse.

State for the next run is stored in the ``increments`` folder alongside the tables:

- ``done``: processed record ids, stored as bitmaps in blocks of 64
- ``recency/TABLE``: the latest version seen per key, so late-arriving rows never overwrite it
- ``waiting/TABLE``: the latest row of each pending fact whose hospital has not been loaded yet

Records are marked as processed last, and all earlier steps are idempotent, so a run that was
interrupted at any point can safely be retried.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
)

from wardlens.operators.bounded import create_small_df
from wardlens.operators.keyed import latest_per_key
from wardlens.operators.lookup import KeySet, inner_lookup_join
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RECENCY_COLUMNS,
    RECENCY_FIELDS,
    STAR_TABLES,
    SUMMARY,
    Table,
)
from wardlens.session import run_concurrently
from wardlens.sources.appended import list_appends, append, read_appended
from wardlens.sources.folders import materialize, scratch_scope
from wardlens.sources.published import is_published, publish, read_published
from wardlens.sources.upserted import UpsertTable
from wardlens.warehouse import screening
from wardlens.warehouse.loading import sift, stamped
from wardlens.warehouse.store import Warehouse

# A row with null ``bits`` represents a single ``record_id``.
_PROCESSED_SCHEMA = "feed string, record_id bigint, bits bigint"
_LOAD_SUMMARY_SCHEMA = """table_name string, inserted bigint, updated bigint, rows_stored bigint,
              waiting bigint, released bigint"""


def _block_start_id() -> Column:
    """Return the first id of the 64-id block that contains ``record_id``."""
    return expr("record_id & -64")


def _record_bitmask() -> Column:
    return expr("shiftleft(1L, int(record_id & 63))")


def _aggregate_bitmaps(rows: DataFrame, bitmask: Column, output_col: str) -> DataFrame:
    return rows.groupBy(_block_start_id().alias("block")).agg(
        bit_or(bitmask).alias(output_col)
    )


def _filter_unprocessed(raw: DataFrame, done: DataFrame) -> DataFrame:
    """Return unprocessed raw rows. Only ids are compared, and a range filter skips old files."""
    unprocessed_blocks = materialize(
        _aggregate_bitmaps(raw, _record_bitmask(), "arrived")
        .join(
            _aggregate_bitmaps(done, coalesce("bits", _record_bitmask()), "done"),
            "block",
            "left",
        )
        .selectExpr("block", "arrived & ~nvl(done, 0) AS unseen")
        .filter("unseen != 0")
    )
    min_id, max_id = unprocessed_blocks.agg(F.min("block"), F.max("block") + 63).first()
    candidates = raw.filter(col("record_id").between(min_id, max_id)).withColumn(
        "block", _block_start_id()
    )
    is_unprocessed = col("unseen").bitwiseAND(_record_bitmask()) != 0
    return (
        inner_lookup_join(candidates, unprocessed_blocks, ["block"])
        .filter(is_unprocessed)
        .drop("block", "unseen")
    )


class _TableLoad:
    """Incremental load of a single table."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.table = table
        state_dir = f"{warehouse.location}/increments"
        self.waiting_path = f"{state_dir}/waiting/{table.name}"
        self.dated = replace(table, fields=(*table.delivered, *RECENCY_FIELDS))
        recency_table = self.dated.only(*table.key, *RECENCY_COLUMNS)
        self.recency = UpsertTable(
            self.spark,
            f"{state_dir}/recency/{table.name}",
            recency_table,
            RECENCY_COLUMNS,
        )

    def waiting(self) -> DataFrame:
        if is_published(self.spark, self.waiting_path):
            return read_published(self.spark, self.waiting_path, self.dated.ddl)
        return create_small_df(self.spark, [], self.dated.ddl)

    def skip(self) -> dict:
        """Return the load summary for a run that leaves the table unchanged."""
        stored = self.warehouse.read(self.table).withColumn("action", lit("unchanged"))
        return self._account(stored, self.waiting(), self.waiting().limit(0))

    def run(
        self, raw: DataFrame, facilities: KeySet | None, loaded_at: str | None
    ) -> dict:
        """Upsert new raw rows and any pending rows whose hospital is in ``facilities``."""
        table, pending = self.table, self.waiting()
        # Cast valid rows before the shuffle. Only rejected rows are shuffled as strings.
        latest, rejected = run_concurrently(
            self.spark,
            partial(
                materialize,
                self._newest_so_far(screening.filter_valid_rows(raw, table), pending),
            ),
            partial(sift, raw.filter(~screening.is_valid(table)), table),
        )
        loadable, released = latest, pending
        if facilities is not None:
            flagged = facilities.flag(latest, col("facility_id"), "is_known")
            loadable = flagged.filter("is_known")
            released = facilities.flag(pending, col("facility_id"), "is_known").filter(
                "is_known"
            )
        merged, _, _ = run_concurrently(
            self.spark,
            partial(self.warehouse.merge, table, stamped(loadable, table, loaded_at)),
            partial(
                self.warehouse.quarantine,
                table,
                screening.get_rejected_rows(rejected, table),
            ),
            partial(self.recency.upsert, latest.filter("is_newer"), one_per_key=True),
        )
        if facilities is not None:
            orphaned = flagged.filter("NOT is_known").selectExpr(*self.dated.columns)
            pending = publish(orphaned, self.waiting_path)
        return self._account(merged, pending, released)

    def _newest_so_far(self, valid: DataFrame, pending: DataFrame) -> DataFrame:
        """Return the latest new or pending row per key, unless a previous run saw a newer one.

        ``is_newer`` is false if a previous run already saw the same row.
        """
        key_cols = list(self.table.key)
        version = struct(*RECENCY_COLUMNS)
        seen_versions = self.recency.read().select(*key_cols, version.alias("seen"))
        is_new_key = isnull("seen")
        return (
            latest_per_key(
                valid.selectExpr(*self.dated.columns).union(pending),
                key_cols,
                RECENCY_COLUMNS,
            )
            .join(seen_versions, key_cols, "left")
            .filter(is_new_key | (version >= col("seen")))
            .select(
                *self.dated.columns,
                (is_new_key | (version > col("seen"))).alias("is_newer"),
            )
        )

    def _account(
        self, merged: DataFrame, pending: DataFrame, released: DataFrame
    ) -> dict:
        action = col("action")
        actions = merged.select(action).union(pending.select(lit("waiting")))
        counts = actions.union(released.select(lit("released"))).agg(
            count_if(~action.isin("waiting", "released")).alias("rows_stored"),
            *(count_if(action == a).alias(a) for a in ("inserted", "updated")),
            *(count_if(action == a).alias(a) for a in ("waiting", "released")),
        )
        return {"table_name": self.table.name, **counts.first().asDict()}


@scratch_scope()
def load_new_rows(
    warehouse: Warehouse,
    raw_hospitals: DataFrame,
    raw_readmissions: DataFrame,
    loaded_at: str | None = None,
) -> DataFrame:
    """Upsert unprocessed raw rows into the three star schema tables.

    Returns per-table counts of keys ``inserted``, ``updated``, stored, still ``waiting`` for
    their hospital, and ``released`` from waiting. Nothing is written if there are no new rows.
    """
    spark = warehouse.spark
    processed_path = f"{warehouse.location}/increments/done"
    warehouse.create()
    feeds = {"hospitals": raw_hospitals, "readmissions": raw_readmissions}
    if list_appends(spark, processed_path):
        done = read_appended(spark, processed_path, _PROCESSED_SCHEMA)
        filter_tasks = (
            partial(_filter_unprocessed, feeds[name], done.filter(done.feed == name))
            for name in feeds
        )
        feeds = dict(zip(feeds, run_concurrently(spark, *filter_tasks), strict=True))
    feed_ids = (
        raw.select(lit(name).alias("feed"), "record_id") for name, raw in feeds.items()
    )
    new_ids = reduce(DataFrame.union, feed_ids)
    loads = {table: _TableLoad(warehouse, table) for table in STAR_TABLES}
    if new_ids.isEmpty():
        return create_small_df(
            spark, [load.skip() for load in loads.values()], _LOAD_SUMMARY_SCHEMA
        )

    hospital_counts = loads[HOSPITALS].run(feeds["hospitals"], None, loaded_at)
    facilities = screening.known_facilities(warehouse.read(HOSPITALS))
    raw_summary = screening.summary_candidates(feeds["hospitals"])
    fact_counts = run_concurrently(
        spark,
        partial(loads[SUMMARY].run, raw_summary, facilities, loaded_at),
        partial(loads[DETAIL].run, feeds["readmissions"], facilities, loaded_at),
    )
    blocks = new_ids.groupBy("feed", _block_start_id().alias("record_id"))
    append(blocks.agg(bit_or(_record_bitmask()).alias("bits")), processed_path)
    return create_small_df(spark, [hospital_counts, *fact_counts], _LOAD_SUMMARY_SCHEMA)
