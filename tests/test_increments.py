"""Test that incremental loads process each row once, keep the latest record and defer orphan facts."""

import re
from datetime import datetime
from threading import Lock

import pytest

from tests.rows import APRIL, JANUARY, JULY, make_raw_hospital, make_raw_readmission
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_file_mtimes,
    make_df,
    load_rows,
    get_physical_plan,
    run_sql,
    collect_tuples,
    write_table,
)
from wardlens.crosscheck import sql_for
from wardlens.options import BROADCAST_BYTES
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RATIO,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    STAR_TABLES,
    SUMMARY,
)
from wardlens.session import settings
from wardlens.sources.appended import append
from wardlens.sources.folders import materialize
from wardlens.warehouse import increments, jobs
from wardlens.warehouse.store import Warehouse

UPSERTS = {
    HOSPITALS: "upsert_dim_hospital",
    SUMMARY: "upsert_measure_summary",
    DETAIL: "upsert_readmission_detail",
}
CANDIDATE_QUERIES = {SUMMARY: "summary_candidates", DETAIL: "newest_readmissions"}


def test_handles_late_rows_pending_facts_crash_recovery_and_noop_rerun(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    hospitals = [make_raw_hospital("01", APRIL, state="OH")]
    readmissions = [
        make_raw_readmission(facility, "HEART", "1.2", APRIL)
        for facility in ("01", "02", "03")
    ]

    def run_load():
        raw_dfs = make_df(spark, RAW_HOSPITALS, hospitals), make_df(
            spark, RAW_READMISSIONS, readmissions
        )
        return [
            row[1:]
            for row in collect_tuples(increments.load_new_rows(warehouse, *raw_dfs))
        ]

    assert run_load() == [(1, 0, 1, 0, 0), (0, 0, 0, 0, 0), (1, 0, 1, 2, 0)]

    # The last ratio is intentionally unparseable.
    hospitals += [
        make_raw_hospital("01", JANUARY, state="TX"),
        make_raw_hospital("02", JULY, record_id=-1),
    ]
    readmissions += [
        readmissions[0],
        *(make_raw_readmission(n, "HEART", "0.5", JANUARY) for n in ("01", "02")),
    ]
    readmissions += [make_raw_readmission("01", "LUNG", "high", JULY)]
    with monkeypatch.context() as patch:
        patch.setattr(increments, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_load()
    assert run_load()[2] == (0, 0, 2, 1, 1)
    stored_df = warehouse.read(HOSPITALS).select("facility_id", "state")
    assert sorted(collect_tuples(stored_df)) == [("01", "OH"), ("02", None)]
    assert [
        float(ratio)
        for (ratio,) in collect_tuples(warehouse.read(DETAIL).select(RATIO))
    ] == [1.2, 1.2]
    assert collect_tuples(warehouse.read_quarantine(DETAIL).select(RATIO)) == [
        ("high",)
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert run_load() == [(0, 0, 2, 0, 0), (0, 0, 0, 0, 0), (0, 0, 2, 1, 0)]
    assert get_file_mtimes(tmp_path) == mtimes_before


def index_by_key(table, rows):
    return {
        tuple(r[c] for c in table.key): {c: r[c] for c in table.values} for r in rows
    }


def merge_with_sql(source_dir, work_dir, cutoff):
    """Upsert raw rows received before the cutoff, yielding each table's merged rows and pending keys."""
    for table in (RAW_HOSPITALS, RAW_READMISSIONS):
        received_rows = [
            row for row in load_rows(source_dir, table) if row["received_at"] < cutoff
        ]
        write_table(work_dir, table, received_rows)
    for table, upsert in UPSERTS.items():
        write_table(work_dir, table, load_rows(source_dir, table))
        rows = run_sql(work_dir, sql_for(upsert)).to_pylist()
        write_table(work_dir, table, rows)
        candidates = (
            run_sql(work_dir, sql_for(CANDIDATE_QUERIES[table])).to_pylist()
            if table in CANDIDATE_QUERIES
            else []
        )
        valid_keys = {
            tuple(row[c] for c in table.key)
            for row in candidates
            if not row.get("is_faulty")
        }
        yield index_by_key(table, rows), valid_keys - index_by_key(table, rows).keys()


def test_two_incremental_runs_match_full_sql_merge(spark, tiny_dir, tmp_path):
    before = [
        (index_by_key(table, load_rows(tiny_dir, table)), set())
        for table in STAR_TABLES
    ]
    expected = []
    for run_no, cutoff in enumerate([JULY, datetime.max], 1):
        after = list(merge_with_sql(tiny_dir, tmp_path, cutoff))
        for table, (old, prev_pending), (new, pending) in zip(
            STAR_TABLES, before, after, strict=True
        ):
            updated = sum(old[key] != new[key] for key in old)
            counts = (
                len(new) - len(old),
                updated,
                len(new),
                len(pending),
                len(prev_pending - pending),
            )
            expected.append((run_no, table.name, *counts))
        before = after
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        collect_tuples(jobs.incremental_star_load(spark, tiny_dir, warehouse.location))
        == expected
    )
    for table in (SUMMARY, DETAIL):
        assert_same_rows(
            collect_dicts(warehouse.read(table)), load_rows(tmp_path, table)
        )


def test_filters_processed_rows_without_shuffling_new_rows(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    plans = []
    stdout_lock = Lock()
    hospitals_df = make_df(spark, RAW_HOSPITALS, [make_raw_hospital("01")])
    readmissions = [make_raw_readmission("01", f"M{i}", "1.2") for i in range(2_000)]
    increments.load_new_rows(
        warehouse, hospitals_df, make_df(spark, RAW_READMISSIONS, readmissions[::2])
    )

    def capture_plan_and_materialize(df):
        with stdout_lock:
            plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(increments, "materialize", capture_plan_and_materialize)
    raw_dfs = hospitals_df, make_df(spark, RAW_READMISSIONS, readmissions)
    with settings(spark, {BROADCAST_BYTES.name: 10_000}):
        load_stats_df = increments.load_new_rows(warehouse, *raw_dfs)
    assert collect_tuples(load_stats_df)[2] == (DETAIL.name, 1_000, 0, 2_000, 0, 0)
    assert (
        len(
            re.findall(r"\) Exchange\nInput .*\bmeasure_name#.*\bvalue", "".join(plans))
        )
        == 1
    )
    assert not re.search(r"\) Exchange\nInput .*\btask#", "".join(plans))
    processed_df = spark.read.parquet(
        f"{tmp_path}/increments/done", recursiveFileLookup=True
    )
    assert processed_df.count() < 100


@pytest.mark.usefixtures("either_join")
def test_distinguishes_new_ids_from_adjacent_processed_ids_stored_individually(
    spark, tmp_path
):
    processed_ids = [-(2**63) + 1, -65, -1, 63, 2**63 - 2]
    new_ids = [-(2**63), -64, 0, 62, 64, 127, 2**63 - 1]
    processed_df = spark.createDataFrame(
        [("hospitals", n) for n in processed_ids], "feed string, record_id long"
    )
    append(processed_df, f"{tmp_path}/increments/done")
    rows = [
        make_raw_hospital(f"{i:02d}", record_id=n)
        for i, n in enumerate(new_ids + processed_ids)
    ]
    raw_dfs = make_df(spark, RAW_HOSPITALS, rows), make_df(spark, RAW_READMISSIONS, [])
    warehouse = Warehouse(spark, str(tmp_path))
    increments.load_new_rows(warehouse, *raw_dfs)
    stored_df = warehouse.read(HOSPITALS).select("facility_id")
    assert sorted(collect_tuples(stored_df)) == [
        (f"{i:02d}",) for i in range(len(new_ids))
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    increments.load_new_rows(warehouse, *raw_dfs)
    assert get_file_mtimes(tmp_path) == mtimes_before
