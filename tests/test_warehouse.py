"""Test warehouse loads for deduplication, rejection reasons, idempotency and failure recovery."""

import re
from datetime import UTC, datetime
from decimal import Decimal

import pytest

from tests.rows import (
    APRIL,
    JANUARY,
    JULY,
    make_hospital,
    make_raw_hospital,
    make_raw_readmission,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    make_df,
    get_physical_plan,
    collect_tuples,
    write_table,
)
from wardlens.analyses import jobs as analyses
from wardlens.schema import (
    DETAIL,
    HOSPITALS,
    RATIO,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    STAR_TABLES,
    SUMMARY,
    TIERED,
)
from wardlens.session import settings
from wardlens.warehouse import history, jobs
from wardlens.warehouse.store import Warehouse
from wardlens.warehouse.submissions import SUBMISSION_DETAIL

BAD_RATIO_ROW = make_raw_readmission("01", "HEART", "1,2", JULY, state="Ohio")

# Synthetic raw rows with deliberate data quality issues.
RAW_ROWS = {
    RAW_HOSPITALS: [
        make_raw_hospital(" 01 ", APRIL, state="N/A", safety_count_worse="2.0"),
        make_raw_hospital(
            "01", JANUARY, state="OH", safety_count_worse="1", mortality_count_worse="0"
        ),
        make_raw_hospital(
            "01", JULY, emergency_services="maybe", mortality_group_footnote="late"
        ),
        make_raw_hospital(
            "02",
            facility_name=" ",
            safety_count_worse="1",
            mortality_count_worse="many",
        ),
    ],
    RAW_READMISSIONS: [
        make_raw_readmission("01", "HEART", "0.9", APRIL, number_of_discharges="10"),
        make_raw_readmission("01 ", "HEART", "1.10005", APRIL),
        make_raw_readmission("02", "HEART", "1.0"),
        make_raw_readmission("02", "HEART", "1.1"),
        BAD_RATIO_ROW,
        BAD_RATIO_ROW,
    ],
}


def make_data_dir(data_dir, rows_by_table):
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Return a warehouse loaded from ``RAW_ROWS`` and the load's row count summary."""
    data_dir = make_data_dir(tmp_path_factory.mktemp("star"), RAW_ROWS)
    return Warehouse(spark, data_dir), collect_tuples(
        jobs.load_star(spark, data_dir, data_dir)
    )


def test_load_summary_reconciles_with_raw_row_counts(loaded):
    assert loaded[1] == [
        ("dim_hospital", 4, 2, 0, 1, 1),
        ("fact_measure_summary", 6, 1, 1, 2, 2),
        ("fact_readmission_detail", 6, 2, 2, 1, 1),
    ]


def test_load_keeps_latest_valid_row_including_nulls(loaded):
    warehouse, _ = loaded
    assert collect_tuples(warehouse.read(HOSPITALS).select("facility_id", "state")) == [
        ("01", None)
    ]
    summary_df = warehouse.read(SUMMARY).select(
        "measure_group", "count_worse", "group_footnote"
    )
    assert sorted(collect_tuples(summary_df)) == [
        ("mortality", None, "late"),
        ("safety", 2, None),
    ]
    detail_df = warehouse.read(DETAIL).select(RATIO, "number_of_discharges")
    assert collect_tuples(detail_df) == [(Decimal("1.1001"), None)]


def test_loaded_at_defaults_to_current_utc_time(loaded):
    age = (
        datetime.now(UTC).replace(tzinfo=None)
        - loaded[0].read(HOSPITALS).first()["loaded_at"]
    )
    assert 0 <= age.total_seconds() < 1_800


def test_quarantine_stores_raw_records_with_all_rejection_reasons(loaded):
    rejected_df = (
        loaded[0].read_quarantine(DETAIL).select(RATIO, "outcome", "raw_rows", "reason")
    )
    assert sorted(collect_tuples(rejected_df)) == [
        (
            "1,2",
            "invalid",
            2,
            f"state is longer than 2; {RATIO} is no valid decimal(6,4)",
        ),
        ("1.0", "orphaned", 1, "facility_id is not a known hospital"),
        ("1.1", "orphaned", 1, "facility_id is not a known hospital"),
    ]


def test_warehouse_supports_jobs_sql_views_and_single_group_reads(spark, loaded):
    warehouse, _ = loaded
    tiers_df = analyses.risk_tiers(spark, warehouse.location)
    assert collect_tuples(tiers_df) == [("01", "Hospital 01", None, 1, 1, "Low")]
    warehouse.create_views()
    joined_df = spark.sql(
        "SELECT 1 FROM dim_hospital JOIN fact_measure_summary USING (facility_id)"
    )
    assert joined_df.count() == 2
    safety_df = warehouse.read_group("safety")
    assert collect_tuples(safety_df.select("count_worse")) == [(2,)]
    assert re.search(
        r"PartitionFilters: .*group_folder#\d+ = safety", get_physical_plan(safety_df)
    )


@pytest.mark.parametrize(
    "job",
    [
        analyses.worse_by_state,
        analyses.readmissions_by_ownership,
        analyses.readmissions_by_rating,
        analyses.watch_list,
        analyses.unreported_hospitals,
    ],
)
def test_single_group_analyses_use_partition_pruning(spark, loaded, job):
    plan = get_physical_plan(job(spark, loaded[0].location))
    assert re.search(r"PartitionFilters: .*group_folder#\d+ = readmission", plan)


def test_hospital_files_are_range_partitioned_by_state(spark, tmp_path):
    df = make_df(
        spark,
        HOSPITALS,
        (make_hospital(str(n), state=f"S{n % 10}") for n in range(200)),
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        stored_df = Warehouse(spark, str(tmp_path)).replace(
            HOSPITALS, df.repartition(4)
        )
    states_by_file_df = stored_df.selectExpr("input_file_name()", "state").distinct()
    assert states_by_file_df.count() < 10 + len(stored_df.inputFiles())


def test_rerunning_schema_creation_preserves_upserted_rows_and_timestamps(
    spark, tmp_path
):
    seed_rows = {HOSPITALS: [make_hospital("01")], SUMMARY: [], DETAIL: []}
    data_dir = make_data_dir(
        tmp_path, seed_rows | {RAW_HOSPITALS: [make_raw_hospital("02")]}
    )
    for job in (
        jobs.create_star_schema,
        jobs.upsert_dim_hospital,
        jobs.create_star_schema,
    ):
        job(spark, data_dir, f"{data_dir}/warehouse")
    stored_df = Warehouse(spark, f"{data_dir}/warehouse").read(HOSPITALS)
    load_times = dict(collect_tuples(stored_df.select("facility_id", "loaded_at")))
    assert load_times["01"] is None
    assert (
        0
        <= (datetime.now(UTC).replace(tzinfo=None) - load_times["02"]).total_seconds()
        < 1_800
    )


def test_rerun_recovers_load_interrupted_before_fact_tables(spark, tmp_path, loaded):
    data_dir = make_data_dir(tmp_path, RAW_ROWS)
    jobs.load_dim_hospital(spark, data_dir, data_dir)
    (tmp_path / DETAIL.name / "v00000001").mkdir(parents=True)
    assert collect_tuples(jobs.load_star(spark, data_dir, data_dir)) == loaded[1]
    for table in STAR_TABLES:
        resumed_df = Warehouse(spark, data_dir).read(table)
        expected_df = loaded[0].read(table)
        assert_same_rows(
            collect_dicts(resumed_df.drop("loaded_at")),
            collect_dicts(expected_df.drop("loaded_at")),
        )


def test_upsert_sets_loaded_at_only_on_changed_rows_and_is_idempotent(spark, tmp_path):
    existing_rows = [
        make_hospital(n, state="OH", loaded_at=JANUARY)
        for n in ("kept", "moved", "silent")
    ]
    raw_rows = [
        make_raw_hospital("kept", state="OH"),
        make_raw_hospital("moved"),
        make_raw_hospital("new"),
    ]
    data_dir = make_data_dir(
        tmp_path, {HOSPITALS: existing_rows, RAW_HOSPITALS: raw_rows}
    )

    def upsert(loaded_at):
        merged_df = jobs.upsert_dim_hospital(
            spark, data_dir, f"{data_dir}/warehouse", str(loaded_at)
        )
        return sorted(
            collect_tuples(
                merged_df.select("facility_id", "state", "loaded_at", "action")
            )
        )

    first_result = upsert(APRIL)
    assert first_result == [
        ("kept", "OH", JANUARY, "unchanged"),
        ("moved", None, APRIL, "updated"),
        ("new", None, APRIL, "inserted"),
        ("silent", "OH", JANUARY, "unchanged"),
    ]
    assert upsert(JULY) == [(*row[:3], "unchanged") for row in first_result]


def test_facts_for_newly_upserted_hospital_are_not_orphaned(spark, tmp_path):
    raw_tables = {
        RAW_HOSPITALS: [make_raw_hospital("new")],
        RAW_READMISSIONS: [make_raw_readmission("new", "HEART", "1.2")],
    }
    data_dir = make_data_dir(tmp_path, raw_tables)
    output_dir = f"{tmp_path}/warehouse"
    Warehouse(spark, output_dir).create()
    jobs.upsert_dim_hospital(spark, data_dir, output_dir)
    merged_df = jobs.upsert_readmission_detail(spark, data_dir, output_dir)
    assert collect_tuples(merged_df.select("facility_id", "action")) == [
        ("new", "inserted")
    ]


def test_tier_refresh_reports_each_change_once(spark, tmp_path):
    raw_rows = [
        make_raw_readmission("01", measure, "1.2") for measure in ("HEART", "LUNG")
    ]
    data_dir = make_data_dir(
        tmp_path,
        {HOSPITALS: [make_hospital("01")], DETAIL: [], RAW_READMISSIONS: raw_rows},
    )
    output_dir = f"{data_dir}/warehouse"
    changes_df = jobs.refresh_risk_tiers(spark, data_dir, output_dir)
    assert collect_tuples(changes_df) == [("01", None, 2, None, "Medium")]
    assert collect_tuples(jobs.refresh_risk_tiers(spark, data_dir, output_dir)) == []
    assert collect_tuples(
        Warehouse(spark, output_dir).read(TIERED).select("risk_tier")
    ) == [("Medium",)]


def test_submission_is_loaded_or_quarantined_in_full(spark, tmp_path):
    duplicate_row = make_raw_readmission("01", "HEART", "1.0")
    raw_rows = [
        duplicate_row,
        duplicate_row,
        make_raw_readmission("01", "HEART", "1.1", APRIL),
        make_raw_readmission("01", "HEART ", "1.2", APRIL),
        make_raw_readmission("01", "HEART", "1.3", JULY),
        make_raw_readmission("01", None, "1.4", JULY),
        make_raw_readmission("99", "HEART", "1.5"),
        make_raw_readmission("N/A", "HEART", "1.6"),
    ]
    data_dir = make_data_dir(
        tmp_path, {HOSPITALS: [make_hospital("01")], RAW_READMISSIONS: raw_rows}
    )
    jobs.strict_batch_load(spark, data_dir, data_dir)
    warehouse = Warehouse(spark, data_dir)
    assert collect_tuples(
        warehouse.read(SUBMISSION_DETAIL).select("snapshot_at", RATIO)
    ) == [(JANUARY, 1)]
    assert dict(
        collect_tuples(
            warehouse.read_quarantine(SUBMISSION_DETAIL).select(RATIO, "reason")
        )
    ) == {
        "1.1": "its submission repeats a key",
        "1.2": "its submission repeats a key",
        "1.3": "its submission has invalid records",
        "1.4": "measure_name is missing",
        "1.5": "facility_id is not a known hospital",
        "1.6": "facility_id is missing",
    }


def test_snapshot_gap_is_removal_in_diff_but_does_not_close_history_version(spark):
    rows = [
        make_raw_hospital("01", JULY, hospital_type="Rural"),
        make_raw_hospital("01", JANUARY, hospital_type="Rural"),
        make_raw_hospital("02", JANUARY, hospital_overall_rating="3"),
        make_raw_hospital("02", APRIL, hospital_overall_rating="3.0"),
        make_raw_hospital("02", JULY, state="OH"),
    ]
    raw_df = make_df(spark, RAW_HOSPITALS, rows)
    assert sorted(collect_tuples(history.hospital_snapshot_diff(raw_df))) == [
        (APRIL, "01", "removed", None),
        (JULY, "01", "added", None),
        (JULY, "02", "changed", "hospital_overall_rating,state"),
    ]
    history_df = history.hospital_history(raw_df).select(
        "facility_id", "valid_from", "valid_to"
    )
    assert sorted(collect_tuples(history_df)) == [
        ("01", JANUARY, None),
        ("02", JANUARY, JULY),
        ("02", JULY, None),
    ]
