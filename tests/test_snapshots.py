"""Test that snapshot files round-trip through standard parsers and survive restarts."""

import csv
import json
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.rows import JANUARY, make_pull, make_response
from tests.support import (
    EDGE_CASE_STRINGS,
    collect_dicts,
    get_file_mtimes,
    make_df,
    collect_tuples,
    write_table,
)
from wardlens.ingest import jobs
from wardlens.ingest.audits import (
    csv_profile,
    fetch_health,
    json_profile,
    record_counts,
)
from wardlens.ingest.snapshots import SnapshotStore
from wardlens.schema import PULLS, RESPONSES


def list_snapshot_files(base_dir, file_format, pull_id):
    return sorted(
        base_dir.glob(f"batch-*/format={file_format}/snapshot=*.{pull_id}/part-*")
    )


def read_json_records(path):
    with path.open(encoding="utf-8", newline="\n") as file:
        return [json.loads(line) for line in file]


def read_csv_rows(path):
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file, strict=True))


def test_json_and_csv_preserve_edge_case_keys_and_values(spark, tmp_path):
    string_record = {text: text for text in (*EDGE_CASE_STRINGS, "")}
    typed_record = {
        "n": 1.5,
        "big": 10**30,
        "yes": True,
        "none": None,
        "nested": {"list": [1, "x"]},
    }
    page = [string_record, typed_record, {}, string_record]
    store = SnapshotStore(spark, str(tmp_path))
    store.ingest(
        make_df(spark, PULLS, [make_pull(1)]),
        make_df(spark, RESPONSES, [make_response(1, 0, page)]),
    )

    def to_csv_value(value):
        is_text = value is None or isinstance(value, str)
        return (value or "") if is_text else json.dumps(value, separators=(",", ":"))

    header = sorted(string_record | typed_record)
    rows = [[to_csv_value(record.get(key)) for key in header] for record in page]
    assert [
        read_json_records(path) for path in list_snapshot_files(tmp_path, "json", 1)
    ] == [page]
    assert [
        read_csv_rows(path) for path in list_snapshot_files(tmp_path, "csv", 1)
    ] == [[header, *rows]]
    assert [
        list(map(to_csv_value, row["cells"])) for row in collect_dicts(store.read_csv())
    ] == rows
    assert [
        row.column_name for row in csv_profile(store).sort("position").collect()
    ] == header
    json_types = dict(collect_tuples(json_profile(store).select("field", "json_type")))
    assert [json_types[key] for key in typed_record] == [
        "number",
        "number",
        "boolean",
        "null",
        "object",
    ]


def test_only_saved_pulls_write_files_even_when_names_collide(spark, tmp_path):
    pulls = [make_pull(pull_id, started_at=JANUARY) for pull_id in (1, 2, 3, 4)]
    pulls.append(make_pull(5, dataset_id="REPLACE_WITH_ID"))
    bodies = {
        1: '[{"a": "old", "a": "new"}]',
        2: "[{}, {}]",
        3: "[]",
        4: "broken",
        5: "[{}]",
    }
    responses_df = make_df(
        spark, RESPONSES, (make_response(n, 0, body) for n, body in bodies.items())
    )
    status_df = SnapshotStore(spark, str(tmp_path)).ingest(
        make_df(spark, PULLS, pulls), responses_df
    )

    assert sorted(collect_tuples(status_df.drop("dataset_name"))) == [
        (1, "saved", 1, "hospitals_20260101_000000"),
        (2, "saved", 2, "hospitals_20260101_000000"),
        (3, "empty", 0, None),
        (4, "failed", 0, None),
        (5, "skipped", 0, None),
    ]
    assert [len(list_snapshot_files(tmp_path, "*", pull_id)) for pull_id in bodies] == [
        2,
        2,
        0,
        0,
        0,
    ]
    assert read_csv_rows(*list_snapshot_files(tmp_path, "csv", 1)) == [["a"], ["new"]]


def test_resume_ingest_writes_no_duplicates_and_is_idempotent(spark, tmp_path):
    write_table(
        tmp_path, PULLS, [make_pull(1), make_pull(2, started_at=datetime(2026, 12, 1))]
    )
    write_table(
        tmp_path, RESPONSES, [make_response(n, 0, [{"a": "x"}] * n) for n in (1, 2)]
    )
    output_dir = tmp_path / "output"
    mtimes_by_run = []
    for _ in range(2):
        counts_df = jobs.resume_ingest(spark, str(tmp_path), str(output_dir)).drop(
            "snapshot_name"
        )
        assert sorted(collect_tuples(counts_df)) == [(1, 1, 1, 1), (2, 2, 2, 2)]
        mtimes_by_run.append(get_file_mtimes(output_dir))
    assert mtimes_by_run[0] == mtimes_by_run[1]
    assert len(list(output_dir.rglob("snapshot=*/part-*"))) == 4


def test_ingest_backfills_missing_format(spark, tmp_path):
    write_table(tmp_path, PULLS, [make_pull(1)])
    write_table(tmp_path, RESPONSES, [make_response(1, 0, [{"a": "a"}, {"a": "xy"}])])
    job_args = (spark, str(tmp_path), f"{tmp_path}/output")
    output_dir = tmp_path / "output"
    jobs.json_snapshot(*job_args)
    assert jobs.ingest_snapshots(*job_args).first()["status"] == "saved"
    assert [
        len(list_snapshot_files(output_dir, file_format, 1))
        for file_format in ("json", "csv")
    ] == [1, 1]
    assert collect_tuples(jobs.csv_snapshot(*job_args)) == [(1, "a", 1, 2, 2, 3)]


def test_timestamps_in_session_time_zone_dst_gap_are_preserved(spark, tmp_path):
    dst_gap_time = datetime(2026, 3, 8, 2, 30, 5, 999)
    pulls_df = make_df(spark, PULLS, [make_pull(1, started_at=dst_gap_time)])
    responses_df = make_df(
        spark, RESPONSES, [make_response(1, 0, [{}], fetched_at=dst_gap_time)]
    )
    store = SnapshotStore(spark, str(tmp_path))
    assert (
        store.ingest(pulls_df, responses_df).first()["snapshot_name"]
        == "hospitals_20260308_023005"
    )
    assert store.read_json().first()["started_at"] == dst_gap_time.replace(
        microsecond=0
    )
    assert fetch_health(pulls_df, responses_df).first()["hour_start"] == datetime(
        2026, 3, 8, 2
    )


def test_ingest_does_not_evaluate_response_bodies_of_other_pulls(spark, tmp_path):
    write_table(
        tmp_path, RESPONSES, [make_response(n, 0, [{"a": "x"}]) for n in (1, 2)]
    )
    body = when(col("pull_id") == 1, col("body")).otherwise(raise_error("touched"))
    responses_df = spark.read.parquet(
        f"{tmp_path}/{RESPONSES.name}.parquet"
    ).withColumn("body", body)
    store = SnapshotStore(spark, f"{tmp_path}/output")
    store.ingest(make_df(spark, PULLS, [make_pull(1)]), responses_df)
    assert collect_tuples(record_counts(store).drop("snapshot_name")) == [(1, 1, 1, 1)]
