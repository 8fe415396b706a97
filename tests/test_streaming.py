"""Test that streaming results are independent of batching, arrival order and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.by_hand import ReferenceClassifier, is_complete
from tests.rows import make_pull, make_response
from tests.support import (
    make_arrow_table,
    assert_same_table,
    get_file_mtimes,
    make_df,
    load_rows,
    run_sql,
    collect_tuples,
    write_table,
)
from wardlens.crosscheck import sql_for
from wardlens.options import BATCH_BYTES
from wardlens.schema import (
    DATASET,
    EXPORT_LINES,
    HOSPITALS,
    PULLS,
    RAW_HOSPITALS,
    RAW_READMISSIONS,
    RESPONSES,
    Field,
    Table,
)
from wardlens.session import settings
from wardlens.sources.published import write_version
from wardlens.sources.upserted import BucketedUpsertTable, UpsertTable
from wardlens.streaming import jobs

NOTES = Table(
    "notes", ("key",), (Field("key", "int"), Field("age", "int"), Field("note"))
)

SOURCE_TABLES = {
    jobs.stream_page_records: RESPONSES,
    jobs.stream_fetch_health: RESPONSES,
    jobs.stream_hospital_upsert: RAW_HOSPITALS,
    jobs.stream_risk_tiers: RAW_READMISSIONS,
    jobs.stream_condition_risk: RAW_READMISSIONS,
    jobs.stream_arrival_quality: RAW_READMISSIONS,
}


def run_with_simulated_crash(spark, job, source_table, source_dir, work_dir):
    """Stream randomly ordered rows in two runs, deleting the checkpoint commit between them.

    This simulates a crash after a micro-batch is written to its sinks but before it is committed.
    """
    for static_table in (PULLS, HOSPITALS, DATASET):
        write_table(work_dir, static_table, load_rows(source_dir, static_table))
    rows = load_rows(source_dir, source_table)
    random.Random(3).shuffle(rows)
    landing_dir = work_dir / f"{source_table.name}.parquet"
    output_dir = work_dir / "output"
    landing_dir.mkdir()

    pq.write_table(
        make_arrow_table(source_table, rows[::2]), landing_dir / "first.parquet"
    )
    job(spark, str(work_dir), str(output_dir))
    for name in ("0", ".0.crc"):
        (output_dir / "checkpoint" / "commits" / name).unlink()
    model_mtimes = get_file_mtimes(output_dir / "model")

    pq.write_table(
        make_arrow_table(source_table, rows[1::2]), landing_dir / "second.parquet"
    )
    result_df = job(spark, str(work_dir), str(output_dir))
    assert (output_dir / "checkpoint" / "commits" / "1").exists()
    assert get_file_mtimes(output_dir / "model") == model_mtimes
    return result_df


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_crash_recovery_does_not_lose_or_duplicate_rows(spark, tiny_dir, tmp_path, job):
    result_df = run_with_simulated_crash(
        spark, job, SOURCE_TABLES[job], tiny_dir, tmp_path
    )
    assert_same_table(result_df.toArrow(), run_sql(tiny_dir, sql_for(job.__name__)))


def test_lines_are_scored_exactly_once_without_retraining(spark, tiny_dir, tmp_path):
    result_df = run_with_simulated_crash(
        spark, jobs.stream_tier_scoring, EXPORT_LINES, tiny_dir, tmp_path
    )
    model = ReferenceClassifier(list(filter(is_complete, load_rows(tiny_dir, DATASET))))
    parsed_rows = (
        run_sql(tiny_dir, sql_for("read_modeling_csv")).sort_by("line_no").to_pylist()
    )
    assert sorted(collect_tuples(result_df)) == [
        (
            r["line_no"],
            r["facility_id"],
            model.predict(r),
            pytest.approx(model.p_high(r), abs=5e-6),
        )
        for r in parsed_rows
    ]


def test_small_batches_do_not_rewrite_upsert_table(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NOTES, ["age"])

    def upsert_and_count_versions(keys, age, note):
        table.upsert(
            make_df(
                spark, NOTES, ({"key": key, "age": age, "note": note} for key in keys)
            )
        )
        return len(list(tmp_path.glob("v????????")))

    assert upsert_and_count_versions(range(3_000), 1, "first") == 1
    assert upsert_and_count_versions([0], 2, "newer") == 1
    assert upsert_and_count_versions(range(9_000), 0, "late") == 1
    assert upsert_and_count_versions([1], 2, "newer") == 2
    counts = dict(collect_tuples(table.read().groupBy("note").count()))
    assert counts == {"newer": 2, "first": 2_998, "late": 6_000}


def test_key_lookup_reads_only_matching_bucket(spark, tmp_path):
    table = BucketedUpsertTable(spark, str(tmp_path), NOTES, ["age"])
    table.upsert(make_df(spark, NOTES, ({"key": key, "age": 1} for key in range(300))))
    table.upsert(make_df(spark, NOTES, [{"key": 7, "age": 2}]))
    [key_bucket] = [
        bucket_dir.name for bucket_dir in tmp_path.glob("*-changes/*/bucket=*")
    ]
    other_files = [
        file
        for file in tmp_path.glob("v*/bucket=*/*.parquet")
        if file.parent.name != key_bucket
    ]
    assert len(other_files) == 15
    for file in other_files:
        file.write_text("made unreadable on purpose")
    assert collect_tuples(table.read_matching(spark.sql("SELECT 7 AS key"))) == [
        (7, 2, None)
    ]


def test_stream_reads_new_rows_from_rewritten_table_and_rejects_moved_table(
    spark, tmp_path
):
    def run_and_count_requests():
        return (
            jobs.stream_fetch_health(spark, str(tmp_path), f"{tmp_path}/out")
            .first()
            .requests
        )

    first = make_response(1, 0, [])
    second = make_response(1, 500, [])
    write_table(tmp_path, PULLS, [make_pull(1)])
    write_table(tmp_path, RESPONSES, [first])
    assert run_and_count_requests() == 1
    write_table(tmp_path, RESPONSES, [second, first, first])
    assert run_and_count_requests() == 3
    write_version(
        make_df(spark, RESPONSES, [first, second] * 2), f"{tmp_path}/{RESPONSES.name}"
    )
    assert run_and_count_requests() == 4
    landing_mtimes = get_file_mtimes(tmp_path / "out" / "landing")
    assert run_and_count_requests() == 4
    assert get_file_mtimes(tmp_path / "out" / "landing") == landing_mtimes

    make_df(spark, RESPONSES, [first]).write.parquet(
        f"{tmp_path}/moved/{RESPONSES.name}.parquet"
    )
    with pytest.raises(ValueError, match="is now stored elsewhere"):
        jobs.stream_fetch_health(spark, f"{tmp_path}/moved", f"{tmp_path}/out")


def test_batch_size_is_configurable(spark, tmp_path):
    responses_df = make_df(
        spark, RESPONSES, [make_response(1, 0, [{}])] * 2
    ).repartition(2)
    responses_df.write.parquet(f"{tmp_path}/{RESPONSES.name}.parquet")
    for max_bytes, expected_batches in ((1, 2), (2**20, 1)):
        with settings(spark, {BATCH_BYTES.name: max_bytes}):
            jobs.stream_page_records(spark, str(tmp_path), f"{tmp_path}/{max_bytes}")
        assert (
            len(list(tmp_path.glob(f"{max_bytes}/checkpoint/commits/[0-9]")))
            == expected_batches
        )


def test_stream_rejects_overwritten_source_dir(spark, tmp_path):
    responses_df = make_df(spark, RESPONSES, [make_response(1, 0, [{}])])
    table_path = f"{tmp_path}/{RESPONSES.name}.parquet"
    output_dir = f"{tmp_path}/out"
    responses_df.write.parquet(table_path)
    assert jobs.stream_page_records(spark, str(tmp_path), output_dir).count() == 1
    responses_df.write.parquet(table_path, mode="overwrite")
    with pytest.raises(ValueError, match="seems to have been rewritten"):
        jobs.stream_page_records(spark, str(tmp_path), output_dir)
