"""Tests for the downloader, using a fake transport so no network access is needed."""

import io
import json
import urllib.error
from functools import partial
from tests.support import collect_tuples
from wardlens.analyses.jobs import facility_scorecard
from wardlens.ingest import jobs
from wardlens.schema import RAW_HOSPITALS
from wardlens.sources.inputs import read_table
from wardlens.sources.web import WebSource, http_get
from wardlens.streaming.jobs import stream_hospital_upsert
from wardlens.warehouse.jobs import load_star

FULL = (200, "[{}, {}]")
SHORT = (200, '{"results": [{}]}')


def expected_request(offset):
    return f"a%2Fb?limit=2&offset={offset} within 30"


def test_http_get_returns_status_on_http_error_and_none_on_timeout(monkeypatch):
    def fake_urlopen(url, timeout):
        if url == "refused":
            raise urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(b"slow down"))
        raise TimeoutError(timeout)

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("refused", 1) == (429, "slow down")
    assert http_get("silent", 1) == (None, None)


def test_downloads_accumulate_and_feed_batch_and_streaming_loads(
    spark, tmp_path, monkeypatch
):
    hospital = {"facility_id": "007", "facility_name": "Alder"}
    readmission = hospital | {"measure_name": "HEART", "start_date": "07/01/2021"}
    payloads = {
        "h-1": [
            hospital | {"safety_count_worse": 1},
            hospital | {"safety_count_worse": 2},
        ],
        "r-1": [readmission | {"excess_readmission_ratio": 1.25}],
    }

    def fake_transport(url, _timeout):
        return 200, json.dumps(payloads[url.split("?")[0]])

    monkeypatch.setattr(
        jobs, "WebSource", partial(WebSource, transport=fake_transport, pause_seconds=0)
    )
    data_dir = str(tmp_path)
    datasets = ["hospitals=h-1", "readmissions=r-1"]
    outcomes_df = jobs.download_snapshots(spark, data_dir, "{dataset_id}", datasets)
    assert (
        len({row["snapshot_name"].partition("_")[2] for row in outcomes_df.collect()})
        == 1
    )

    jobs.unpack_raw_tables(spark, data_dir, data_dir)
    load_star(spark, data_dir, data_dir)
    scorecard_df = facility_scorecard(spark, data_dir)
    assert collect_tuples(scorecard_df.select("worse_safety", "worst_ratio")) == [
        (2, 1.25)
    ]
    assert stream_hospital_upsert(spark, data_dir, f"{data_dir}/stream").count() == 1

    payloads["h-1"] = [{"facility_id": "008", "facility_name": "Birch"}]
    assert (
        jobs.download_snapshots(spark, data_dir, "{dataset_id}", datasets).count() == 4
    )
    for _ in range(2):
        counts_df = jobs.unpack_raw_tables(spark, data_dir, data_dir).sort(
            "table_name", "snapshot_at"
        )
        assert [row.records for row in counts_df.collect()] == [2, 1, 1, 1]
    raw_df = (
        read_table(spark, data_dir, RAW_HOSPITALS)
        .dropDuplicates(["record_id"])
        .sort("record_id")
    )
    assert [row.facility_id for row in raw_df.collect()] == ["007", "007", "008"]
    assert stream_hospital_upsert(spark, data_dir, f"{data_dir}/stream").count() == 2
