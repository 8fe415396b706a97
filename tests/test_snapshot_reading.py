"""Test that many small snapshots are read with few tasks and no shuffle."""

import re

import pytest

from tests.rows import make_pull, make_response
from tests.support import make_df, get_physical_plan, collect_tuples
from wardlens.ingest.snapshots import SnapshotStore
from wardlens.options import BROADCAST_BYTES
from wardlens.schema import PULLS, RESPONSES
from wardlens.session import settings

WIDE_RECORD = {f"a_column_with_a_long_name_{number}": "x" for number in range(40)}
NARROW_RECORDS = [{"b": "1", "c": "2"}, {"B": "3", "a": "4", "c": None}, {"c": "5"}]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    records = [*NARROW_RECORDS, *[WIDE_RECORD] * 500]
    pulls = (
        make_pull(n, dataset_name="wide" if r is WIDE_RECORD else "narrow")
        for n, r in enumerate(records)
    )
    responses = (make_response(n, 0, [record]) for n, record in enumerate(records))
    snapshot_store = SnapshotStore(spark, str(tmp_path_factory.mktemp("snapshots")))
    snapshot_store.ingest(
        make_df(spark, PULLS, pulls), make_df(spark, RESPONSES, responses)
    )
    return snapshot_store


def test_joining_shared_header_does_not_shuffle_data_rows(spark, store):
    with settings(spark, {BROADCAST_BYTES.name: 100_000}):
        df = store.read_csv()
    assert not re.search(r"Exchange\nInput .*\bcell_0#", get_physical_plan(df))
    assert df.count() == 503


def test_read_json_coalesces_small_files_and_preserves_session_conf(spark, store):
    conf_before = spark.conf.getAll
    assert (
        store.read_json().rdd.getNumPartitions()
        <= spark.sparkContext.defaultParallelism + 1
    )
    assert spark.conf.getAll == conf_before


@pytest.mark.usefixtures("either_join")
def test_read_csv_resolves_columns_by_exact_name_per_snapshot(store):
    df = store.read_csv("narrow", columns=["c", "b"]).select("pull_id", "c", "b")
    assert sorted(collect_tuples(df)) == [
        (0, "2", "1"),
        (1, None, None),
        (2, "5", None),
    ]
