"""Test that many small text files are written efficiently and match Spark's output layout."""

from tests.rows import make_pull, make_response
from tests.support import EDGE_CASE_STRINGS, make_df
from wardlens.ingest.snapshots import SnapshotStore
from wardlens.schema import PULLS, RESPONSES
from wardlens.sources.text_files import write_text_files


def read_part_files(base_dir):
    return sorted(
        (
            path.parent.name,
            path.name.split("-")[1],
            path.read_bytes(),
            path.stat().st_mode,
        )
        for path in base_dir.glob("*/part-*")
    )


def test_local_filesystem_output_matches_other_filesystems(spark, tmp_path):
    partition_values = [f"a{chr(code)}b" for code in range(1, 128)] + ["../up"]
    rows = [
        (name, text) for name in partition_values for text in (*EDGE_CASE_STRINGS, "")
    ]
    df = spark.createDataFrame(rows, "name string, text string").repartition(3, "name")
    df = df.sortWithinPartitions("name", "text")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.texts.link./out", tmp_path.as_uri()
    )
    write_text_files(df, "viewfs://texts/out/remote", ["name"])
    # The second write simulates task retries.
    for _ in range(2):
        write_text_files(df, f"{tmp_path}/100% mounted", ["name"])
    assert read_part_files(tmp_path / "100% mounted") == read_part_files(
        tmp_path / "remote"
    )
    assert len(list((tmp_path / "100% mounted").iterdir())) == len(partition_values)


def test_local_snapshot_writes_bypass_hadoop_writer(spark, tmp_path):
    def get_hadoop_bytes_written():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_stats)

    responses_df = make_df(
        spark, RESPONSES, [make_response(1, 0, [{"a": "x" * 1_000_000}])]
    )
    bytes_before = get_hadoop_bytes_written()
    SnapshotStore(spark, str(tmp_path)).ingest(
        make_df(spark, PULLS, [make_pull(1)]), responses_df
    )
    assert get_hadoop_bytes_written() - bytes_before < 1_000_000
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("snapshot=*/part-*"))
        > 2_000_000
    )
