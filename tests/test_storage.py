"""Test that tables are published atomically and scratch data uses shared cluster storage."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_tuples
from wardlens.schema import HOSPITALS
from wardlens.session import run_concurrently, settings
from wardlens.sources.appended import append, read_appended
from wardlens.sources.folders import (
    SCRATCH_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from wardlens.sources.inputs import read_table
from wardlens.sources.published import is_published, publish, read_published


def test_failed_publish_preserves_table_and_next_publish_replaces_it(spark, tmp_path):
    path = str(tmp_path / "table")
    assert not is_published(spark, path)
    publish(spark.range(2), path)
    failing_df = spark.range(10, 20).selectExpr(
        "if(id < 19, id, raise_error('stop')) AS id"
    )
    with pytest.raises(PySparkException, match="stop"):
        publish(failing_df, path)
    assert sorted(collect_tuples(read_published(spark, path))) == [(0,), (1,)]
    publish(spark.range(7, 8), path)
    assert collect_tuples(read_published(spark, path)) == [(7,)]


def test_failed_append_leaves_no_partial_output(spark, tmp_path):
    append(spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException, match="stop"):
        append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) id"),
            str(tmp_path),
        )
    append(spark.range(7, 8), str(tmp_path))
    assert sorted(collect_tuples(read_appended(spark, str(tmp_path), "id long"))) == [
        (0,),
        (1,),
        (7,),
    ]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["00000001", "00000002"]


def test_scratch_scope_deletes_only_files_created_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        [inner_df] = run_concurrently(spark, lambda: materialize(spark.range(1)))
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (outer_df, inner_df)
    ]
    assert [file.exists() for file in files] == [True, False]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dim_hospital is missing"):
        read_table(spark, str(tmp_path), HOSPITALS)


def test_materialize_writes_to_configured_scratch_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with settings(spark, {SCRATCH_SETTING: str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        tmp_path.name in Path(file).parts for file in materialized_df.inputFiles()
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SCRATCH_SETTING):
        create_scratch_folder(mock_spark)
