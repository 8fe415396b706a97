"""Atomically replace a table using versioned folders.

Overwriting a folder deletes the old rows before the new ones exist. Instead, each write goes to
the next numbered subfolder, and readers use the highest version that Spark marked as committed.
An interruption at any point leaves either the old table or the new one. Versions are never
deleted, and each table supports only one writer at a time.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.folders import list_children, exists

_VERSION_PATTERN = r"v\d{8}"

# Some clusters disable the _SUCCESS marker, but it is needed to identify committed versions.
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the paths of a table's committed versions, newest first."""
    for name in reversed(list_children(spark, path, _VERSION_PATTERN)):
        if exists(spark, f"{path}/{name}/_SUCCESS"):
            yield f"{path}/{name}"


def is_published(spark: SparkSession, path: str) -> bool:
    return any(iter_committed_versions(spark, path))


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of a table's latest committed version."""
    version_path = next(iter_committed_versions(spark, path), None)
    if version_path is None:
        raise FileNotFoundError(f"Nothing has been published at {path}.")
    return version_path


def write_version(
    rows: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str | bool | int,
) -> str:
    """Write rows as a table's next version and return that version's path."""
    existing_versions = list_children(rows.sparkSession, path, _VERSION_PATTERN)
    next_version = int(existing_versions[-1][1:]) + 1 if existing_versions else 1
    version_path = f"{path}/v{next_version:08d}"
    writer = rows.write.format(file_format).options(
        **options, **_SUCCESS_MARKER_OPTIONS
    )
    writer.partitionBy(*partition_by).save(version_path)
    return version_path


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Publish rows as a new version of a Parquet table and read that version back."""
    return rows.sparkSession.read.schema(rows.schema).parquet(write_version(rows, path))


def read_published(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the current version of a published Parquet table."""
    return spark.read.load(current_version_path(spark, path), "parquet", schema)
