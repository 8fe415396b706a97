"""Append-only tables, each stored in one directory that can be read as a stream.

Each batch is written to a staging directory and then atomically renamed into the table, so readers
never see a partial batch. A table supports only one writer at a time.
"""

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.folders import (
    list_children,
    exists,
    read_folders,
    rename,
    staging_folder,
)


def list_appends(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a table's appended batches, oldest first."""
    return list_children(spark, path, r"\d{8}.*")


def append_named(rows: DataFrame, path: str, name: str, **options: str | int) -> None:
    """Append rows as batch ``name``, which must start with eight digits and not already exist."""
    with staging_folder(rows.sparkSession, path) as staging_path:
        rows.write.options(**options).parquet(staging_path)
        rename(rows.sparkSession, staging_path, f"{path}/{name}")


def append(rows: DataFrame, path: str, suffix: str = "", **options: str | int) -> None:
    """Append rows as a batch named with the next sequence number followed by ``suffix``."""
    existing_batches = list_appends(rows.sparkSession, path)
    sequence_number = int(existing_batches[-1][:8]) + 1 if existing_batches else 1
    append_named(rows, path, f"{sequence_number:08d}{suffix}", **options)


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches with the given schema, returning an empty DataFrame if there are none."""
    return read_folders(
        spark, [path] if exists(spark, path) else [], schema, nested=True
    )
