"""Read stored tables as streaming file sources.

A file source requires a single append-only folder. Tables stored that way are streamed in place.
For any other layout, such as a single file or a table that gets replaced, new rows are copied to a
landing folder each time the stream starts.
"""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession

from wardlens.options import BATCH_BYTES
from wardlens.schema import Table
from wardlens.sources.appended import list_appends, append, read_appended
from wardlens.sources.folders import (
    SMALL_ROW_GROUPS,
    find_visible_child,
    get_path_signature,
    exists,
    is_file,
    materialize,
    qualify_path,
    read_or_create_text,
    scratch_scope,
    size_in_bytes,
)
from wardlens.sources.inputs import get_append_path, read_table, table_paths

# Split each landing copy into at least this many files and cap each micro-batch at this fraction
# of its size, so that an interruption loses only part of the work.
_LANDED_FILES = 12
_BATCH_FRACTION = 0.42


def _copy_to_landing(
    spark: SparkSession, data_dir: str, table: Table, landing_dir: str
) -> str:
    """Copy new rows to the landing folder and return the path of the latest append.

    Each append is tagged with a fingerprint of the source, so an unchanged source is not reread.
    Duplicates are preserved, and rows later deleted from the source remain in the landing folder.
    """
    signatures = [
        get_path_signature(spark, path) for path in table_paths(spark, data_dir, table)
    ]
    suffix = "-" + hashlib.sha256(repr(signatures).encode()).hexdigest()[:16]
    existing_appends = list_appends(spark, landing_dir)
    if not (existing_appends and existing_appends[-1].endswith(suffix)):
        with scratch_scope():
            df = read_table(spark, data_dir, table)
            if existing_appends:
                df = materialize(
                    df.exceptAll(read_appended(spark, landing_dir, table.ddl))
                )
            rows_per_file = math.ceil(df.count() / _LANDED_FILES)
            append(
                df,
                landing_dir,
                suffix,
                maxRecordsPerFile=rows_per_file,
                **SMALL_ROW_GROUPS,
            )
    return f"{landing_dir}/{list_appends(spark, landing_dir)[-1]}"


def _check_source_unchanged(spark: SparkSession, folder: str, output: str) -> None:
    """Raise if the source folder has moved or appears to have been rewritten.

    Progress is tracked by file name, so either change would cause every row to be reprocessed.
    """
    recorded_source = read_or_create_text(
        spark, f"{output}/source", qualify_path(spark, folder)
    )
    if recorded_source != qualify_path(spark, folder):
        raise ValueError(
            f"The stream in {output} has been following {recorded_source}, but its table is now stored "
            "elsewhere. Add new files there, or start over with another output folder."
        )
    marker_path = f"{output}/source-file"
    name = find_visible_child(spark, folder)
    if name and not exists(
        spark, f"{folder}/{read_or_create_text(spark, marker_path, name)}"
    ):
        raise ValueError(
            f"{folder} seems to have been rewritten. Start over with another output folder or, if "
            f"its old files have only expired, delete {marker_path}."
        )


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, output: str
) -> DataFrame:
    """Read a table in ``data_dir`` as a stream whose progress is tracked in ``output``."""
    folder, *other_paths = table_paths(spark, data_dir, table)
    parquet_path = f"{data_dir}/{table.name}.parquet"
    max_bytes = BATCH_BYTES.of(spark)
    if (
        other_paths
        or folder not in (parquet_path, get_append_path(data_dir, table))
        or is_file(spark, folder)
    ):
        folder = f"{output}/landing"
        landed_bytes = size_in_bytes(
            spark, _copy_to_landing(spark, data_dir, table, folder)
        )
        max_bytes = min(max_bytes, math.ceil(landed_bytes * _BATCH_FRACTION))
    _check_source_unchanged(spark, folder, output)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_bytes, recursiveFileLookup=folder != parquet_path
    )
    return reader.schema(table.ddl).parquet(folder)
