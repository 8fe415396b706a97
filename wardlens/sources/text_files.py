"""Write text files across a large number of small partitions."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens.session import settings, filter_unset_settings
from wardlens.sources.folders import get_umask, qualify_path, staging_folder

_SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": 8 * 2**20}

# Characters that are percent-encoded (%XX) in partition folder names.
_ESCAPED_CHARS_PATTERN = r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]"""


def write_text_files(rows: DataFrame, path: str, by: Sequence[str]) -> None:
    """Write the ``text`` column to a new folder, using the same layout as ``partitionBy(*by)``.

    Rows must be sorted within each Spark partition by the ``by`` columns, which must contain
    non-empty strings. Each task writes one file per folder, named after its partition ID, and
    preserves row order. A failure can leave partial output, so use a path that is not yet visible
    to readers.
    """
    output_uri = qualify_path(rows.sparkSession, path)
    if output_uri.startswith("file:"):
        _write_mounted(rows, output_uri, by)
    else:
        rows.write.option("maxRecordsPerFile", 0).partitionBy(*by).text(path)


def _write_mounted(rows: DataFrame, output_uri: str, by: Sequence[str]) -> None:
    """Write directly to a mounted disk, avoiding Hadoop's ``chmod`` process per file and folder.

    Each file is renamed into place once complete, so a retried task overwrites its own output.
    """
    spark = rows.sparkSession
    umask = get_umask(rows.sparkSession)
    with staging_folder(spark, output_uri) as staging_uri:
        root, staging_dir = (
            re.sub("^file:(//[^/]*)?", "", uri) for uri in (output_uri, staging_uri)
        )

        def format_partition_dir(column: str, value: str) -> str:
            return f"{column}=" + re.sub(
                _ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", value
            )

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_name = f"part-{TaskContext.get().partitionId():05d}-lines.txt"
            temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
            records = (row for batch in batches for row in batch.to_pylist())
            previous_umask = os.umask(umask)
            try:
                os.makedirs(staging_dir, exist_ok=True)
                for values, group in groupby(
                    records, lambda row: [row[column] for column in by]
                ):
                    with open(temp_path, "xb") as temp_file:
                        temp_file.writelines(row["text"] + b"\n" for row in group)
                    partition_dir = os.path.join(
                        root, *map(format_partition_dir, by, values)
                    )
                    os.makedirs(partition_dir, exist_ok=True)
                    os.replace(temp_path, f"{partition_dir}/{file_name}")
            finally:
                os.umask(previous_umask)
            yield from ()

        encoded_df = rows.select(*by, col("text").cast("binary"))
        with settings(spark, filter_unset_settings(spark, _SMALL_BATCHES)):
            encoded_df.mapInArrow(write_partition, "unused int").write.save(
                format="noop", mode="append"
            )
