"""Download pulls from a web source into the response log used by downstream ingestion.

The source does not report dataset sizes, so downloads run in waves. Each wave assigns the next
page ranges to every active pull, with more ranges as fewer pulls share the connections. A wave is
published before the next is planned, so a failed task retries only its own requests, a restart
repeats only the last wave, and reading the log never triggers new requests.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, shiftrightunsigned, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.ingest.paging import STANDARD_PAGING, Paging, is_placeholder
from wardlens.operators.bounded import create_small_df
from wardlens.schema import PULLS, RESPONSES, Field
from wardlens.sources import web
from wardlens.sources.folders import SMALL_ROW_GROUPS, materialize
from wardlens.sources.published import current_version_path, is_published, write_version

# Pickle this small module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(web)

PAGES_PER_RANGE = 200

_ATTEMPTS = replace(
    RESPONSES, fields=(*RESPONSES.fields[1:], Field("is_full", "boolean"))
)


def new_pulls(spark: SparkSession, dataset_ids: Mapping[str, str]) -> DataFrame:
    """Create one pull per dataset name and ID, all with the current UTC timestamp."""
    now = datetime.now(UTC).replace(tzinfo=None).isoformat()
    rows = [
        {"dataset_name": name, "dataset_id": dataset_id, "started_at": now}
        for name, dataset_id in dataset_ids.items()
    ]
    pull_id = shiftrightunsigned(xxhash64("dataset_name", "started_at"), 1)
    return create_small_df(spark, rows, PULLS.ddl).withColumn("pull_id", pull_id)


def _fetch_page_ranges(
    page_ranges: DataFrame, source: web.WebSource, paging: Paging, num_pages: int
) -> DataFrame:
    """Fetch up to ``num_pages`` pages from each range's ``first_page``, with one row per attempt."""
    page_size = paging.page_size
    retry_delays = paging.waits
    schema = to_arrow_schema(StructType.fromDDL(_ATTEMPTS.ddl))

    def fetch_partition(batches):
        for batch in batches:
            for page_range in batch.to_pylist():
                pull_id = page_range["pull_id"]
                dataset_id = page_range["dataset_id"]
                start = page_range["first_page"] * page_size
                offsets = range(start, start + num_pages * page_size, page_size)
                for row in source.read_pages(
                    pull_id, dataset_id, offsets, retry_delays
                ):
                    yield pa.RecordBatch.from_pylist([row], schema)

    return (
        page_ranges.repartition(source.connections)
        .mapInArrow(fetch_partition, _ATTEMPTS.ddl)
        .withColumn("response_id", xxhash64("pull_id", "page_offset", "attempt"))
    )


def download(
    pulls: DataFrame,
    source: web.WebSource,
    folder: str,
    paging: Paging = STANDARD_PAGING,
    pages_per_range: int = PAGES_PER_RANGE,
) -> DataFrame:
    """Fetch every pull with a non-placeholder dataset ID, and return the log of all attempts.

    Rerunning with the same arguments resumes after the waves already published in the folder.
    """
    spark = pulls.sparkSession
    active_pulls = pulls.where(~is_placeholder()).select("pull_id", "dataset_id")
    num_active = active_pulls.count()
    first_page = 0
    wave_paths = []
    for wave_no in count(1):
        num_pages = max(source.connections // max(num_active, 1), 1) * pages_per_range
        wave_dir = f"{folder}/wave-{wave_no:08d}"
        if not is_published(spark, wave_dir):
            start_pages = lit(
                list(range(first_page, first_page + num_pages, pages_per_range))
            )
            page_ranges = active_pulls.withColumn("first_page", explode(start_pages))
            responses = _fetch_page_ranges(page_ranges, source, paging, pages_per_range)
            write_version(responses, wave_dir, **SMALL_ROW_GROUPS)
        wave_paths.append(current_version_path(spark, wave_dir))

        # A pull stays active only if all of its pages in this wave were full.
        attempts = spark.read.schema(_ATTEMPTS.ddl).parquet(wave_paths[-1])
        unfinished = (
            attempts.where("is_full")
            .groupBy("pull_id")
            .count()
            .where(f"count = {num_pages}")
        )
        active_pulls = materialize(
            active_pulls.join(unfinished, "pull_id", "left_semi")
        )
        num_active = active_pulls.count()
        first_page = first_page + num_pages
        if not num_active:
            break
    return spark.read.schema(RESPONSES.ddl).parquet(*wave_paths)
