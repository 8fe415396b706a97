"""Write completed pulls as JSON and CSV snapshots idempotently, and read them back.

An output folder contains numbered batches::

    batch-00000001/format=json/snapshot=NAME.PULL_ID/   one record per line
    batch-00000001/format=csv/snapshot=NAME.PULL_ID/    each file starts with the header
    batch-00000001/ledger/                              manifest: one row per snapshot and format

A batch is written to a hidden staging folder and committed by renaming it. Every committed snapshot
is therefore complete and appears exactly once. A restart rewrites what an interrupted run staged.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    unhex,
    when,
)

from wardlens.functions.csv_text import LOSSLESS_CSV, csv_record
from wardlens.functions.json_text import JSON_TEXT, TEXT_MAP, last_value_per_key
from wardlens.ingest.pages import records_as
from wardlens.ingest.paging import (
    STANDARD_PAGING,
    Paging,
    completed_pages,
    completed_pulls,
    pull_outcomes,
    snapshot_name,
)
from wardlens.operators.bounded import create_small_df
from wardlens.operators.lookup import KeySet, lookup_join, prefilter_by_keys
from wardlens.session import run_concurrently, clone_session, get_parallelism
from wardlens.sources.folders import (
    list_children,
    exists,
    materialize,
    read_folders,
    rename,
    staging_folder,
)
from wardlens.sources.text_files import write_text_files

FORMATS = ("json", "csv")

# Pulls with more pages than this are split into multiple files, written by separate tasks.
PAGES_PER_FILE = 128

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# With the default file open cost of 4 MiB, each task would read only a few small snapshots.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": 64 * 2**10}

# Captures the dataset name, run timestamp components and pull ID from a snapshot folder name.
_SNAPSHOT_DIR_PATTERN = r"(?s)\A(.*)_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.(-?\d+)\z"

_MANIFEST_SCHEMA = """pull_id bigint, format string, snapshot_name string, records bigint,
             header array<string>, finished_in_run int"""


def _serialize_json() -> Column:
    """Serialize a page's records as JSON Lines."""
    return array_join(records_as(JSON_TEXT), "\n")


def _serialize_csv() -> Column:
    """Serialize a page's records as CSV, prepending the header for the first page of a file.

    Rows are built as strings because Spark's CSV writer uses one header per write, not per pull.
    """

    def to_csv_row(fields: Column) -> Column:
        cells = map_zip_with(
            "header", last_value_per_key(fields), lambda _key, _name, cell: cell
        )
        return csv_record(map_values(cells))

    header_row = when(col("opens_file"), csv_record(map_keys("header")))
    return concat_ws("\n", header_row, transform(records_as(TEXT_MAP), to_csv_row))


_SERIALIZERS = {"json": _serialize_json, "csv": _serialize_csv}


def _named_cells(names: Sequence[str]) -> Column:
    """Extract the ``cells`` at ``indexes`` into columns with the given names.

    A plain projection of dozens of these generates a Java method that is too large to compile.
    """

    def to_struct(cells: Column) -> Column:
        return struct(
            *(get(cells, get("indexes", i)).alias(name) for i, name in enumerate(names))
        )

    return inline(transform(array("cells"), to_struct))


class SnapshotStore:
    """Read and write snapshots in one output folder. Each run writes only the missing ``formats``.

    ``run_no`` is recorded with each new snapshot. By default it counts runs that committed a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        formats: Sequence[str] = FORMATS,
        pages_per_file: int = PAGES_PER_FILE,
        run_no: int | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.formats = list(formats)
        self.pages_per_file = pages_per_file
        self.run_no = run_no

    def ingest(
        self, pulls: DataFrame, responses: DataFrame, paging: Paging = STANDARD_PAGING
    ) -> DataFrame:
        """Write any missing snapshots, and return the outcome of every pull."""
        committed = self._missing_formats().filter(size("formats") == 0)
        if self.batches():
            responses = KeySet(committed, "pull_id").others(responses, "pull_id")
        pages = materialize(completed_pages(pulls, responses, paging))
        self.save(pages, responses, paging)
        completed = completed_pulls(pages).unionByName(
            committed, allowMissingColumns=True
        )
        return pull_outcomes(pulls, completed)

    def save(
        self, pages: DataFrame, responses: DataFrame, paging: Paging = STANDARD_PAGING
    ) -> None:
        """Write and commit any missing snapshots from materialized ``completed_pages``."""
        existing_batches = self.batches()
        with self.staged(pages, responses, paging) as batch_dir:
            if batch_dir:
                batch_no = int(existing_batches[-1][-8:]) + 1 if existing_batches else 1
                rename(self.spark, batch_dir, f"{self.folder}/batch-{batch_no:08d}")

    @contextmanager
    def staged(
        self, pages: DataFrame, responses: DataFrame, paging: Paging = STANDARD_PAGING
    ) -> Iterator[str | None]:
        """Stage a batch, hidden from readers. Yield its path, or None if nothing is missing."""
        existing_batches = self.batches()
        formats = lit(self.formats)
        if existing_batches:
            pages = lookup_join(
                pages, self._missing_formats().drop("records"), ["pull_id"]
            )
            formats = coalesce("formats", formats)
        pages = pages.withColumn("formats", formats).filter(
            "records > 0 AND size(formats) > 0"
        )
        last_page = pages.agg(F.max("page_no")).first()[0]
        if last_page is None:
            yield None
            return
        manifest = pages.filter(col("page_no") == 0).select(
            "pull_id",
            explode("formats").alias("format"),
            snapshot_name().alias("snapshot_name"),
            col("pull_records").alias("records"),
            col("pull_keys").alias("header"),
            lit(self.run_no or len(existing_batches) + 1).alias("finished_in_run"),
        )
        serialized = self.file_texts(
            pages, prefilter_by_keys(responses, pages, "response_id"), paging, last_page
        )
        with staging_folder(self.spark, self.folder) as staging_dir:
            batch_dir = f"{staging_dir}/batch"
            run_concurrently(
                self.spark,
                partial(
                    write_text_files, serialized, batch_dir, ["format", "snapshot"]
                ),
                partial(manifest.write.parquet, f"{staging_dir}/ledger"),
            )
            rename(self.spark, f"{staging_dir}/ledger", f"{batch_dir}/ledger")
            yield batch_dir

    def file_texts(
        self, pages: DataFrame, responses: DataFrame, paging: Paging, last_page: int
    ) -> DataFrame:
        """Serialize each page in its ``formats``, partitioned and sorted by output file.

        The partition ID is derived from the response alone, so one shuffle of the bodies serves both
        the join and the file layout. Each task writes one file per snapshot, named by partition ID.
        A pull's files use consecutive partitions, so they sort in source order.
        """
        parallelism = get_parallelism(self.spark)
        pages_per_file = self.pages_per_file
        partition_id = expr(
            f"int(pmod(hash(pull_id), {parallelism}) + page_no div {pages_per_file})"
        )
        num_partitions = parallelism + last_page // pages_per_file

        def repartition_by_file(df: DataFrame) -> DataFrame:
            return df.withColumn("task", partition_id).repartitionById(
                num_partitions, "task"
            )

        bodies = responses.filter(paging.may_be_page()).withColumn(
            "page_no", paging.page_no()
        )
        bodies = repartition_by_file(bodies).select("task", "response_id", "body")
        pages_with_bodies = bodies.join(
            repartition_by_file(pages).hint("shuffle_hash"), ["task", "response_id"]
        )
        payloads = (
            struct(
                lit(name), when(array_contains("formats", name), _SERIALIZERS[name]())
            )
            for name in self.formats
        )
        return (
            pages_with_bodies.withColumn(
                "snapshot", concat_ws(".", snapshot_name(), "pull_id")
            )
            .withColumn("header", map_from_arrays("pull_keys", "pull_keys"))
            .withColumn("opens_file", col("page_no") % pages_per_file == 0)
            .select(
                "snapshot", "page_no", inline(array(*payloads)).alias("format", "text")
            )
            .dropna(subset="text")
            .sortWithinPartitions("format", "snapshot", "page_no")
            .drop("page_no")
        )

    def batches(self) -> list[str]:
        """List committed batches. On storage where rename is a copy, the manifest is copied last."""
        names = list_children(self.spark, self.folder, r"batch-\d{8}")
        folders = (f"{self.folder}/{name}" for name in names)
        return [folder for folder in folders if exists(self.spark, f"{folder}/ledger")]

    def ledger(self) -> DataFrame:
        """Read the manifest: pull ID, name, record count, keys and run per snapshot and format."""
        return read_folders(
            self.spark,
            [f"{batch}/ledger" for batch in self.batches()],
            _MANIFEST_SCHEMA,
        )

    def read_json(self, dataset_name: str | None = None) -> DataFrame:
        """Read each JSON ``record`` with its ``pull_id``, ``started_at`` and ``place`` sort key."""
        return self._read("json", ["value"], dataset_name).withColumnRenamed(
            "value", "record"
        )

    def read_csv(
        self,
        dataset_name: str | None = None,
        *,
        skip_header: bool = True,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read each CSV row's ``cells`` and ``header``, with the same metadata as ``read_json``.

        Empty cells are null. Each name in ``columns`` is added as a column by exact header match,
        and is null for snapshots that lack that column.
        """
        manifest = self.ledger().filter("format = 'csv'")
        if dataset_name is not None:
            folder = concat_ws(".", "snapshot_name", "pull_id")
            manifest = manifest.filter(
                regexp_replace(folder, _SNAPSHOT_DIR_PATTERN, "$1") == dataset_name
            )
        # There are few distinct headers, so after deduplication the lookups rarely need a shuffle.
        manifest = manifest.withColumn("header_id", unhex(sha2(to_json("header"), 256)))
        headers = manifest.select("header_id", "header").distinct()
        max_columns = manifest.agg(F.max(size("header"))).first()[0] or 1
        cell_cols = [f"cell_{index}" for index in range(max_columns)]
        options = {**LOSSLESS_CSV, "header": skip_header, "maxColumns": max_columns + 1}
        df = self._read("csv", cell_cols, dataset_name, **options)
        df = lookup_join(
            df, manifest.select("pull_id", "header_id").distinct(), ["pull_id"]
        )
        indexes = transform(
            lit(list(columns)).cast("array<string>"),
            lambda name: (array_position("header", name) - 1).cast("int"),
        )
        df = lookup_join(df, headers.withColumn("indexes", indexes), ["header_id"])
        df = df.withColumn("cells", F.slice(array(*cell_cols), 1, size("header")))
        requested_cols = [_named_cells(columns)] if columns else []
        return df.select(
            "pull_id", "started_at", "place", "header", "cells", *requested_cols
        )

    def _missing_formats(self) -> DataFrame:
        """Return the record count and missing requested formats for each pull in the manifest."""
        missing = array_except(lit(self.formats), collect_set("format")).alias(
            "formats"
        )
        return (
            self.ledger()
            .groupBy("pull_id")
            .agg(F.max("records").alias("records"), missing)
        )

    def _read(
        self,
        file_format: str,
        columns: list[str],
        dataset_name: str | None,
        **options: str | int,
    ) -> DataFrame:
        def parse_snapshot_dir(replacement: str) -> Column:
            return regexp_replace("snapshot", _SNAPSHOT_DIR_PATTERN, replacement)

        schema = ", ".join(f"{name} string" for name in (*columns, "snapshot"))
        paths = (f"{batch}/format={file_format}" for batch in self.batches())
        metadata_cols = ("_metadata.file_name", "_metadata.file_block_start")
        # By default, Spark launches a separate listing task for each snapshot folder.
        listing_conf = {
            _LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism
        }
        reader = clone_session(
            self.spark, listing_conf | _SMALL_FILES_CONF
        ).read.options(**options)
        reader = reader.format("csv" if file_format == "csv" else "text")
        batches = [
            reader.load(p, schema=schema) for p in paths if exists(self.spark, p)
        ]
        empty_df = create_small_df(
            self.spark, [], f"{schema}, file string, split_start bigint"
        )
        df = reduce(
            DataFrame.union,
            (batch.select("*", *metadata_cols) for batch in batches),
            empty_df,
        )
        if dataset_name is not None:
            df = df.filter(parse_snapshot_dir("$1") == dataset_name)
        pull_id = substring_index("snapshot", ".", -1).cast("bigint").alias("pull_id")
        partition_id = substring_index(substring_index("file", "-", 2), "-", -1)
        file_no = partition_id.cast("int").alias("file_no")
        row_id = monotonically_increasing_id().alias("serial")
        return df.select(
            pull_id,
            parse_snapshot_dir("$2-$3-$4 $5:$6:$7")
            .cast("timestamp_ntz")
            .alias("started_at"),
            struct(pull_id, file_no, "split_start", row_id).alias("place"),
            *columns,
        )
