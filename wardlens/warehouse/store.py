"""Store the star schema as published Parquet tables under one location."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wardlens.operators import keyed
from wardlens.operators.bounded import create_small_df
from wardlens.schema import HOSPITALS, MEASURE_GROUPS, STAR_TABLES, SUMMARY, Table
from wardlens.session import run_concurrently
from wardlens.sources.published import (
    is_published,
    publish,
    read_published,
    write_version,
)


def _get_partition_name(measure_group):
    """Map unknown groups to the "other" partition, as not every string is a valid folder name."""
    return when(measure_group.isin(*MEASURE_GROUPS), measure_group).otherwise("other")


class Warehouse:
    """The tables stored at one location. Every write replaces a table atomically.

    A warehouse location can be passed to any job as its ``data_dir``.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def has(self, table: Table) -> bool:
        return is_published(self.spark, self.path(table))

    def create(self) -> None:
        """Create any missing star schema tables as empty tables. Existing ones are unchanged."""
        empty_dfs = {
            table: create_small_df(self.spark, [], table.ddl) for table in STAR_TABLES
        }
        missing_tables = [table for table in STAR_TABLES if not self.has(table)]
        run_concurrently(
            self.spark,
            *(
                partial(write_version, empty_dfs[t], self.path(t))
                for t in missing_tables
            ),
        )

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize a table from ``df`` if it does not exist yet."""
        if not self.has(table):
            self.replace(table, df)

    def fill(self, table: Table, df: DataFrame) -> None:
        """Populate an existing table from ``df`` if the table is empty."""
        if self.read(table).isEmpty():
            self.replace(table, df)

    def read(self, table: Table) -> DataFrame:
        return read_published(self.spark, self.path(table), table.ddl).selectExpr(
            *table.columns
        )

    def read_group(self, measure_group: str) -> DataFrame:
        """Read one measure group's summary rows, scanning only that group's partition."""
        group = lit(measure_group)
        partition_col = col("group_folder")
        return (
            read_published(
                self.spark, self.path(SUMMARY), f"{SUMMARY.ddl}, group_folder string"
            )
            # The partition column is null if another writer published the summary.
            .filter(
                partition_col.isNull() | (partition_col == _get_partition_name(group))
            )
            .filter(col("measure_group") == group)
            .drop("group_folder")
        )

    def create_views(self) -> None:
        """Register each star schema table's current version as a temp view of the same name."""
        for table in STAR_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage.

        In place of indexes, summaries are partitioned by measure group, and hospitals are sorted
        globally by state so that readers can use Parquet statistics to skip other states.
        """
        output_df, partition_cols = df, []
        if table == HOSPITALS:
            output_df = df.orderBy("state", "facility_id")
        elif table == SUMMARY:
            output_df = df.withColumn(
                "group_folder", _get_partition_name(col("measure_group"))
            )
            partition_cols = ["group_folder"]
        version_path = write_version(
            output_df, self.path(table), partition_by=partition_cols
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(version_path)
            .selectExpr(*df.columns)
        )

    def merge(self, table: Table, incoming: DataFrame) -> DataFrame:
        """Upsert ``incoming`` and return the merged table with each row's ``action``.

        That column is persisted in the new version as an audit trail; ``read`` omits it.
        """
        return self.replace(
            table, keyed.merge(self.read(table), incoming, table.key, table.values)
        )

    def quarantine(self, table: Table, rejected: DataFrame) -> DataFrame:
        """Store the rows rejected by a table's latest load and return them as read back."""
        return publish(rejected, self._quarantine_path(table))

    def read_quarantine(self, table: Table) -> DataFrame:
        return read_published(self.spark, self._quarantine_path(table))

    def _quarantine_path(self, table: Table) -> str:
        return f"{self.location}/quarantine/{table.name}"
