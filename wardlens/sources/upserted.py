"""Tables that keep the latest row per key, with upsert cost proportional to the incoming data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, pmod, xxhash64

from wardlens.operators.keyed import latest_per_key
from wardlens.operators.lookup import broadcast_if_small
from wardlens.options import STATE_BUCKETS
from wardlens.schema import Table
from wardlens.sources.folders import read_folders, read_or_create_text, size_in_bytes
from wardlens.sources.published import iter_committed_versions, write_version

# Compact after this many change sets to limit the number of folders a reader must open.
MAX_CHANGE_SETS = 64


class UpsertTable:
    """A merge-on-read table that stores upserts as change sets on top of a base version.

    Readers select the latest row per key. Once the change sets reach the size of the base version
    or number ``MAX_CHANGE_SETS``, the table is compacted into a new one. Upserts are idempotent.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, recency: Sequence[str]
    ):
        self.spark = spark
        self.path = path
        self.table = table
        self.recency = recency

    def read(self) -> DataFrame:
        folders = self._folders()
        df = self._read_unmerged(folders)
        return self._newest(df) if len(folders) > 1 else df

    def upsert(self, df: DataFrame, *, one_per_key: bool = False) -> None:
        """Atomically upsert rows. Rows older than the stored row for their key have no effect.

        :param one_per_key: whether keys in ``df`` are already unique, which avoids a shuffle.
        """
        updates_df = df.selectExpr(*self.table.columns)
        folders = self._folders()
        if folders and self._is_due_for_rewrite(*folders):
            self._write(
                self._newest(updates_df.union(self._read_unmerged(folders))), self.path
            )
        else:
            path = f"{folders[0]}-changes" if folders else self.path
            self._write(updates_df if one_per_key else self._newest(updates_df), path)

    def _write(self, df: DataFrame, path: str) -> None:
        write_version(df, path)

    def _read_unmerged(self, folders: Sequence[str]) -> DataFrame:
        return read_folders(self.spark, folders, self.table.ddl, nested=True)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.table.key, self.recency)

    def _is_due_for_rewrite(self, base: str, *changes: str) -> bool:
        changed_bytes = sum(size_in_bytes(self.spark, folder) for folder in changes)
        return len(changes) >= MAX_CHANGE_SETS or changed_bytes >= size_in_bytes(
            self.spark, base
        )

    def _folders(self) -> list[str]:
        """Return the path of the latest base version, followed by the paths of its change sets."""
        base = next(iter_committed_versions(self.spark, self.path), None)
        return (
            [base, *iter_committed_versions(self.spark, f"{base}-changes")]
            if base
            else []
        )


class BucketedUpsertTable(UpsertTable):
    """An upsert table hash-bucketed by its first key column for selective key lookups."""

    def __init__(
        self, spark: SparkSession, path: str, table: Table, recency: Sequence[str]
    ):
        super().__init__(spark, path, table, recency)
        self.buckets = int(
            read_or_create_text(spark, f"{path}/buckets", str(STATE_BUCKETS.of(spark)))
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows whose first key column is in ``keys_df``, pruning other buckets."""
        bucket_ids = keys_df.agg(collect_set(self._bucket())).first()[0]
        reader = self.spark.read.schema(f"{self.table.ddl}, bucket int")
        pruned_dfs = (
            reader.parquet(folder).filter(col("bucket").isin(bucket_ids)).drop("bucket")
            for folder in self._folders()
        )
        df = reduce(DataFrame.union, pruned_dfs, self._read_unmerged([]))
        return self._newest(
            df.join(broadcast_if_small(keys_df), self.table.key[0], "left_semi")
        )

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.table.key[0]), self.buckets).cast("int")

    def _write(self, df: DataFrame, path: str) -> None:
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        write_version(bucketed_df, path, partition_by=["bucket"])
