"""Base classes for writing streams to tables.

A flow stores its tables and checkpoint in one folder and resumes from there. Flows do not set a
watermark, because rows must be processed no matter how late they arrive.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlens.session import (
    SHUFFLE_PARTITIONS,
    settings,
    get_parallelism,
    filter_unset_settings,
)
from wardlens.sources.appended import append_named, read_appended
from wardlens.sources.folders import exists, read_folders, scratch_scope

# Without a watermark, state is never evicted, so it must be stored off-heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}


class Flow(ABC):
    """Base class for a streaming query that writes to one or more tables."""

    def __init__(self, rows: DataFrame, folder: str):
        self.spark: SparkSession = rows.sparkSession
        self.rows = rows
        self.folder = folder

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with a trigger such as ``processingTime="1 minute"``."""
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the flow's output tables."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter: ...


class AppendFlow(Flow):
    """Append a stream's rows to a table exactly once, using Spark's built-in file sink."""

    def result(self) -> DataFrame:
        path = f"{self.folder}/rows"
        existing_paths = [path] if exists(self.spark, path) else []
        return read_folders(self.spark, existing_paths, self.rows.schema)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.format("parquet").option(
            "path", f"{self.folder}/rows"
        )


class BatchFlow(Flow):
    """A flow that processes each micro-batch with ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Implementations must be idempotent."""

    def _writer(self) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        return self.rows.writeStream.foreachBatch(process_batch)


class StatefulFlow(BatchFlow):
    """A flow over a streaming aggregation. Each micro-batch contains only the updated groups."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        # The session config at first start fixes the state store provider and partition count.
        state_conf = filter_unset_settings(self.spark, _ROCKSDB_STATE_SETTINGS)
        with settings(
            self.spark, {**state_conf, SHUFFLE_PARTITIONS: get_parallelism(self.spark)}
        ):
            return super().start(**trigger)

    def _writer(self) -> DataStreamWriter:
        return super()._writer().outputMode("update")


class BatchLog:
    """An append-only table that writes each micro-batch only once, even if it is replayed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, rows: DataFrame, batch_id: int) -> None:
        batch_name = f"{batch_id:08d}"
        if not exists(self.spark, f"{self.path}/{batch_name}"):
            append_named(rows, self.path, batch_name)

    def read(self, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from all committed batches."""
        return read_appended(self.spark, self.path, schema)
