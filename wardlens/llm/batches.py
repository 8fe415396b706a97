"""Run NumPy code on Spark's Arrow batches in slices of bounded size."""

import ctypes
import platform
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    run_offsets,
    true_runs,
)
from wardlens.session import set_defaults

# Intermediate arrays are about a dozen times larger than the text, and should roughly fit in cache.
SLICE_BYTES = 2**20

# A task holds several copies of each batch, in both the JVM and the Python worker.
_SMALL_BATCHES_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

Columns = Sequence[np.ndarray | pa.Array]
Batches = Iterable[pa.RecordBatch]
T = TypeVar("T")


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(list(columns), names=schema.names).cast(schema)


def _release_memory() -> None:
    """Release freed memory to the OS so that a reused worker does not stay at its peak size."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def columns_except(df: DataFrame, *names: str) -> list[Column]:
    """Return all columns except ``names``, quoted to allow special characters in column names."""
    return [
        col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column into slices of at most ``limit`` bytes. A longer text gets its own slice."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), limit
    )


def slice_batches(
    batches: Batches, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``limit`` bytes of ``text``, or a single row."""
    return (
        batch[rows] for batch in batches for rows in text_slices(batch["text"], limit)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain sequences of arrays."""
    set_defaults(df.sparkSession, _SMALL_BATCHES_CONF)
    arrow_schema = _arrow_schema(schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (_record_batch(columns, arrow_schema) for columns in func(batches))
        _release_memory()

    return df.mapInArrow(run, schema)


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str | Column],
    func: Callable[..., Columns],
    schema: str,
    slicer: Callable[[pa.Array], Iterable[slice]] = text_slices,
) -> DataFrame:
    """Add or replace the columns in ``schema``. Only ``input_cols`` are sent to Python.

    ``func`` receives one array per input column, sliced by applying ``slicer`` to the first.
    """
    set_defaults(df.sparkSession, _SMALL_BATCHES_CONF)
    arrow_schema = _arrow_schema(schema)

    @arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            for rows in slicer(arrays[0]):
                columns = func(*(array[rows] for array in arrays))
                yield _record_batch(columns, arrow_schema).to_struct_array()
        _release_memory()

    # Spark does not inline a generator into downstream filters, so the UDF runs once per row.
    computed = inline(F.array(run(struct(*input_cols))))
    return df.select(*columns_except(df, *arrow_schema.names), computed)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily evaluates ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be plain values or arrays of a bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches.

    The caller must ensure that group sizes are bounded.
    """
    buffer = []
    for batch in filter(len, batches):
        last_group_start = run_offsets(batch[key].to_numpy())[-2]
        if last_group_start:
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a list column's flattened values and list lengths, treating null lists as empty."""
    return lists.flatten(), lists.value_lengths().fill_null(0).to_numpy()


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return each row's maximal true runs as half-open, row-relative spans (``SPANS_TYPE``)."""
    starts, ends, span_offsets = true_runs(mask, offsets)
    row_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - row_starts, ends - row_starts], ["start", "end"]
    )
    return pa.LargeListArray.from_arrays(span_offsets, spans)
