"""Test helpers for building small tables and comparing results."""

import io
import json
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wardlens.options import BROADCAST_BYTES

NO_BROADCAST_CONF = {
    BROADCAST_BYTES.name: -1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

# Synthetic strings that are easily corrupted in a file format round trip.
EDGE_CASE_STRINGS = (
    "007",
    "  padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "carriage\r\nreturn",
    "lone\rreturn",
    "back\\slash\\",
    "#comment",
    "\ttab",
    "caf\u00e9",
    "cafe\u0301",
    "\U0001f3e5",
)

ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(6,4)": pa.decimal128(6, 4),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows, filling missing columns with null."""
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.type]) for field in table.fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_table(data_dir, table, rows):
    pq.write_table(
        make_arrow_table(table, rows), Path(data_dir) / f"{table.name}.parquet"
    )


def load_rows(data_dir, table):
    return pq.read_table(Path(data_dir) / f"{table.name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the Parquet tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
        return pa.table(conn.sql(sql))


def normalize_rows(rows):
    """Convert rows to tuples, with floats at 11 significant digits and canonical JSON records."""

    def normalize_value(column, value):
        if isinstance(value, float):
            return float(f"{round(value, 12):.11g}")
        if column == "record":
            return json.dumps(json.loads(value), sort_keys=True)
        return value

    return [tuple(normalize_value(*item) for item in row.items()) for row in rows]


def assert_same_rows(actual, expected):
    actual = Counter(normalize_rows(actual))
    expected = Counter(normalize_rows(expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same column names, types and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
