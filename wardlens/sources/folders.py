"""File system utilities for any storage Spark supports, including shared scratch space."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlens.operators.bounded import create_small_df
from wardlens.session import is_local_mode

SCRATCH_SETTING = "spark.checkpoint.dir"

# Readers decode thousands of rows from a row group at once, so page bodies could exhaust memory.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 * 2**20}

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_HADOOP_PERMISSION = "org.apache.hadoop.fs.permission.FsPermission"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI for a path, so it resolves the same way in every process."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_umask(spark: SparkSession) -> int:
    """Return the umask that Hadoop applies to new files and folders."""
    permission_cls = getattr(spark._jvm, _HADOOP_PERMISSION)
    return permission_cls.getUMask(spark._jsc.hadoopConfiguration()).toShort()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_path_signature(spark: SparkSession, path: str) -> tuple[str, int, int]:
    """Return the path, modification time and size, used to detect rewrites and appends."""
    fs, hadoop_path = _resolve_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        status.getPath().toString(),
        status.getModificationTime(),
        size_in_bytes(spark, path),
    )


def list_children(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Return sorted child names matching a regex, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if re.fullmatch(pattern, name))


def find_visible_child(spark: SparkSession, path: str) -> str | None:
    """Return the name of one non-hidden child, if any, without listing the entire folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
            return name
    return None


def read_folders(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    *,
    nested: bool = False,
) -> DataFrame:
    """Read zero or more Parquet folders into a DataFrame, recursively if ``nested`` is set."""
    if paths:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=nested)
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return create_small_df(spark, [], ddl)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    (fs, source), (_, destination) = _resolve_path(spark, path), _resolve_path(
        spark, target
    )
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not put {path} in place as {target}.")


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under ``parent``, to be written and then renamed.

    Anything left at that path is deleted on exit.
    """
    path = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        fs, hadoop_path = _resolve_path(spark, path)
        fs.delete(hadoop_path, True)


def read_or_create_text(spark: SparkSession, path: str, default_text: str) -> str:
    """Read a small text file, first creating it with ``default_text`` if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        with staging_folder(spark, path.rpartition("/")[0]) as staging_path:
            with closing(
                fs.create(_resolve_path(spark, staging_path)[1])
            ) as output_stream:
                output_stream.write(default_text.encode())
            rename(spark, staging_path, path)
    with closing(fs.open(hadoop_path)) as input_stream:
        return input_stream.readAllBytes().decode()


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardlens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared scratch folder, deleted on scope exit or, if unscoped, on Spark exit."""
    path = f"{_scratch_root(spark).rstrip('/')}/wardlens-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    if scope := _active_scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit. They must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(
    rows: DataFrame, by: Sequence[str] = (), **options: str | int
) -> DataFrame:
    """Compute a DataFrame once by writing it to shared scratch space and reading it back.

    Unlike caching, this survives executor loss and gives the planner accurate size statistics.
    The output is partitioned by the ``by`` columns, which must have low cardinality.
    """
    path = f"{create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.options(**options).partitionBy(*by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_in_order(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a checkpoint, preserving its partitions and their order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_scratch_root(spark))
    return rows.checkpoint()
