"""Read a job's input tables from a data folder, with their declared schemas."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wardlens.schema import PULLS, RESPONSES, Table
from wardlens.session import SMALL_READ_BATCHES, set_defaults
from wardlens.sources.folders import exists, read_folders
from wardlens.sources.published import iter_committed_versions


def get_append_path(data_dir: str, table: Table) -> str:
    """Return the path where downloads append rows to a table."""
    return f"{data_dir}/{table.name}/added"


def _existing_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    root = f"{data_dir}/{table.name}"
    paths = next(
        iter_committed_versions(spark, root), f"{root}.parquet"
    ), get_append_path(data_dir, table)
    return [path for path in paths if exists(spark, path)]


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    return bool(_existing_paths(spark, data_dir, table))


def table_paths(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the existing paths for a table's base data and appended rows.

    The base data is the latest version published under ``NAME``, falling back to ``NAME.parquet``.
    """
    paths = _existing_paths(spark, data_dir, table)
    if not paths:
        raise FileNotFoundError(f"The table {table.name} is missing from {data_dir}.")
    if table.name == RESPONSES.name:
        set_defaults(spark, SMALL_READ_BATCHES)
    return paths


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    dfs = (
        read_folders(
            spark, [path], table.ddl, nested=path == get_append_path(data_dir, table)
        )
        for path in table_paths(spark, data_dir, table)
    )
    return reduce(DataFrame.unionByName, dfs).selectExpr(*table.columns)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def ensure_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise skip the shuffle.

    Intended for rows that compress well but are expensive to process, such as JSON pages.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def read_download_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the pulls and responses tables."""
    responses = ensure_parallelism(
        read_table(spark, data_dir, RESPONSES), "response_id"
    )
    return read_table(spark, data_dir, PULLS), responses
