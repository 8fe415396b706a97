"""Spark session configuration and concurrent execution of independent jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Settings = Mapping[str, str | int | bool]

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# A response body is up to 1 MB, so the default batch of 4,096 rows may not fit in memory.
SMALL_READ_BATCHES = {"spark.sql.parquet.columnarReaderBatchSize": "256"}

# These settings do not affect results; they keep large runs fast and within memory limits.
RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SMALL_READ_BATCHES,
}


def filter_unset_settings(spark: SparkSession, values: Settings) -> Settings:
    """Return the settings in ``values`` that are not already set on the cluster or session."""
    return {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }


def set_defaults(spark: SparkSession, values: Settings) -> None:
    """Apply settings that are not already set. They stay in effect because evaluation is lazy."""
    for name, value in filter_unset_settings(spark, values).items():
        spark.conf.set(name, value)


def build_session(app_name: str = "wardlens") -> SparkSession:
    """Get or create a session, applying the recommended settings unless already configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    set_defaults(spark, RECOMMENDED_SETTINGS)
    return spark


@contextmanager
def settings(spark: SparkSession, values: Settings) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def clone_session(spark: SparkSession, defaults: Settings) -> SparkSession:
    """Clone a session with extra defaults that apply only to files read through the clone."""
    clone = spark.newSession()
    for name, value in spark.conf.getAll.items() - clone.conf.getAll.items():
        clone.conf.set(name, value)
    set_defaults(clone, defaults)
    return clone


def is_local_mode(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose partitions Spark cannot coalesce at runtime.

    This is the session's shuffle partition count, capped at the number of cores in local mode.
    """
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    if is_local_mode(spark):
        return min(num_partitions, spark.sparkContext.defaultParallelism)
    return num_partitions


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If a step fails, its exception is raised once all have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
