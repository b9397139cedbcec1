"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unless forced, AQE won't split a skewed partition if the next operator could reuse the join's partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With few partitions, the default skew thresholds would miss a key that holds a third of all rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Partitions are coalesced up to this compressed size. Joins and aggregations can expand them up to 20x in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Use a shuffled hash join to avoid sorting the order lines when every build-side partition is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# Cap the Arrow batch size: a row can be a whole document, and each Python worker holds several batches at a time.
PYTHON_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}
# Local mode has little data per core, so splitting skewed partitions pays off at much smaller sizes,
# and partition discovery doesn't justify one task per partition.
LOCAL_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding any already set on the session."""
    defaults = (
        JOIN_SETTINGS | PYTHON_SETTINGS | (LOCAL_SETTINGS if is_local(spark) else {})
    )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Result]], workers: int = 8
) -> list[Result]:
    """Submit independent jobs in order to `workers` threads. All jobs finish before the first error is raised."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
    return [future.result() for future in futures]
