"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starload.session import is_local, settings
from starload.sources.files import TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    return _new_folder(spark, label).location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit. Intended for jobs that write their result to a table."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    It is written as Parquet rather than checkpointed, so that downstream plans get accurate size
    statistics and column pruning.
    """
    return _store(rows, create_scratch_folder(rows.sparkSession, "rows"))


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job and delete its intermediate shuffle files and scratch folders."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope(), settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        return _store(job(), folder)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `rows` and return them with the value of an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def iterate(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Apply `step` repeatedly while the aggregate `condition` holds for its result.

    Each iteration is materialized, and the previous iteration's files are then deleted.
    """
    folder = _new_folder(rows.sparkSession, "pass")
    rows = _store(rows, folder.location)
    should_continue = True
    while should_continue:
        previous_folder = folder
        folder = _new_folder(rows.sparkSession, "pass")
        observation = Observation()
        rows = _store(
            step(rows).observe(observation, condition.alias("unfinished")),
            folder.location,
        )
        should_continue = observation.get["unfinished"]
        previous_folder.discard()
    return rows


def _new_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_scratch_root(spark), label)
    scope_folders = _scope.get()
    if scope_folders is not None:
        scope_folders.append(folder)
    return folder


def _store(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
