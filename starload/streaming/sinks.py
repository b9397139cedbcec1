"""Exactly-once delivery of micro-batches to warehouse tables.

Spark retries an unfinished batch from its checkpoint with the same rows and batch ID. Each table
records the last batch ID committed by each stream, so a retry changes only the tables that have not
committed it yet. A new checkpoint counts as a new stream, so all of its batches are applied.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload.functions.shards import SHARD_COLUMN, compute_shard
from starload.operators.joins import join_null_safe
from starload.sources.scratch import materialize_with_metric, scratch_scope
from starload.sources.tables import MicroBatch, Table, Warehouse


class MissingCheckpointError(RuntimeError):
    """Raised when a table was written by a stateful stream whose checkpoint is missing."""


def build_foreach_batch_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
) -> DataStreamWriter:
    """Build a writer that calls `process_batch` with each micro-batch's rows and identifier.

    The caller sets the trigger and starts the query. The checkpoint is stored in the warehouse
    because it is only valid together with the warehouse's tables.
    """

    @scratch_scope()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if stream_id is None:
            raise RuntimeError(
                "the stream's id is unknown; leave PYSPARK_PIN_THREAD on"
            )
        process_batch(batch_df, MicroBatch(stream_id, batch_id))

    checkpoint_path = warehouse.location_of("checkpoints", job_name)
    return stream_df.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_path
    )


def require_same_stream(table: Table, batch: MicroBatch) -> None:
    """Raise `MissingCheckpointError` if another stream has written to the table.

    A stateful job restarted without its checkpoint would duplicate rows or overwrite aggregates.
    """
    if table.version().batches.keys() - {batch.stream}:
        name = table.spec.qualified_name
        raise MissingCheckpointError(
            f"another stream has written {name}; restore its checkpoint, or drop the table and replay"
        )


def read_matching_rows(table: Table, df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a sharded table whose `key` appears in `df`, reading only the matching shards."""
    keys_df, shards = materialize_with_metric(
        df.select(key).dropna().distinct(), F.collect_set(compute_shard(key))
    )
    return table.read(shards).drop(SHARD_COLUMN).join(keys_df, key, "left_semi")


def upsert(
    table: Table, updates_df: DataFrame, keys: Sequence[str], batch: MicroBatch
) -> None:
    """Insert or replace rows by key, rewriting only the affected partitions.

    Keys must be unique in `updates_df` and must never move between partitions.
    """
    updates_df, partitions = materialize_with_metric(
        updates_df, F.collect_set(table.spec.partition_by)
    )
    if partitions:
        unchanged_df = join_null_safe(
            table.read(partitions), updates_df.select(*keys), keys, "left_anti"
        )
        table.replace_partitions(
            partitions,
            unchanged_df.unionByName(updates_df),
            check_keys=False,
            batch=batch,
        )
