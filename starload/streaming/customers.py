"""Streaming upserts of extract rows into the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload import model
from starload.functions.shards import SHARD_COLUMN
from starload.operators.merge import get_latest_rows
from starload.plans.dimensions import DATED_DIM_CUSTOMER, with_shard_column
from starload.schema import Field, TableSpec
from starload.sources.scratch import materialize_with_metric
from starload.sources.tables import MicroBatch, Warehouse
from starload.streaming.sinks import build_foreach_batch_writer, read_matching_rows

LIVE_DIM_CUSTOMER = DATED_DIM_CUSTOMER.extended(
    Field("last_row_id", model.ID),
    Field(SHARD_COLUMN, model.INT),
    partition_by=SHARD_COLUMN,
)
INCOMPLETE_CUSTOMERS = TableSpec.unconstrained(
    "quarantine", "incomplete_customers", model.CUSTOMER_BATCHES.schema
)

_RECENCY_COLUMNS = ("last_batch_date", "last_row_id")


def upsert_customers(warehouse: Warehouse, extract_df: DataFrame) -> DataStreamWriter:
    """Upsert incoming extract rows into the dimension, and quarantine those with a null ID or name.

    Each dimension row tracks the source row that last updated it, including through batch merges, so
    stale out-of-order rows are ignored. A micro-batch reads only the shards for its customers, appends
    new customers, and rewrites only the shards that contain updates.
    """
    dimension = warehouse.table(LIVE_DIM_CUSTOMER)
    quarantine_table = warehouse.table(INCOMPLETE_CUSTOMERS)
    if dimension.version().partition_by != SHARD_COLUMN:
        dimension.replace(
            with_shard_column(dimension.read(), dimension), check_keys=False
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        is_complete = F.isnotnull("customer_id") & F.isnotnull("full_name")
        quarantine_table.append(batch_df.filter(~is_complete), batch=batch)

        valid_df = batch_df.filter(is_complete).withColumnsRenamed(
            {"batch_date": "last_batch_date", "row_id": "last_row_id"}
        )
        latest_df = get_latest_rows(
            valid_df.drop("email"), ["customer_id"], _RECENCY_COLUMNS
        )
        dim_df = read_matching_rows(dimension, valid_df, "customer_id")
        existing_df = dim_df.select(
            "customer_id",
            "customer_sk",
            F.struct(*_RECENCY_COLUMNS).alias("written_by"),
        )
        newer_df = latest_df.join(existing_df, "customer_id", "left").filter(
            F.isnull("written_by") | (F.struct(*_RECENCY_COLUMNS) > F.col("written_by"))
        )
        updated_shards = F.collect_set(
            F.when(F.isnotnull("customer_sk"), F.col(SHARD_COLUMN))
        )
        changes_df, shards = materialize_with_metric(
            with_shard_column(newer_df.drop("written_by"), dimension), updated_shards
        )
        merged_df = (
            dimension.read(shards)
            .join(changes_df, "customer_id", "left_anti")
            .unionByName(changes_df)
        )
        dimension.replace_partitions(
            shards,
            merged_df,
            keys_after=dimension.last_key(),
            check_keys=False,
            batch=batch,
        )

    return build_foreach_batch_writer(
        extract_df, warehouse, "upsert_customers", process_batch
    )
