"""Streaming jobs for order headers. No job sets a watermark, because late data must never be dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload import model
from starload.functions.dates import date_key
from starload.schema import Field, TableSpec
from starload.session import is_local
from starload.sources.tables import MicroBatch, Warehouse
from starload.streaming.sinks import (
    build_foreach_batch_writer,
    require_same_stream,
    upsert,
)

STAGED_ORDERS = TableSpec.unconstrained("staging", "orders", model.ORDERS.schema)
DAILY_ORDERS = TableSpec(
    "summary",
    "daily_orders",
    (
        Field("date_sk", model.INT, required=True),
        Field("status", model.TEXT),
        Field("order_rows", model.COUNT),
        Field("first_order_at", model.TIMESTAMP_NTZ),
        Field("last_order_at", model.TIMESTAMP_NTZ),
        Field("year", model.INT),
    ),
    partition_by="year",
)


def get_state_store_settings(
    spark: SparkSession, on_disk: bool = False
) -> dict[str, str]:
    """Return the Spark settings for starting a stateful query. Use `on_disk` (RocksDB) for unbounded state.

    The number of state partitions is fixed when the query first starts. A cluster keeps its own setting;
    a local session gets one per core, since every partition writes files in every micro-batch.
    """
    conf = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    if on_disk:
        provider = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
        conf["spark.sql.streaming.stateStore.providerClass"] = provider
        conf[
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        ] = "true"
    return conf


def stage_first_copies(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Deduplicate order rows into staging, however late the duplicates arrive. Use an on-disk state store.

    `dropDuplicates` would shuffle every duplicate of a row to one task, whereas partial aggregation combines
    them before the shuffle. A row is new if all its occurrences arrived in the same micro-batch.
    """
    table = warehouse.table(STAGED_ORDERS)
    grouped_orders = orders.withColumn("batch_time", F.current_timestamp()).groupBy(
        *orders.columns
    )
    flagged_df = grouped_orders.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        require_same_stream(table, batch)
        table.append(batch_df.filter("is_new").drop("is_new"), batch=batch)

    return build_foreach_batch_writer(
        flagged_df, warehouse, "stage_first_copies", process_batch
    ).outputMode("update")


def count_daily_orders(warehouse: Warehouse, orders: DataFrame) -> DataStreamWriter:
    """Maintain order counts per day and status. Late orders update the counts for their order date."""
    table = warehouse.table(DAILY_ORDERS)
    counts_df = (
        orders.filter(F.isnotnull("order_date"))
        .groupBy(
            F.year("order_date").alias("year"),
            date_key("order_date").alias("date_sk"),
            "status",
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        require_same_stream(table, batch)
        upsert(table, batch_df, ["date_sk", "status"], batch)

    return build_foreach_batch_writer(
        counts_df, warehouse, "count_daily_orders", process_batch
    ).outputMode("update")
