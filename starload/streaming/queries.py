"""Queries that replay extracts through each streaming job in micro-batches, with a restart, and return the result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.trial import create_prior_warehouse, create_scratch_warehouse
from starload.session import settings
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse
from starload.streaming import customers, lines, orders, runs
from starload.streaming.replay import replay


def stream_fact_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append incoming order lines to the sales fact table instead of reloading it."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    job = partial(lines.append_facts, warehouse, orders=extracts.read("shop_orders"))
    replay(job, extracts.read("shop_order_items"))
    return warehouse.table(lines.LIVE_FACT_SALES).read()


def stream_line_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route incoming order lines to staging or quarantine, then aggregate both tables by verdict."""
    read = Extracts(spark, sf_dir).read
    warehouse = Warehouse.temporary(spark)
    job = partial(
        lines.validate_lines,
        warehouse,
        orders=read("shop_orders"),
        products=read("shop_products"),
    )
    replay(job, read("shop_order_items"))
    accepted_df = (
        warehouse.table(lines.ACCEPTED_LINES)
        .read()
        .withColumn("verdict", F.lit(lines.ACCEPTED))
    )
    all_lines_df = accepted_df.unionByName(
        warehouse.table(lines.QUARANTINED_LINES).read()
    )
    units = F.zeroifnull(F.sum("quantity"))
    return all_lines_df.groupBy("verdict").agg(
        F.count("*").alias("row_count"), units.alias("units")
    )


def stream_order_line_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a stream-stream join of order headers and order lines."""
    read = Extracts(spark, sf_dir).read
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(lines.join_orders_and_lines, warehouse),
        read("shop_orders"),
        read("shop_order_items"),
    )
    return warehouse.table(lines.JOINED_LINES).read()


def stream_order_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate redelivered order headers before staging so they do not fan out fact rows."""
    warehouse = Warehouse.temporary(spark)
    with settings(spark, orders.get_state_store_settings(spark, on_disk=True)):
        replay(
            partial(orders.stage_first_copies, warehouse),
            Extracts(spark, sf_dir).read("shop_orders"),
        )
    return warehouse.table(orders.STAGED_ORDERS).read()


def stream_daily_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain order counts per day and status, updating past days as late orders arrive."""
    warehouse = Warehouse.temporary(spark)
    with settings(spark, orders.get_state_store_settings(spark)):
        replay(
            partial(orders.count_daily_orders, warehouse),
            Extracts(spark, sf_dir).read("shop_orders"),
        )
    return warehouse.table(orders.DAILY_ORDERS).read().drop("year")


def stream_dim_customer_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert extract rows into the customer dimension. Late-arriving rows never overwrite newer ones."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_scratch_warehouse(extracts, "prior_dim_customer")
    replay(
        partial(customers.upsert_customers, warehouse),
        extracts.read("customer_batches"),
    )
    return (
        warehouse.table(customers.LIVE_DIM_CUSTOMER).read().drop("last_row_id", "shard")
    )


def stream_run_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the run log from out-of-order start and end events."""
    warehouse = Warehouse.temporary(spark)
    replay(
        partial(runs.maintain_run_log, warehouse),
        Extracts(spark, sf_dir).read("run_events"),
    )
    return warehouse.table(runs.LIVE_RUN_LOG).read().drop("end_month")
