"""Streaming jobs for order lines. Joins run inside each micro-batch, where AQE can handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload import model
from starload.functions.money import line_total
from starload.functions.shards import SHARD_COLUMN, compute_shard
from starload.functions.text import first_label
from starload.operators.constraints import any_of, check_rules, null_rules
from starload.operators.joins import with_match_flag, prepare_for_skew_join
from starload.plans.facts import resolve_line_keys, resolve_order_keys
from starload.schema import Field, TableSpec
from starload.session import run_concurrently
from starload.sources.scratch import materialize
from starload.sources.tables import MicroBatch, Table, Warehouse
from starload.streaming.sinks import build_foreach_batch_writer, read_matching_rows

ACCEPTED = "accepted"

LIVE_FACT_SALES = TableSpec(
    "warehouse",
    "live_fact_sales",
    (Field("order_item_id", model.ID), *model.FACT_SALES.fields[1:]),
)
ACCEPTED_LINES = TableSpec.unconstrained(
    "staging", "order_items", model.ORDER_ITEMS.schema
)
QUARANTINED_LINES = ACCEPTED_LINES.extended(
    Field("verdict", model.TEXT), namespace="quarantine"
)
JOINED_LINES = TableSpec(
    "staging",
    "joined_lines",
    (
        Field("order_item_id", model.ID),
        Field("order_id", model.ID),
        Field("product_id", model.ID),
        Field("customer_id", model.ID),
        Field("order_date", model.TIMESTAMP_NTZ),
        Field("line_total", model.LINE_TOTAL),
    ),
)
JOIN_ARRIVALS = JOINED_LINES.extended(
    Field("is_line", model.BOOLEAN),
    Field("batch", model.TEXT),
    Field(SHARD_COLUMN, model.INT),
    name="join_arrivals",
    partition_by=SHARD_COLUMN,
)


def standing_orders(orders: DataFrame) -> Table:
    """Write static orders to a temporary table, sharded by order ID range, for micro-batch lookups."""
    sharded_df = orders.filter(F.isnotnull("order_id")).withColumn(
        SHARD_COLUMN, compute_shard("order_id")
    )
    spec = TableSpec.unconstrained("lookup", "orders", sharded_df.schema).extended(
        partition_by=SHARD_COLUMN
    )
    table = Warehouse.temporary(orders.sparkSession).table(spec)
    table.replace(sharded_df)
    return table


def append_facts(
    warehouse: Warehouse, lines: DataFrame, orders: DataFrame
) -> DataStreamWriter:
    """Append fact rows for incoming lines, and quarantine those whose total cannot be stored.

    Keys for the static `orders` are resolved once, and each micro-batch reads only the shards for its orders.
    """
    fact_table = warehouse.table(LIVE_FACT_SALES)
    order_lookup = standing_orders(resolve_order_keys(warehouse, orders))

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        facts_df = resolve_line_keys(
            warehouse, batch_df, read_matching_rows(order_lookup, batch_df, "order_id")
        )
        fact_table.append(facts_df, quarantine=True, batch=batch)

    return build_foreach_batch_writer(lines, warehouse, "append_facts", process_batch)


def validate_lines(
    warehouse: Warehouse, lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataStreamWriter:
    """Append lines that satisfy the source constraints to staging, and quarantine the rest with a `verdict`."""
    staging_table = warehouse.table(ACCEPTED_LINES)
    quarantine_table = warehouse.table(QUARANTINED_LINES)
    order_lookup = standing_orders(orders.select("order_id").distinct())
    verdict = first_label(
        {
            "null_value": any_of(null_rules(model.ORDER_ITEMS).values()),
            **check_rules(model.ORDER_ITEMS),
            "unknown_order": ~F.col("has_order"),
            "unknown_product": ~F.col("has_product"),
            ACCEPTED: F.lit(True),
        }
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        flagged_df = with_match_flag(
            batch_df,
            prepare_for_skew_join(
                read_matching_rows(order_lookup, batch_df, "order_id")
            ),
            "order_id",
            "has_order",
        )
        flagged_df = with_match_flag(flagged_df, products, "product_id", "has_product")
        validated_df = materialize(
            flagged_df.select(*batch_df.columns, verdict.alias("verdict"))
        )
        writes = (
            lambda: staging_table.append(
                validated_df.filter(F.col("verdict") == ACCEPTED).drop("verdict"),
                batch=batch,
            ),
            lambda: quarantine_table.append(
                validated_df.filter(F.col("verdict") != ACCEPTED), batch=batch
            ),
        )
        run_concurrently(warehouse.spark, writes)

    return build_foreach_batch_writer(lines, warehouse, "validate_lines", process_batch)


def join_orders_and_lines(
    warehouse: Warehouse, orders: DataFrame, lines: DataFrame
) -> DataStreamWriter:
    """Join the order header and order line streams, regardless of arrival order or delay.

    Both sides must be retained indefinitely, so they are stored in a table rather than in join state, where
    a hot order ID would overload one partition. Each micro-batch joins its lines to all headers and its
    headers to earlier lines, reading only the shards for its orders.
    """
    arrivals_table = warehouse.table(JOIN_ARRIVALS)
    joined_table = warehouse.table(JOINED_LINES)
    header_columns = ("order_id", "customer_id", "order_date")
    line_columns = ("order_id", "order_item_id", "product_id", "line_total")
    priced_df = lines.withColumn("line_total", line_total()).select(
        *line_columns, F.lit(True).alias("is_line")
    )
    union_df = priced_df.unionByName(
        orders.select(*header_columns, F.lit(False).alias("is_line")),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        batch_label = F.lit(f"{batch.stream}/{batch.number}")
        arrivals_table.append(
            batch_df.withColumns(
                {"batch": batch_label, SHARD_COLUMN: compute_shard("order_id")}
            ),
            batch=batch,
        )
        matched_df = materialize(
            read_matching_rows(arrivals_table, batch_df, "order_id")
        )
        all_lines_df = matched_df.filter("is_line")
        all_headers_df = matched_df.filter("NOT is_line")
        is_new = F.col("batch") == batch_label

        def join_headers(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
            return lines_df.select(*line_columns).join(
                headers_df.select(*header_columns), "order_id"
            )

        new_lines_df = join_headers(all_lines_df.filter(is_new), all_headers_df)
        joined_table.append(
            new_lines_df.unionByName(
                join_headers(
                    all_lines_df.filter(~is_new), all_headers_df.filter(is_new)
                )
            ),
            batch=batch,
        )

    return build_foreach_batch_writer(
        union_df.filter(F.isnotnull("order_id")),
        warehouse,
        "join_orders_and_lines",
        process_batch,
    )
