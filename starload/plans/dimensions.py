"""Customer and product dimension loads. Surrogate keys are immutable and members are never deleted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.shards import SHARD_COLUMN, compute_shard
from starload.functions.text import joined_labels
from starload.operators.constraints import null_rules, width_rules
from starload.operators.joins import denormalize
from starload.operators.merge import get_latest_rows, merge_dimension
from starload.operators.ordered import number_rows
from starload.schema import Field, TableSpec
from starload.sources.tables import Table, Warehouse

PLACEHOLDER_NAME = "Unknown"

DATED_DIM_CUSTOMER = model.DIM_CUSTOMER.extended(Field("last_batch_date", model.DATE))
REJECTED_BATCHES = TableSpec(
    "quarantine",
    "refused_batches",
    (
        Field("batch_date", model.DATE),
        Field("row_count", model.COUNT),
        Field("faults", model.TEXT),
    ),
)


def customer_members(customers: DataFrame) -> DataFrame:
    """Select the customer dimension's business key and attributes."""
    return customers.select("customer_id", *model.CUSTOMER_ATTRIBUTES)


def product_members(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Build dimension rows for all products, including inactive ones. Unmatched categories get a null name."""
    enriched_df = denormalize(products, categories, "category_id", ["category_name"])
    return enriched_df.select("product_id", *model.PRODUCT_ATTRIBUTES)


def merge_into(dimension: Table, members_df: DataFrame) -> int:
    """Upsert `members_df`. A duplicate key or missing required value raises and leaves the table unchanged.

    Any columns and partitioning added by a streaming load are preserved.
    """
    dimension = dimension.as_stored()
    key = dimension.spec.business_key
    merged_df = merge_dimension(dimension.read(), members_df, key).sortWithinPartitions(
        key
    )
    return dimension.replace(
        with_shard_column(merged_df, dimension), keys_after=dimension.last_key()
    )


def with_shard_column(members_df: DataFrame, dimension: Table) -> DataFrame:
    """Add the shard column if the dimension is partitioned."""
    return (
        members_df.withColumn(SHARD_COLUMN, compute_shard(dimension.spec.business_key))
        if dimension.spec.partition_by
        else members_df
    )


def load_dim_customer(warehouse: Warehouse, customers: DataFrame) -> int:
    """Upsert customers into the customer dimension and return its row count."""
    return merge_into(warehouse.table(model.DIM_CUSTOMER), customer_members(customers))


def load_dim_product(
    warehouse: Warehouse, products: DataFrame, categories: DataFrame
) -> int:
    """Upsert products and their category names into the product dimension and return its row count."""
    return merge_into(
        warehouse.table(model.DIM_PRODUCT), product_members(products, categories)
    )


def validate_batches(batches_df: DataFrame) -> DataFrame:
    """Return the `row_count` and violated dimension rules (`faults`) for each `batch_date` of customer extracts."""
    rules = null_rules(model.DIM_CUSTOMER) | width_rules(model.DIM_CUSTOMER)
    del rules["null_customer_sk"]
    per_customer_df = batches_df.groupBy("batch_date", "customer_id").agg(
        F.count("*").alias("row_count"),
        *(F.bool_or(is_violated).alias(name) for name, is_violated in rules.items())
    )
    violations = {name: F.bool_or(name) for name in rules}
    violations["repeated_customer_id"] = F.bool_or(
        F.isnotnull("customer_id") & (F.col("row_count") > 1)
    )
    return per_customer_df.groupBy("batch_date").agg(
        F.sum("row_count").alias("row_count"), joined_labels(violations).alias("faults")
    )


def replay_batches(warehouse: Warehouse, batches_df: DataFrame) -> int:
    """Backfill the customer dimension from a backlog of extracts. Invalid batches are recorded and rejected in full.

    Every merge overwrites all attributes, so a single merge of each customer's latest accepted row
    is equivalent to merging the batches sequentially.
    """
    rejected_table = warehouse.table(REJECTED_BATCHES)
    rejected_table.replace(validate_batches(batches_df).filter(F.col("faults") != ""))
    accepted_df = batches_df.join(
        rejected_table.read(), "batch_date", "left_anti"
    ).select(
        "customer_id",
        *model.CUSTOMER_ATTRIBUTES,
        F.col("batch_date").alias("last_batch_date")
    )
    return merge_into(
        warehouse.table(DATED_DIM_CUSTOMER),
        get_latest_rows(accepted_df, ["customer_id"], ["last_batch_date"]),
    )


def add_placeholders(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Insert a placeholder for each customer who has orders but no dimension row, and return those customers.

    When the late-arriving record is loaded, the regular merge updates the placeholder and keeps its surrogate key.
    """
    dimension = warehouse.table(model.DIM_CUSTOMER).as_stored()
    unmatched_df = (
        orders.filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.count("*").alias("order_rows"),
        )
        .join(dimension.read(), "customer_id", "left_anti")
    )
    placeholders_df = number_rows(
        unmatched_df, "customer_sk", ["customer_id"], after=dimension.last_key()
    ).select(
        "customer_id",
        "customer_sk",
        F.lit(PLACEHOLDER_NAME).alias("full_name"),
        "first_order_date",
        "order_rows",
    )
    dimension.append(
        with_shard_column(
            placeholders_df.select("customer_sk", "customer_id", "full_name"), dimension
        ),
        check_keys=False,
    )
    return placeholders_df
