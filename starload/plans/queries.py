"""Run each load on a directory of extracts in a scratch warehouse and return the stored results."""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.functions.money import MONEY_TYPE, money_or_zero, money_sum
from starload.operators.changes import summarize_changes, diff_rows
from starload.operators.constraints import ConstraintError
from starload.operators.joins import union_all, union_with_label
from starload.plans import (
    change_feed,
    dimensions,
    facts,
    feeds,
    intake,
    provision,
    rule_trials,
)
from starload.plans.star import (
    STAGE_JOB,
    LoadOptions,
    Shop,
    load_dimensions,
    load_star,
    refresh,
)
from starload.plans.trial import create_prior_warehouse, create_scratch_warehouse
from starload.reports.star import StoredStar
from starload.runlog.log import RunLog
from starload.schema import TableSpec
from starload.session import run_concurrently
from starload.sources.extracts import Extracts
from starload.sources.jdbc import session_database
from starload.sources.literal import literal_rows
from starload.sources.scratch import materialize
from starload.sources.tables import Warehouse

IDENTIFIED_BATCH_ROWS = """
    SELECT country_code, city, email, full_name, customer_id
    FROM {customer_batches}
    WHERE customer_id IS NOT NULL
"""
FEED_RECEIVED_AT = datetime(2027, 1, 6)


def warehouse_setup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Provision the same warehouse twice and return the column and row counts of its 16 tables."""
    config = Extracts(spark, sf_dir).read("copy_config")
    warehouse = Warehouse.temporary(spark)
    provision.reset_warehouse(warehouse, config)
    provision.reset_warehouse(warehouse, config)
    return provision.get_table_stats(warehouse)


def source_constrained_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the five source tables with constraints enforced and return each rejected row with its reason."""
    warehouse = Warehouse.temporary(spark)
    intake.load_constrained(Extracts(spark, sf_dir), warehouse)
    return (
        warehouse.table(intake.REJECTED_ROWS)
        .read()
        .select("table_name", "row_key", "reason")
    )


def stage_truncation_policy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the product feed in logged runs with and without truncation to show which rows each policy accepts."""
    return rule_trials.run_truncation_scenarios(
        Warehouse.temporary(spark), Extracts(spark, sf_dir).read("product_feed")
    )


def table_append_constrained(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append customers with length checks and lines with foreign key checks, rejecting or quarantining violations."""
    read = Extracts(spark, sf_dir).read
    warehouse = Warehouse.temporary(
        spark, enforce_widths=True, enforce_foreign_keys=True
    )

    def run_scenarios(spec: TableSpec, extract_name: str) -> DataFrame:
        for key, parent in spec.foreign_keys.items():
            warehouse.table(parent).replace(read(f"shop_{parent.name}").select(key))
        return rule_trials.run_append_scenarios(
            warehouse.table(spec), read(extract_name)
        )

    loads = (rule_trials.NARROW_CUSTOMERS, "customer_batches"), (
        rule_trials.LINKED_LINES,
        "shop_order_items",
    )
    reports = run_concurrently(spark, [partial(run_scenarios, *load) for load in loads])
    return union_with_label(
        "table_name", {spec.name: report for (spec, _), report in zip(loads, reports)}
    )


def feed_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cast and stage the product feed, then return all rows with the quarantined ones flagged."""
    warehouse = Warehouse.temporary(spark)
    feeds.stage_feed(warehouse, Extracts(spark, sf_dir).read("product_feed"))
    staged = (
        warehouse.table(feeds.TYPED_FEED)
        .read()
        .withColumn("invalid_columns", F.lit(""))
    )
    return staged.unionByName(warehouse.table(feeds.INVALID_FEED).read())


def feed_conversion_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the feed values that staging would round or truncate, to help decide whether to allow truncation."""
    return feeds.find_conversion_losses(Extracts(spark, sf_dir).read("product_feed"))


def product_append_defaults(
    spark: SparkSession, sf_dir: str, now: datetime = FEED_RECEIVED_AT
) -> DataFrame:
    """Append valid feed rows to the product table, generating keys and applying defaults."""
    extracts = Extracts(spark, sf_dir)
    products = create_scratch_warehouse(extracts, "shop_products").table(model.PRODUCTS)
    feeds.append_new_products(
        products, extracts.read("product_feed"), extracts.read("shop_categories"), now
    )
    return products.read()


def dim_customer_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the current customers into the customer dimension."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_scratch_warehouse(extracts, "prior_dim_customer")
    dimensions.load_dim_customer(warehouse, extracts.read("shop_customers"))
    return warehouse.table(model.DIM_CUSTOMER).read()


def dim_product_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the current products, with their category names, into the product dimension."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_scratch_warehouse(extracts, "prior_dim_product")
    dimensions.load_dim_product(
        warehouse, extracts.read("shop_products"), extracts.read("shop_categories")
    )
    return warehouse.table(model.DIM_PRODUCT).read()


def customer_batch_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the weekly batches into the customer dimension, skipping invalid batches entirely."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_scratch_warehouse(extracts, "prior_dim_customer")
    dimensions.replay_batches(warehouse, extracts.read("customer_batches"))
    return warehouse.table(dimensions.DATED_DIM_CUSTOMER).read()


def late_customer_placeholders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add a placeholder dimension row for each late-arriving customer referenced by an order."""
    extracts = Extracts(spark, sf_dir)
    return dimensions.add_placeholders(
        create_scratch_warehouse(extracts, "prior_dim_customer"),
        extracts.read("shop_orders"),
    )


def calendar_cover_orders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the date dimension to every year that has orders and count the order rows per date."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_scratch_warehouse(extracts, with_calendar=True)
    orders_by_date = extracts.read("shop_orders").groupBy(
        F.to_date("order_date").alias("full_date")
    )
    daily_counts = materialize(orders_by_date.agg(F.count("*").alias("order_rows")))
    provision.cover_years(warehouse, daily_counts)
    dim_date = warehouse.table(model.DIM_DATE).read()
    return dim_date.join(daily_counts, "full_date", "left").select(
        *dim_date.columns,
        (~F.col("full_date").between(model.FIRST_DAY, model.LAST_DAY)).alias("added"),
        F.zeroifnull("order_rows").alias("order_rows"),
    )


def _candidates(warehouse: Warehouse, extracts: Extracts) -> DataFrame:
    return facts.build_fact_candidates(
        warehouse, extracts.read("shop_order_items"), extracts.read("shop_orders")
    )


def fact_sales_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the sales fact table against the prior dimensions, quarantining lines whose total cannot be stored."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    facts.load_fact(warehouse, _candidates(warehouse, extracts))
    return warehouse.table(model.FACT_SALES).read()


def fact_reload_guarded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the fact table atomically, first with valid lines and then with all lines, and report both attempts."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    candidates = _candidates(warehouse, extracts)

    def try_reload(attempt: int, input_df: DataFrame) -> DataFrame:
        try:
            input_count, invalid_count = (
                facts.load_fact_strictly(warehouse, input_df),
                0,
            )
        except ConstraintError as error:
            input_count, invalid_count = (
                error.offered_rows,
                error.violations["null_line_total"],
            )
        fact_df = warehouse.table(model.FACT_SALES).read()
        return fact_df.agg(
            F.lit(attempt).alias("attempt"),
            F.lit(input_count).cast("bigint").alias("offered_rows"),
            F.lit(invalid_count).cast("bigint").alias("violating_rows"),
            F.lit(invalid_count == 0).alias("committed"),
            F.count("*").alias("rows_after"),
            money_sum("line_total").alias("total_after"),
        )

    return try_reload(1, candidates.filter(F.isnotnull("line_total"))).unionByName(
        try_reload(2, candidates)
    )


def fact_backfill_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the partitioned fact table, merge the dimensions, then backfill only the days with newly matched lines."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    fact = warehouse.table(facts.DAILY_FACT_SALES)
    facts.load_fact(warehouse, _candidates(warehouse, extracts), by_day=True)
    before = fact.read().groupBy("date_sk").agg(F.count("*").alias("rows_before"))
    load_dimensions(warehouse, Shop.extracted(extracts))
    rewritten_date_keys = facts.backfill_days(
        warehouse, _candidates(warehouse, extracts)
    )
    after = (
        fact.read()
        .groupBy("date_sk")
        .agg(F.count("*").alias("rows"), F.sum("line_total").alias("revenue"))
    )
    return after.join(before, "date_sk", "left").select(
        "date_sk",
        F.zeroifnull("rows_before").alias("rows_before"),
        F.col("rows").alias("rows_after"),
        F.col("revenue").cast(MONEY_TYPE).alias("revenue_after"),
        F.col("date_sk").isin(rewritten_date_keys).alias("rewritten"),
    )


def fact_correct_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the partitioned fact table, then apply a later extract, overwriting only the partitions that changed."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    fact = warehouse.table(facts.DAILY_FACT_SALES)
    load_star(warehouse, Shop.extracted(extracts), LoadOptions(by_day=True))
    before = fact.read().drop("sale_sk")
    candidates = facts.build_fact_candidates(
        warehouse, extracts.read("later_order_items"), extracts.read("later_orders")
    )
    is_rewritten = F.col("date_sk").isin(facts.correct_days(warehouse, candidates))
    after = fact.read().drop("sale_sk")
    changes = summarize_changes(
        diff_rows(before.filter(is_rewritten), after.filter(is_rewritten)), "date_sk"
    )
    totals = after.groupBy("date_sk").agg(
        F.count("*").alias("rows_after"), F.sum("line_total").alias("revenue")
    )
    daily_stats = totals.join(changes, "date_sk", "full").fillna(
        0, ["rows_after", "rows_removed", "rows_added"]
    )
    return daily_stats.select(
        "date_sk",
        (F.col("rows_after") + F.col("rows_removed") - F.col("rows_added")).alias(
            "rows_before"
        ),
        "rows_removed",
        "rows_added",
        "rows_after",
        money_or_zero("revenue").alias("revenue_after"),
        is_rewritten.alias("rewritten"),
    )


def extract_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the changes between two full extracts of orders and order lines, and list the affected keys."""
    read = Extracts(spark, sf_dir).read
    warehouse = Warehouse.temporary(spark)
    tables = {
        f"shop_{spec.name}": later_name
        for later_name, spec in model.LATER_EXTRACTS.items()
    }

    def capture_changes(earlier_name: str, later_name: str) -> DataFrame:
        spec = model.EXTRACTS[earlier_name]
        feed = change_feed.store_changes(
            warehouse, spec, read(earlier_name), read(later_name)
        )
        return change_feed.classify_key_changes(
            read(earlier_name), feed, spec.primary_key
        )

    key_changes = run_concurrently(
        spark, [partial(capture_changes, *names) for names in tables.items()]
    )
    return union_with_label("table_name", dict(zip(tables, key_changes)))


def warehouse_load_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge both dimensions, reload the fact table, and return every fact row joined to its three dimensions."""
    extracts = Extracts(spark, sf_dir)
    warehouse = create_prior_warehouse(extracts)
    load_star(warehouse, Shop.extracted(extracts))
    customer_columns = ("customer_id", "full_name", "city")
    line_columns = (
        "product_id",
        "category_name",
        "quantity",
        "unit_price",
        "line_total",
    )
    return StoredStar(warehouse).sales(
        "full_date", "order_id", *customer_columns, *line_columns
    )


def source_to_star(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a warehouse from scratch, with logged staging, and return the daily control totals."""
    warehouse = Warehouse.temporary(spark)
    refresh(Extracts(spark, sf_dir), warehouse, str(uuid4()))
    return StoredStar(warehouse).control_totals()
