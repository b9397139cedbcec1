"""Customer reports: value, cohort retention and the attribute history that the dimension overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.money import money_or_zero, money_sum
from starload.model import CUSTOMER_ATTRIBUTES
from starload.operators.history import join_as_of, build_scd2_history
from starload.operators.joins import union_with_label
from starload.operators.merge import get_latest_rows
from starload.operators.ordered import rank_descending
from starload.reports.star import Star


def customer_totals(star: Star) -> DataFrame:
    """Return order count, product count, revenue and first and last purchase date for each customer with sales."""
    sales_df = star.sales(
        "customer_id", "order_id", "product_id", "full_date", "line_total"
    )
    return sales_df.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("product_id").alias("product_count"),
        money_sum("line_total").alias("revenue"),
        F.min("full_date").alias("first_day"),
        F.max("full_date").alias("last_day"),
    )


def value_summary(star: Star) -> DataFrame:
    """Return totals for every customer in the dimension, even without sales, ranked by revenue. Ties share a rank."""
    totals_df = (
        star.customers()
        .select("customer_id")
        .join(customer_totals(star), "customer_id", "left")
        .fillna(0, ["order_count", "product_count"])
        .withColumn("revenue", money_or_zero("revenue"))
    )
    return rank_descending(totals_df, "revenue_rank", "revenue", "customer_id")


def cohort_retention(star: Star) -> DataFrame:
    """Compute monthly active customers, retention and revenue per `cohort` (the month of first purchase).

    Sales are first aggregated to one row per customer and month, so both windows have at most one
    row per month in each partition.
    """
    sales_df = star.sales("customer_id", "full_date", "line_total")
    monthly_df = sales_df.groupBy(
        "customer_id", F.trunc("full_date", "month").alias("month")
    ).agg(F.sum("line_total").alias("revenue"))
    months_since = (
        (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    )
    cohort_activity_df = (
        monthly_df.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity_df.select(
        "cohort",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def _daily_snapshots(batches_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each customer in each batch."""
    non_null_df = batches_df.filter(F.isnotnull("customer_id")).select(
        "customer_id", "batch_date", "row_id", *columns
    )
    return get_latest_rows(non_null_df, ["customer_id", "batch_date"], ["row_id"]).drop(
        "row_id"
    )


def build_version_history(batches_df: DataFrame) -> DataFrame:
    """Rebuild the SCD Type 2 customer history from the extracts. Rows with a null id or name are ignored."""
    snapshots_df = _daily_snapshots(
        batches_df.filter(F.isnotnull("full_name")), *CUSTOMER_ATTRIBUTES
    )
    return build_scd2_history(
        snapshots_df, "customer_id", "batch_date", CUSTOMER_ATTRIBUTES
    )


def city_as_of_order(
    orders: DataFrame, batches_df: DataFrame, prior_dim_df: DataFrame
) -> DataFrame:
    """Look up the customer's city as of each order date in the extracts, falling back to the prior dimension."""
    prior_df = prior_dim_df.select(
        "customer_id", F.lit(None).cast("date").alias("batch_date"), "city"
    )
    snapshots_df = union_with_label(
        "city_source",
        {"batch": _daily_snapshots(batches_df, "city"), "prior": prior_df},
    )
    valid_orders_df = orders.select("order_id", "customer_id", "order_date").filter(
        F.isnotnull("customer_id") & F.isnotnull("order_date")
    )
    joined_df = join_as_of(
        valid_orders_df,
        F.to_date("order_date"),
        snapshots_df,
        "customer_id",
        "batch_date",
    )
    return joined_df.select(
        *valid_orders_df.columns,
        "city",
        F.coalesce("city_source", F.lit("none")).alias("city_source")
    )
