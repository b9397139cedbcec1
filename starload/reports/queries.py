"""Reports on a folder of extracts, using a preview of the star schema that loading them would produce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.operators.calendar import date_series
from starload.plans.dimensions import product_members
from starload.reports import baskets, customers, estimates, sales
from starload.reports.star import PreviewStar
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse


def _star(spark: SparkSession, sf_dir: str) -> PreviewStar:
    return PreviewStar(Extracts(spark, sf_dir))


def sales_month_category_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report sales by quarter, month and category, with subtotals and a grand total."""
    return sales.month_category_rollup(_star(spark, sf_dir))


def sales_by_geography(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report quarterly sales by country and city, with each city's share of its country."""
    return sales.by_geography(_star(spark, sf_dir))


def sales_by_order_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split each month's revenue by order status, since the fact table counts cancelled orders as sales."""
    return sales.by_order_status(_star(spark, sf_dir))


def sales_daily_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report revenue for every day of the calendar, with running and week-on-week figures."""
    return sales.daily_calendar(_star(spark, sf_dir))


def top_products_per_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the ten best-selling products of each category by revenue."""
    return sales.top_products(_star(spark, sf_dir))


def line_price_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the prices charged for each product with its current list price."""
    return sales.price_variance(_star(spark, sf_dir))


def category_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how much historical revenue is reclassified when the next product merge overwrites category names."""
    extracts = Extracts(spark, sf_dir)
    current_products_df = product_members(
        extracts.read("shop_products"), extracts.read("shop_categories")
    )
    return sales.category_changes(
        PreviewStar(extracts), extracts.read("prior_dim_product"), current_products_df
    )


def customer_value_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise and rank the purchases of every customer, including those who bought nothing."""
    return customers.value_summary(_star(spark, sf_dir))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of first-time buyers over the rest of the year."""
    retention_df = customers.cohort_retention(_star(spark, sf_dir))
    return retention_df.withColumn("cohort", F.month("cohort")).withColumnRenamed(
        "cohort", "cohort_month"
    )


def customer_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild SCD Type 2 history from the weekly extracts, since the customer dimension overwrites old versions."""
    return customers.build_version_history(
        Extracts(spark, sf_dir).read("customer_batches")
    )


def orders_city_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each order with the customer's city as of the order date."""
    read = Extracts(spark, sf_dir).read
    return customers.city_as_of_order(
        read("shop_orders"), read("customer_batches"), read("prior_dim_customer")
    )


def product_pair_affinity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs that occur together in at least three orders, with confidence and lift."""
    return baskets.compute_pair_affinity(
        Extracts(spark, sf_dir).read("shop_order_items")
    )


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all product itemsets that occur in at least twenty orders, as candidates for bundles."""
    return baskets.find_frequent_itemsets(
        Extracts(spark, sf_dir).read("shop_order_items")
    )


def approx_monthly_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each category's distinct buyers per month and, as month 0, for the year."""
    return estimates.monthly_buyers(_star(spark, sf_dir))


def approx_rolling_buyers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store daily buyer sketches and use them to estimate distinct buyers over a trailing 28-day window."""
    summary_table = Warehouse.temporary(spark).table(estimates.DAILY_BUYERS)
    summary_table.replace(
        estimates.daily_buyers(Extracts(spark, sf_dir).read("shop_orders"))
    )
    return estimates.rolling_buyers(
        summary_table.read(), date_series(spark, model.FIRST_DAY, model.LAST_DAY)
    )


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value in each month."""
    return estimates.order_value_quantiles(_star(spark, sf_dir))
