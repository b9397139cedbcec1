"""Data quality checks on a folder of extracts, using the constraints declared in the table specs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.operators import constraints
from starload.operators.joins import with_match_flag, union_all, union_with_label
from starload.operators.merge import classify_merge_actions
from starload.operators.summaries import profile_columns, count_table_rows
from starload.plans.dimensions import validate_batches, product_members
from starload.quality import screens
from starload.quality.duplicates import find_duplicate_groups
from starload.quality.scorecard import build_scorecard
from starload.reports.star import PreviewStar
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse

_EXTRACT_BY_TABLE = {spec.name: name for name, spec in model.SHOP_EXTRACTS.items()}


def table_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows of the shop's tables and of the prior dimensions."""
    read = Extracts(spark, sf_dir).read
    return count_table_rows(
        {name: read(name) for name in model.SHOP_EXTRACTS | model.PRIOR_EXTRACTS}
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and text lengths of every column of the shop's tables."""
    read = Extracts(spark, sf_dir).read
    return union_with_label(
        "table_name",
        {name: profile_columns(read(name)) for name in model.SHOP_EXTRACTS},
    )


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find nulls in the required columns of orders, order lines and customer extracts."""
    read = Extracts(spark, sf_dir).read

    def find_null_violations(name: str) -> DataFrame:
        spec = model.EXTRACTS[name]
        return constraints.find_missing_values(
            read(name), spec.columns[0], spec.required
        )

    extract_names = ("shop_orders", "shop_order_items", "customer_batches")
    return union_with_label(
        "table_name", {name: find_null_violations(name) for name in extract_names}
    )


def check_text_widths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find strings in the raw feeds that exceed the target column's maximum length."""
    read = Extracts(spark, sf_dir).read

    def find_width_violations(name: str) -> DataFrame:
        spec = model.EXTRACTS[name]
        return constraints.find_overlong_values(
            read(name), spec.columns[0], spec.widths
        )

    return union_with_label(
        "table_name",
        {
            name: find_width_violations(name)
            for name in ("customer_batches", "product_feed")
        },
    )


def check_primary_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in orders and order lines. Multiple distinct rows indicate a conflict."""
    read = Extracts(spark, sf_dir).read

    def find_key_violations(name: str) -> DataFrame:
        spec = model.EXTRACTS[name]
        key_counts_df = constraints.count_rows_per_key(
            read(name), [spec.primary_key], spec.columns
        )
        key_counts_df = key_counts_df.withColumnRenamed(spec.primary_key, "key_value")
        return key_counts_df.filter(F.isnull("key_value") | (F.col("row_count") > 1))

    return union_with_label(
        "table_name",
        {
            name: find_key_violations(name)
            for name in ("shop_orders", "shop_order_items")
        },
    )


def check_unique_business_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate customer ids within an extract, which would make its merge fail."""
    read = Extracts(spark, sf_dir).read
    non_null_df = read("customer_batches").filter(F.isnotnull("customer_id"))
    key_counts_df = constraints.count_rows_per_key(
        non_null_df, ["batch_date", "customer_id"], model.CUSTOMER_ATTRIBUTES
    )
    duplicates_df = key_counts_df.filter(F.col("row_count") > 1).withColumnRenamed(
        "distinct_rows", "version_count"
    )
    flagged_df = with_match_flag(
        duplicates_df, read("prior_dim_customer"), "customer_id", "in_dimension"
    )
    return flagged_df.select(*duplicates_df.columns, "in_dimension")


def check_foreign_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the values of the shop's four foreign keys that have no parent row."""
    read = Extracts(spark, sf_dir).read
    return union_all(
        constraints.find_orphan_keys(
            read(name), read(_EXTRACT_BY_TABLE[parent.name]), column
        ).select(
            F.lit(name).alias("child_table"),
            F.lit(column).alias("child_column"),
            F.col(column).alias("missing_key"),
            "row_count",
        )
        for name, spec in model.SHOP_EXTRACTS.items()
        for column, parent in spec.foreign_keys.items()
    )


def check_order_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find orders with an invalid status, suggesting a valid one if only case or padding differs."""
    violations_df = constraints.find_check_violations(
        Extracts(spark, sf_dir).read("shop_orders"), model.ORDERS, "status"
    )
    normalized_status = F.upper(F.trim("status"))
    likely_status = F.when(
        normalized_status.isin(*model.ORDER_STATUSES), normalized_status
    )
    return violations_df.select(
        "order_id", "status", likely_status.alias("likely_status")
    )


def check_positive_quantity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find order lines whose quantity is zero or negative."""
    return constraints.find_check_violations(
        Extracts(spark, sf_dir).read("shop_order_items"), model.ORDER_ITEMS, "quantity"
    )


def customer_merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show what the next merge would do to each customer, without writing anything."""
    read = Extracts(spark, sf_dir).read
    target_df = read("prior_dim_customer")
    source_df = read("shop_customers")
    return classify_merge_actions(
        target_df, source_df, "customer_id", "customer_sk", model.CUSTOMER_ATTRIBUTES
    )


def product_merge_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show what the next merge would do to each product, without writing anything."""
    read = Extracts(spark, sf_dir).read
    source_df = product_members(read("shop_products"), read("shop_categories"))
    return classify_merge_actions(
        read("prior_dim_product"),
        source_df,
        "product_id",
        "product_sk",
        model.PRODUCT_ATTRIBUTES,
    )


def customer_batch_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the weekly customer extracts with any validation errors that would make a replay reject them."""
    return validate_batches(Extracts(spark, sf_dir).read("customer_batches"))


def constraint_scorecard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that violate each declared constraint of the shop's tables."""
    read = Extracts(spark, sf_dir).read
    return build_scorecard(
        model.SOURCE_TABLES, lambda spec: read(_EXTRACT_BY_TABLE[spec.name])
    )


def customer_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group customer records that share an email, or a name and city, before they become separate dimension rows."""
    return find_duplicate_groups(Extracts(spark, sf_dir).read("shop_customers"))


def _load_inputs(
    extracts: Extracts,
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    star = PreviewStar(extracts)
    return (
        extracts.read("shop_order_items"),
        extracts.read("shop_orders"),
        star.ids("customer"),
        star.ids("product"),
    )


def approx_hot_join_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the product, order and customer ids that make up at least 1% of a join key column in the fact load."""
    read = Extracts(spark, sf_dir).read
    hot_keys_by_column = {
        f"{name}.{column}": screens.hot_keys(read(name), column)
        for name in ("shop_order_items", "shop_orders")
        for column in model.EXTRACTS[name].foreign_keys
    }
    return union_with_label("join_column", hot_keys_by_column)


def approx_orphan_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a Bloom filter of the known order ids and use it to find orders that have lines but no header."""
    read = Extracts(spark, sf_dir).read
    filter_table = Warehouse.temporary(spark).table(screens.ORDER_ID_FILTER)
    screens.store_bloom_filter(filter_table, read("shop_orders"), "order_id")
    return screens.find_missing_keys(
        read("shop_order_items"), "order_id", filter_table
    ).toDF("order_id", "line_rows")
