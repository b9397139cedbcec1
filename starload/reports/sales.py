"""Sales reports by date, geography, order status and product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.money import MONEY_TYPE, money_or_zero, money_sum
from starload.operators.ordered import top_n_per_group
from starload.operators.summaries import with_share
from starload.reports.star import Star, PreviewStar


def month_category_rollup(star: Star) -> DataFrame:
    """Roll up sales by quarter, month and category. `grain` distinguishes subtotals from null categories.

    Each order is counted on exactly one row per group at every grain. This makes distinct order counts
    additive, so the rollup runs on a few hundred pre-aggregated rows instead of the fact rows.
    """
    # This grouping has nearly the cardinality of the fact table. A string aggregate makes Spark use a single
    # sort, which the window below reuses, instead of holding two hash tables per task on top of that sort.
    per_order = (
        star.sales("full_date", "category_name", "order_id", "quantity", "line_total")
        .withColumns({"quarter": F.quarter("full_date"), "month": F.month("full_date")})
        .withColumnRenamed("category_name", "category")
        .groupBy("order_id", "month", "quarter", "category")
        .agg(
            F.first("category").alias("category_name"),
            F.count("*").alias("fact_rows"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
    )
    # Each order now has at most one row per month and category, regardless of its line count.
    order_window = Window.partitionBy("order_id").orderBy("month")

    def is_first_occurrence(column: str) -> Column:
        return ~F.lag(column).over(order_window).eqNullSafe(F.col(column))

    order_flags = {
        "month": is_first_occurrence("month"),
        "quarter": is_first_occurrence("quarter"),
        "total": is_first_occurrence("order_id"),
    }
    category_totals = (
        per_order.withColumns(
            {f"{grain}_orders": flag for grain, flag in order_flags.items()}
        )
        .groupBy("quarter", "month", "category_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("fact_rows", "units", "revenue")),
            F.count("*").alias("category_orders"),
            *(
                F.count_if(f"{grain}_orders").alias(f"{grain}_orders")
                for grain in order_flags
            ),
        )
    )
    grains = ["category", *order_flags]
    level = F.bit_count(F.grouping_id())
    return (
        category_totals.rollup("quarter", "month", "category_name")
        .agg(
            F.lit(grains)[level].alias("grain"),
            F.sum("fact_rows").alias("fact_rows"),
            F.array(*(F.sum(f"{grain}_orders") for grain in grains))[level].alias(
                "order_count"
            ),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )
        .select(
            "grain",
            "quarter",
            "month",
            "category_name",
            "fact_rows",
            "order_count",
            "units",
            "revenue",
        )
    )


def by_geography(star: Star) -> DataFrame:
    """Aggregate sales by quarter, country and city, with each city's share of its country's revenue."""
    group_keys = ("quarter", "country_code", "city")
    city_totals = (
        star.sales(
            "full_date", "country_code", "city", "customer_id", "order_id", "line_total"
        )
        .withColumn("quarter", F.quarter("full_date"))
        .groupBy(*group_keys, "customer_id", "order_id")
        .agg(F.sum("line_total").alias("revenue"))
        .groupBy(*group_keys)
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("order_id").alias("order_count"),
            money_sum("revenue").alias("revenue"),
        )
    )
    return with_share(
        city_totals, "country_share", "revenue", ["quarter", "country_code"]
    )


def by_order_status(star: PreviewStar) -> DataFrame:
    """Aggregate sales by month and order status, with each status's share of monthly revenue."""
    sales = star.sales("full_date", "status", "order_id", "line_total")
    status_totals = sales.groupBy(F.month("full_date").alias("month"), "status").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count("*").alias("fact_rows"),
        money_sum("line_total").alias("revenue"),
    )
    return with_share(status_totals, "month_share", "revenue", ["month"])


def daily_calendar(star: Star) -> DataFrame:
    """Return revenue for every calendar day, with year-to-date, rolling 7-day and 7-day lag values per year."""
    by_day = star.sales("full_date", "line_total").groupBy("full_date")
    daily_totals = by_day.agg(
        F.count("*").alias("fact_rows"), F.sum("line_total").alias("revenue")
    )
    days = (
        star.days()
        .join(daily_totals, "full_date", "left")
        .select(
            "full_date",
            F.col("day_of_week").cast("int"),
            F.zeroifnull("fact_rows").alias("fact_rows"),
            money_or_zero("revenue").alias("revenue"),
        )
    )
    year_window = Window.partitionBy(F.year("full_date")).orderBy("full_date")
    return days.withColumns(
        {
            "revenue_to_date": F.sum("revenue").over(
                year_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "revenue_7_days": F.sum("revenue").over(year_window.rowsBetween(-6, 0)),
            "revenue_week_before": F.lag("revenue", 7).over(year_window),
        }
    )


def product_totals(star: Star, *attributes: str) -> DataFrame:
    """Return `fact_rows`, `units`, `revenue` and the given product attributes for each product with sales."""
    sales = star.sales("product_id", *attributes, "quantity", "line_total")
    return sales.groupBy("product_id", *attributes).agg(
        F.count("*").alias("fact_rows"),
        F.sum("quantity").alias("units"),
        money_sum("line_total").alias("revenue"),
    )


def top_products(star: Star, limit: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product ID."""
    totals = product_totals(star, "category_name")
    ranked = top_n_per_group(
        totals, ["category_name"], [F.desc("revenue"), "product_id"], limit
    )
    return ranked.select("category_name", "position", "product_id", "units", "revenue")


def price_variance(star: Star) -> DataFrame:
    """Compare the prices charged with the current list price for each product with sales."""
    unit_price = F.col("unit_price")
    list_price = F.col("list_price")
    sales = star.sales(
        "product_id", "list_price", "quantity", "unit_price", "line_total"
    )
    return sales.groupBy("product_id", "list_price").agg(
        F.sum("quantity").alias("units"),
        money_sum("line_total").alias("revenue"),
        (F.sum("line_total") - F.sum("quantity") * list_price)
        .cast(MONEY_TYPE)
        .alias("variance"),
        F.count_if(unit_price < list_price).alias("lines_below"),
        F.count_if(unit_price > list_price).alias("lines_above"),
        F.min(unit_price).alias("lowest_price"),
        F.max(unit_price).alias("highest_price"),
    )


def category_changes(
    star: Star, old_products: DataFrame, new_products: DataFrame
) -> DataFrame:
    """Summarize the products and historical revenue reclassified by upserting `new_products` into `old_products`."""
    old = old_products.select(
        "product_id", F.col("category_name").alias("old_category")
    )
    new = new_products.select(
        "product_id", F.col("category_name").alias("new_category")
    )
    reclassified = old.join(new, "product_id").filter(
        ~F.col("old_category").eqNullSafe(F.col("new_category"))
    )
    return (
        reclassified.join(product_totals(star), "product_id", "left")
        .groupBy("old_category", "new_category")
        .agg(
            F.count("*").alias("product_count"),
            F.zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
            money_sum("revenue").alias("revenue"),
        )
    )
