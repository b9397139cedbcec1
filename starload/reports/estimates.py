"""Non-additive metrics, estimated from fixed-size mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from starload import model
from starload.functions.money import MONEY_TYPE
from starload.reports.star import Star
from starload.schema import Field, TableSpec
from starload.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8% in at most 16 KB per HyperLogLog (HLL) sketch.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
WHOLE_YEAR = 0

DAILY_BUYERS = TableSpec(
    "summary",
    "daily_buyers",
    (
        Field("full_date", model.DATE),
        Field("order_rows", model.COUNT),
        Field("buyer_sketch", BinaryType()),
    ),
)


def monthly_buyers(star: Star) -> DataFrame:
    """Estimate distinct buyers per category and month. Month 0 covers all months by merging their sketches."""
    sales_df = star.sales("category_name", "full_date", "customer_id")
    monthly_df = sales_df.groupBy(
        "category_name", F.month("full_date").alias("month")
    ).agg(
        F.count("*").alias("fact_rows"),
        F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly_df.withColumn("month", F.explode(F.array("month", F.lit(WHOLE_YEAR))))
        .groupBy("category_name", "month")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Build the `DAILY_BUYERS` rows: an order row count and an HLL sketch of customer ids per day."""
    return (
        orders.filter(F.isnotnull("customer_id") & F.isnotnull("order_date"))
        .groupBy(F.to_date("order_date").alias("full_date"))
        .agg(
            F.count("*").alias("order_rows"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyer_sketch"),
        )
    )


def rolling_buyers(
    daily_summary_df: DataFrame, dates_df: DataFrame, window_days: int = 28
) -> DataFrame:
    """Count order rows and estimate distinct buyers in each date's trailing window, using only daily summaries."""
    rolling_df = (
        daily_summary_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("full_date", "age").alias("full_date"))
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("buyer_sketch")).alias("buyers"),
        )
    )
    return dates_df.select("full_date").join(rolling_df, "full_date", "left").fillna(0)


def order_value_quantiles(
    star: Star, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Return each month's order count and the approximate order value at each named percentile."""
    sales_df = star.sales("full_date", "order_id", "line_total")
    by_order = sales_df.groupBy(F.month("full_date").alias("month"), "order_id")
    values_df = materialize(
        by_order.agg(F.sum("line_total").alias("value")).drop("order_id")
    )
    value_as_double = F.col("value").cast("double")
    quantiles_df = values_df.groupBy("month").agg(
        F.percentile_approx(
            value_as_double, list(percentiles.values()), QUANTILE_ACCURACY
        ).alias("marks")
    )
    # The sketch stores doubles, which lose cent precision on very large amounts, so the twelve rows
    # of monthly quantiles are joined back to recover the exact decimal values.
    exact_values = [
        F.min(F.when(value_as_double == F.col("marks")[index], F.col("value")))
        .cast(MONEY_TYPE)
        .alias(name)
        for index, name in enumerate(percentiles)
    ]
    return (
        values_df.join(F.broadcast(quantiles_df), "month")
        .groupBy("month")
        .agg(F.count("*").alias("order_count"), *exact_values)
    )
