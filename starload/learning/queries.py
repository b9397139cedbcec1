"""Queries that run each model on a directory of extracts, training on earlier data and scoring later data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.functions.dates import timestamp_ntz_literal
from starload.learning.cancellation import (
    predict_cancellation_risk,
    build_order_features,
)
from starload.learning.categories import suggest_categories
from starload.learning.forecast import aggregate_daily_demand, forecast_demand
from starload.learning.recommend import get_distinct_purchases, recommend
from starload.learning.segments import segment_customers
from starload.operators.joins import with_match_flag
from starload.reports.star import PreviewStar
from starload.sources.extracts import Extracts

# Exclusive end date of each model's training period.
DEMAND_CUTOFF = date(2026, 12, 1)
ORDER_CUTOFF = date(2026, 11, 1)
PRODUCT_CUTOFF = date(2026, 7, 1)


def customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the year's buyers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        PreviewStar(Extracts(spark, sf_dir)), today=model.LAST_DAY + timedelta(days=1)
    )


def category_demand_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each category's daily order lines for December from the earlier months, alongside the actuals."""
    read = Extracts(spark, sf_dir).read
    tables = (read("shop_order_items"), read("shop_orders"), read("shop_products"))
    train_end = DEMAND_CUTOFF - timedelta(days=1)
    demand = aggregate_daily_demand(*tables, model.FIRST_DAY, model.LAST_DAY)
    return forecast_demand(
        demand, model.FIRST_DAY, train_end, (model.LAST_DAY - train_end).days
    )


def order_cancellation_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict cancellation risk for orders from November onwards, training on earlier orders."""
    read = Extracts(spark, sf_dir).read
    features = build_order_features(
        read("shop_orders"), read("shop_order_items"), read("shop_customers")
    )
    return predict_cancellation_risk(features, ORDER_CUTOFF)


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on purchases before November."""
    read = Extracts(spark, sf_dir).read
    train_orders = read("shop_orders").filter(
        F.col("order_date") < timestamp_ntz_literal(ORDER_CUTOFF)
    )
    return recommend(get_distinct_purchases(read("shop_order_items"), train_orders))


def product_category_suggest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a category for each product that is new or has no known category, based on its name."""
    read = Extracts(spark, sf_dir).read
    products = with_match_flag(
        read("shop_products"), read("shop_categories"), "category_id", "is_known"
    )
    is_train = F.col("is_known") & (
        F.col("created_at") < timestamp_ntz_literal(PRODUCT_CUTOFF)
    )
    predictions = suggest_categories(
        products.filter(is_train), products.filter(~is_train)
    )
    known_category_id = F.when(F.col("is_known"), F.col("category_id"))
    return predictions.select(
        "product_id",
        known_category_id.alias("known_category_id"),
        "suggested_category_id",
    )
