"""Daily demand forecasting: shop-wide weekly seasonality multiplied by a per-category linear trend."""

from collections.abc import Callable, Mapping
from datetime import date, timedelta
from statistics import mean, median
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import in_date_range
from starload.sources.literal import literal_array
from starload.sources.scratch import materialize

# Days above this multiple of their weekday's median demand are treated as campaigns and excluded from training.
CAMPAIGN_FACTOR = 2.5


def aggregate_daily_demand(
    order_lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count order `lines` per `category_id` and `full_date` in the inclusive date range, omitting zero counts."""
    orders_in_range = orders.filter(in_date_range("order_date", start_date, end_date))
    return (
        order_lines.join(products.select("product_id", "category_id"), "product_id")
        .join(
            orders_in_range.select(
                "order_id", F.to_date("order_date").alias("full_date")
            ),
            "order_id",
        )
        .groupBy("category_id", "full_date")
        .agg(F.count("*").alias("lines"))
    )


class Seasonality(NamedTuple):
    """Seasonality statistics estimated from shop-wide daily totals and shared by all categories.

    `by_weekday` is the mean non-campaign total for each weekday, starting with Monday, and is used to
    weight each non-campaign day. `weight` is the sum of those weights. `centre` and `spread` are the
    weighted mean and weighted sum of squared deviations of the day offsets from the start date.
    """

    campaigns: list[date]
    by_weekday: list[float]
    weight: float
    centre: float
    spread: float


def fit_seasonality(
    daily_totals: Mapping[date, int], start_date: date, end_date: date
) -> Seasonality:
    """Estimate weekly seasonality over the inclusive date range. Days missing from `daily_totals` count as zero."""
    all_days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]

    def aggregate_by_weekday(
        statistic: Callable[[list[int]], float], days: list[date]
    ) -> list[float]:
        groups = (
            [day for day in days if day.weekday() == weekday] or days
            for weekday in range(7)
        )
        return [
            statistic([daily_totals.get(day, 0) for day in group]) for group in groups
        ]

    medians = aggregate_by_weekday(median, all_days)
    campaign_days = [
        day
        for day, total in daily_totals.items()
        if 0 < CAMPAIGN_FACTOR * medians[day.weekday()] < total
    ]
    non_campaign_days = [day for day in all_days if day not in campaign_days]
    weekday_means = aggregate_by_weekday(mean, non_campaign_days)

    weights = {
        (day - start_date).days: weekday_means[day.weekday()]
        for day in non_campaign_days
    }
    total_weight = sum(weights.values()) or 1.0
    mean_offset = (
        sum(weight * offset for offset, weight in weights.items()) / total_weight
    )
    sum_of_squares = sum(
        weight * (offset - mean_offset) ** 2 for offset, weight in weights.items()
    )
    return Seasonality(
        campaign_days,
        weekday_means,
        total_weight,
        mean_offset,
        max(sum_of_squares, 1.0),
    )


def forecast_demand(
    demand: DataFrame, train_start: date, train_end: date, horizon_days: int
) -> DataFrame:
    """Train on the inclusive date range and return `forecast_lines` and `actual_lines` for the next `horizon_days`.

    Only shop-wide daily totals are collected to the driver. Each category's level and slope come from a
    weighted least-squares fit that needs just two sums, to which zero-demand days contribute nothing.
    """
    demand = materialize(demand)
    train_df = demand.filter(F.col("full_date").between(train_start, train_end))
    seasonality = fit_seasonality(
        dict(train_df.groupBy("full_date").sum("lines").collect()),
        train_start,
        train_end,
    )

    centred_day = F.datediff("full_date", F.lit(train_start)) - seasonality.centre
    line_count = F.when(F.col("full_date").isin(seasonality.campaigns), 0).otherwise(
        F.col("lines")
    )
    trends = train_df.groupBy("category_id").agg(
        (F.sum(line_count) / seasonality.weight).alias("level"),
        (F.sum(line_count * centred_day) / seasonality.spread).alias("slope"),
    )
    forecast_date = F.explode(
        F.lit(
            [train_end + timedelta(days=offset + 1) for offset in range(horizon_days)]
        )
    )
    shop_demand = literal_array(seasonality.by_weekday, "double")[
        F.weekday("full_date")
    ]
    return (
        trends.withColumn("full_date", forecast_date)
        .join(demand, ["category_id", "full_date"], "left")
        .select(
            "category_id",
            "full_date",
            F.zeroifnull("lines").alias("actual_lines"),
            F.greatest(
                shop_demand * (F.col("level") + F.col("slope") * centred_day),
                F.lit(0.0),
            ).alias("forecast_lines"),
        )
    )
