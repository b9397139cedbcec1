"""Tests for model quality on held-out sample data and model behaviour on edge cases."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.functions.dates import timestamp_ntz_literal
from starload.learning import queries
from starload.learning.cancellation import (
    predict_cancellation_risk,
    build_order_features,
)
from starload.learning.categories import suggest_categories
from starload.learning.forecast import forecast_demand
from starload.reports.sql import FACTS
from starload.sources.extracts import Extracts
from tests.support import assert_matches_sql, run_sql, get_sample_folder, collect_tuples


@pytest.fixture
def sample():
    return get_sample_folder("sf0.1")


def test_segments_have_low_within_cluster_variance(spark, extracts):
    segments_df = queries.customer_segments(spark, extracts)
    rfm_sql = f"""
        WITH {FACTS} SELECT customer_id, (DATE '2027-01-01' - max(full_date))::INT AS recency_days,
                            count(DISTINCT order_id) AS order_count, sum(amount) AS revenue
        FROM facts GROUP BY customer_id
    """
    assert_matches_sql(segments_df.drop("segment"), extracts, rfm_sql)
    segments_pdf = segments_df.toArrow().to_pandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
    )
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert set(segments_pdf.segment) <= set(range(5))
    assert (residuals**2).values.sum() <= 0.35 * (scaled**2).values.sum()


def test_forecast_outperforms_category_mean_baseline(spark, sample):
    forecast_df = queries.category_demand_forecast(spark, sample)
    from_clause = "FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)"
    actuals_sql = f"""
        SELECT category_id, order_date::DATE AS full_date, count(*) AS actual_lines
        {from_clause} WHERE strftime(order_date, '%Y-%m') = '2026-12' GROUP BY ALL
    """
    assert_matches_sql(
        forecast_df.where("actual_lines > 0").drop("forecast_lines"),
        sample,
        actuals_sql,
    )
    train_filter = "order_date >= '2026-01-01' AND order_date < '2026-12-01'"
    means = dict(
        collect_tuples(
            run_sql(
                sample,
                f"SELECT category_id, count(*) / 334 {from_clause} WHERE {train_filter} GROUP BY ALL",
            )
        )
    )
    rows = collect_tuples(forecast_df)
    assert len(rows) == 31 * len(means)
    forecast_error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert forecast_error <= 0.9 * sum(
        abs(actual - means[category]) for category, _, actual, _ in rows
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    frame,
):
    days = [date(2026, 1, 5) + timedelta(days=offset) for offset in range(77)]
    baseline = {day: 20 if day.weekday() == 5 else 10 for day in days}
    observed = baseline | {days[30]: 500} | dict.fromkeys(days[70:], 9000)
    demand_df = frame(
        "category_id int, full_date date, lines bigint",
        *((1, day, lines) for day, lines in observed.items()),
    )
    forecast_df = forecast_demand(demand_df, days[0], days[69], horizon_days=7).select(
        "full_date", "forecast_lines"
    )
    assert dict(collect_tuples(forecast_df)) == pytest.approx(
        {day: baseline[day] for day in days[70:]}
    )


def test_cancellation_risk_meets_auc_threshold(spark, sample):
    scored_pdf = queries.order_cancellation_risk(spark, sample).toArrow().to_pandas()
    n_pos = scored_pdf.cancelled.sum()
    n_neg = (~scored_pdf.cancelled).sum()
    auc = (
        scored_pdf.risk.rank()[scored_pdf.cancelled].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.65


def test_all_holdout_orders_are_scored_without_label_leakage(spark, extracts):
    read = Extracts(spark, extracts).read
    features_df = build_order_features(
        read("shop_orders"), read("shop_order_items"), read("shop_customers")
    )
    scored_df = predict_cancellation_risk(features_df, queries.ORDER_CUTOFF)
    holdout_sql = """
        SELECT order_id, count(*) FILTER (status = 'CANCELLED') > 0 AS cancelled FROM shop_orders
        WHERE order_id IS NOT NULL AND order_date IS NOT NULL GROUP BY order_id HAVING min(order_date) >= '2026-11-01'
    """
    assert_matches_sql(scored_df.drop("risk"), extracts, holdout_sql)
    risks = dict(collect_tuples(scored_df.drop("cancelled")))
    assert all(0 < risk < 1 for risk in risks.values())
    is_holdout = F.col("ordered_at") >= timestamp_ntz_literal(queries.ORDER_CUTOFF)
    flipped_df = features_df.withColumn("cancelled", F.col("cancelled") != is_holdout)
    assert dict(
        collect_tuples(
            predict_cancellation_risk(flipped_df, queries.ORDER_CUTOFF).drop(
                "cancelled"
            )
        )
    ) == pytest.approx(risks)


def get_purchases_by_customer(folder, date_condition):
    purchases_sql = f"""
        SELECT customer_id, list(product_id) FROM shop_order_items JOIN shop_orders USING (order_id)
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date {date_condition} GROUP BY customer_id
    """
    return {
        customer: set(products)
        for customer, products in collect_tuples(run_sql(folder, purchases_sql))
    }


def get_validated_recommendations(spark, folder):
    """Return purchases and recommendations by customer, asserting the latter are complete, unpurchased and ranked."""
    history = get_purchases_by_customer(folder, "< '2026-11-01'")
    catalogue = set().union(*history.values())
    by_customer = defaultdict(list)
    for customer, *recommendation in sorted(
        collect_tuples(queries.product_recommendations(spark, folder))
    ):
        by_customer[customer].append(recommendation)
    assert by_customer.keys() == {
        customer for customer, purchased in history.items() if purchased != catalogue
    }
    for customer, recommendations in by_customer.items():
        ranks, products, scores = zip(*recommendations)
        assert ranks == tuple(
            range(1, min(10, len(catalogue) - len(history[customer])) + 1)
        )
        assert len(catalogue.intersection(products) - history[customer]) == len(
            products
        )
        assert list(scores) == sorted(scores, reverse=True)
    return history, {
        customer: {product for _, product, _ in recommendations}
        for customer, recommendations in by_customer.items()
    }


def test_recommendations_fill_top_k_unless_catalogue_is_exhausted(spark, awkward):
    assert get_validated_recommendations(spark, awkward)[1]


def test_recommendations_outperform_popularity_baseline(spark, sample):
    history, recommended = get_validated_recommendations(spark, sample)
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: set(
            [
                product
                for product in ranking[: len(purchased) + 10]
                if product not in purchased
            ][:10]
        )
        for customer, purchased in history.items()
    }
    holdout = get_purchases_by_customer(sample, ">= '2026-11-01'")

    def count_hits(recommendations):
        return sum(
            not products.isdisjoint(holdout.get(customer, ()))
            for customer, products in recommendations.items()
        )

    assert count_hits(recommended) > 1.25 * count_hits(best_sellers)


def test_category_suggestions_meet_accuracy_threshold(spark, sample):
    rows = [
        row
        for row in collect_tuples(queries.product_category_suggest(spark, sample))
        if row[1] is not None
    ]
    assert (
        sum(actual == predicted for _, actual, predicted in rows)
        >= 0.75 * len(rows)
        > 0
    )


def test_category_suggestion_depends_only_on_product_name(frame):
    train_df = frame(
        "product_name string, category_id bigint",
        ("red saw", 1),
        ("red lamp", 2),
        ("desk lamp", 2),
    )
    products_df = frame(
        "product_id int, product_name string",
        (1, " SAW "),
        (2, "red saw"),
        (3, "unheard"),
        (4, ""),
    )
    assert dict(
        collect_tuples(suggest_categories(train_df, products_df).drop("product_name"))
    ) == {1: 1, 2: 1, 3: 2, 4: 2}
    assert {
        row[-1]
        for row in collect_tuples(suggest_categories(train_df.limit(0), products_df))
    } == {None}
