"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from decimal import Decimal
from pathlib import Path

import pytest

from starload.quality import screens
from starload.quality.queries import approx_orphan_screen
from starload.reports import queries
from starload.reports.sql import DAYS, FACTS
from tests.seed import SHOP
from tests.support import run_sql, collect_tuples, write_extracts


def test_monthly_buyers(spark, extracts):
    exact_sql = f"""
        WITH {FACTS} SELECT category_name, coalesce(month, 0), count(*), count(DISTINCT customer_id)
        FROM facts GROUP BY category_name, ROLLUP (month)
    """
    estimates = {
        row[:3]: row[3]
        for row in collect_tuples(queries.approx_monthly_buyers(spark, extracts))
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in collect_tuples(run_sql(extracts, exact_sql))},
        rel=0.03,
    )


def test_rolling_buyers(spark, extracts):
    exact_sql = f"""
        WITH {DAYS} SELECT full_date, count(customer_id), count(DISTINCT customer_id)
        FROM days LEFT JOIN shop_orders ON order_date::DATE BETWEEN full_date - 27 AND full_date GROUP BY full_date
    """
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(queries.approx_rolling_buyers(spark, extracts))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in collect_tuples(run_sql(extracts, exact_sql))},
        rel=0.03,
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, extracts):
    exact_sql = f"""
        WITH {FACTS} SELECT month, list(total ORDER BY total)
        FROM (SELECT month, sum(amount) AS total FROM facts GROUP BY month, order_id) GROUP BY month
    """
    totals_by_month = dict(collect_tuples(run_sql(extracts, exact_sql)))
    estimates = collect_tuples(queries.approx_order_value_quantiles(spark, extracts))
    assert sorted(row[:2] for row in estimates) == sorted(
        (month, len(totals)) for month, totals in totals_by_month.items()
    )
    for month, order_count, *quantiles in estimates:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals_by_month[month], quantile) + 1
            max_rank = bisect_right(totals_by_month[month], quantile)
            tolerance = order_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * order_count
                <= max_rank + tolerance
            )


def test_large_quantiles_preserve_decimal_precision(spark, tmp_path):
    order_item = (1, 1, 1, 99, Decimal("9999999999.99"))
    folder = write_extracts(
        tmp_path, SHOP | {"shop_order_items": [order_item] * 10_001}
    )
    total = 10_001 * 99 * order_item[-1]
    assert collect_tuples(queries.approx_order_value_quantiles(spark, folder)) == [
        (6, 1, total, total, total)
    ]


def test_orphan_screen_has_no_false_positives_and_few_false_negatives(spark, extracts):
    exact_sql = """
        SELECT order_id, count(*) FROM shop_order_items ANTI JOIN shop_orders USING (order_id)
        WHERE order_id IS NOT NULL GROUP BY order_id
    """
    orphans = set(collect_tuples(run_sql(extracts, exact_sql)))
    detected = collect_tuples(approx_orphan_screen(spark, extracts))
    assert set(detected) <= orphans and len(orphans) - len(detected) <= max(
        2, 0.03 * len(orphans)
    )
    assert sorted(collect_tuples(approx_orphan_screen(spark, extracts))) == sorted(
        detected
    )


@pytest.mark.parametrize("broadcast_words", [0, screens.BROADCAST_WORDS])
def test_bloom_filter_is_compact_for_sparse_keys(
    spark, warehouse, monkeypatch, broadcast_words
):
    monkeypatch.setattr(screens, "BROADCAST_WORDS", broadcast_words)
    keys_df = spark.range(120_000).selectExpr("(id - 100000) * 70368744177643 AS key")
    table = warehouse.table(screens.ORDER_ID_FILTER)
    screens.store_bloom_filter(table, keys_df.filter("key < 0"), "key")
    assert (
        sum(file.stat().st_size for file in Path(table.location).rglob("*.parquet"))
        < 5 * 100_000
    )
    missing_keys = [
        key
        for key, _ in collect_tuples(screens.find_missing_keys(keys_df, "key", table))
    ]
    assert min(missing_keys) >= 0 and len(missing_keys) > 0.995 * 20_000
