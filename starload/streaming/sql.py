"""DuckDB reference queries over the extracts, used by the tests to verify each streaming job's final output."""

from starload.plans.sql import CANDIDATES, LATEST_CUSTOMERS
from starload.reports.sql import LINES
from starload.runlog.sql import RUNS

STREAM_FACT_APPEND = (
    f"WITH {CANDIDATES} SELECT * FROM candidates WHERE line_total IS NOT NULL"
)

STREAM_LINE_VALIDATION = """
SELECT CASE
           WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL
               OR unit_price IS NULL THEN 'null_value'
           WHEN quantity <= 0 THEN 'bad_quantity'
           WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = l.order_id) THEN 'unknown_order'
           WHEN NOT EXISTS (FROM shop_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
           ELSE 'accepted' END AS verdict,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM shop_order_items l GROUP BY verdict
"""

STREAM_ORDER_LINE_JOIN = f"""
WITH {LINES}
SELECT order_item_id, order_id, product_id, customer_id, order_date,
       if(abs(amount) < 1000000000000, amount, NULL)::DECIMAL(14,2) AS line_total
FROM lines JOIN shop_orders USING (order_id)
"""

STREAM_ORDER_DEDUP = "SELECT DISTINCT * FROM shop_orders"

STREAM_DAILY_ORDERS = """
SELECT strftime(order_date, '%Y%m%d')::INT AS date_sk, status, count(*) AS order_rows,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY ALL
"""

# Surrogate keys for new customers depend on arrival order, so the reference query omits them.
LIVE_CUSTOMERS_WITHOUT_KEYS = f"""
WITH usable AS (FROM customer_batches WHERE customer_id IS NOT NULL AND full_name IS NOT NULL), {LATEST_CUSTOMERS}
SELECT * FROM latest
"""

STREAM_RUN_LOG = (
    f"WITH {RUNS} SELECT * EXCLUDE (end_event_id, duration_seconds) FROM runs"
)
