"""DuckDB reference queries for the exact reports. Tests run them on the extracts to validate the Spark jobs."""

MEMBERS = """
customers AS (
    SELECT customer_id, full_name, city, country_code FROM shop_customers
    UNION ALL
    SELECT customer_id, full_name, city, country_code
    FROM prior_dim_customer ANTI JOIN shop_customers USING (customer_id)
),
products AS (
    SELECT product_id, product_name, category_name, unit_price
    FROM shop_products LEFT JOIN shop_categories USING (category_id)
    UNION ALL
    SELECT product_id, product_name, category_name, unit_price
    FROM prior_dim_product ANTI JOIN shop_products USING (product_id)
)"""

LINES = "lines AS (SELECT *, quantity * unit_price::DECIMAL(26,2) AS amount FROM shop_order_items)"

FACTS = f"""{MEMBERS}, {LINES},
facts AS (
    SELECT l.*, o.customer_id, o.status, o.order_date::DATE AS full_date,
           strftime(o.order_date, '%Y%m%d')::INT AS date_sk,
           quarter(o.order_date)::INT AS quarter, month(o.order_date)::INT AS month,
           c.full_name, c.city, c.country_code, p.category_name, p.unit_price AS list_price
    FROM lines l
    JOIN shop_orders o USING (order_id)
    JOIN customers c ON c.customer_id = o.customer_id
    JOIN products p ON p.product_id = l.product_id
    WHERE year(o.order_date) = 2026 AND abs(l.amount) < 1000000000000
)"""

DAYS = "days AS (SELECT DATE '2026-01-01' + n::INT AS full_date FROM range(365) AS numbers(n))"

SALES_MONTH_CATEGORY_ROLLUP = f"""
WITH {FACTS}
SELECT CASE grouping(quarter, month, category_name)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'quarter' ELSE 'total' END AS grain,
       quarter, month, category_name, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM facts GROUP BY ROLLUP (quarter, month, category_name) HAVING count(*) > 0
"""

SALES_BY_GEOGRAPHY = f"""
WITH {FACTS}
SELECT quarter, country_code, city, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) AS order_count, sum(amount) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY quarter, country_code), 0) AS country_share
FROM facts GROUP BY quarter, country_code, city
"""

SALES_BY_ORDER_STATUS = f"""
WITH {FACTS}
SELECT month, status, count(DISTINCT order_id) AS order_count, count(*) AS fact_rows, sum(amount) AS revenue,
       sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY month), 0) AS month_share
FROM facts GROUP BY month, status
"""

SALES_DAILY_CALENDAR = f"""
WITH {FACTS}, {DAYS},
daily AS (
    SELECT full_date, isodow(full_date)::INT AS day_of_week, count(amount) AS fact_rows,
           coalesce(sum(amount), 0) AS revenue
    FROM days LEFT JOIN facts USING (full_date) GROUP BY full_date
)
SELECT *,
       (SELECT sum(revenue) FROM daily WHERE full_date <= d.full_date) AS revenue_to_date,
       (SELECT sum(revenue) FROM daily WHERE full_date BETWEEN d.full_date - 6 AND d.full_date) AS revenue_7_days,
       (SELECT revenue FROM daily WHERE full_date = d.full_date - 7) AS revenue_week_before
FROM daily d
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
WITH {FACTS}
SELECT category_name,
       row_number() OVER (PARTITION BY category_name ORDER BY sum(amount) DESC, product_id)::INT AS position,
       product_id, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM facts GROUP BY category_name, product_id QUALIFY position <= 10
"""

LINE_PRICE_VARIANCE = f"""
WITH {FACTS}
SELECT product_id, list_price, sum(quantity)::BIGINT AS units, sum(amount) AS revenue,
       sum(amount - quantity * list_price::DECIMAL(26,2)) AS variance,
       count(*) FILTER (unit_price < list_price) AS lines_below,
       count(*) FILTER (unit_price > list_price) AS lines_above,
       min(unit_price) AS lowest_price, max(unit_price) AS highest_price
FROM facts GROUP BY product_id, list_price
"""

CATEGORY_RESTATEMENT = f"""
WITH {FACTS}
SELECT earlier.category_name AS old_category, later.category_name AS new_category,
       count(DISTINCT product_id) AS product_count, count(amount) AS fact_rows, coalesce(sum(amount), 0) AS revenue
FROM prior_dim_product earlier JOIN products later USING (product_id) LEFT JOIN facts USING (product_id)
WHERE earlier.category_name IS DISTINCT FROM later.category_name GROUP BY 1, 2
"""

CUSTOMER_VALUE_SUMMARY = f"""
WITH {FACTS}
SELECT customer_id, count(DISTINCT order_id) AS order_count, count(DISTINCT product_id) AS product_count,
       coalesce(sum(amount), 0) AS revenue, min(full_date) AS first_day, max(full_date) AS last_day,
       rank() OVER (ORDER BY coalesce(sum(amount), 0) DESC) AS revenue_rank
FROM customers LEFT JOIN facts USING (customer_id) GROUP BY customer_id
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH {FACTS},
cohorts AS (
    SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM facts GROUP BY customer_id
)
SELECT cohort_month, month - cohort_month AS months_since, count(DISTINCT customer_id) AS active_customers,
       cohort_size, count(DISTINCT customer_id) / cohort_size AS retention, sum(amount) AS revenue
FROM facts JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_VERSION_HISTORY = """
WITH snapshots AS (
    SELECT *, [full_name, city, country_code] AS attributes FROM customer_batches
    WHERE customer_id IS NOT NULL AND full_name IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, batch_date)
),
changes AS (
    SELECT * FROM snapshots
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT customer_id, row_number() OVER by_day::INT AS version_no, full_name, city, country_code,
       batch_date AS valid_from, lead(batch_date) OVER by_day AS valid_to
FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY batch_date)
"""

ORDERS_CITY_AS_OF = """
WITH snapshots AS (
    SELECT * FROM customer_batches QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, batch_date)
)
SELECT o.order_id, o.customer_id, o.order_date, if(b.row_id IS NULL, p.city, b.city) AS city,
       CASE WHEN b.row_id IS NOT NULL THEN 'batch' WHEN p.customer_sk IS NOT NULL THEN 'prior' ELSE 'none' END
           AS city_source
FROM shop_orders o
ASOF LEFT JOIN snapshots b ON b.customer_id = o.customer_id AND o.order_date::DATE >= b.batch_date
LEFT JOIN prior_dim_customer p ON p.customer_id = o.customer_id
WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
"""

BASKETS = """
baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)"""

PRODUCT_PAIR_AFFINITY = f"""
WITH {BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.held AS baskets_a, b.held AS baskets_b, count(*) / a.held AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / a.held / b.held AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held HAVING count(*) >= 3
"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {BASKETS},
occurrences AS (
    SELECT order_id, product_id::VARCHAR AS product_ids, product_id AS last_id, 1 AS set_size FROM baskets
    UNION ALL
    SELECT o.order_id, o.product_ids || ',' || b.product_id, b.product_id, o.set_size + 1
    FROM occurrences o JOIN baskets b ON b.order_id = o.order_id AND b.product_id > o.last_id
    QUALIFY count(*) OVER (PARTITION BY o.product_ids, b.product_id) >= 20
)
SELECT product_ids, set_size, count(*) AS basket_count FROM occurrences WHERE set_size > 1 GROUP BY ALL
"""
