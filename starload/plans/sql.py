"""DuckDB reference queries that compute each load's expected output from the extracts, used to test the Spark jobs."""

from starload.model import LATER_EXTRACTS, SHOP_EXTRACTS
from starload.reports.sql import FACTS, LINES, MEMBERS

WAREHOUSE_SETUP = """
SELECT unnest(['source', 'staging']) AS layer, table_name, column_count, 0::BIGINT AS row_count
FROM (VALUES ('categories', 3), ('products', 6), ('customers', 6), ('orders', 4), ('order_items', 5))
     AS shop(table_name, column_count)
UNION ALL VALUES
    ('warehouse', 'dim_date', 8, 365), ('warehouse', 'dim_customer', 5, 0), ('warehouse', 'dim_product', 5, 0),
    ('warehouse', 'fact_sales', 8, 0), ('warehouse', 'etl_log', 7, 0)
UNION ALL SELECT 'control', 'copy_config', 7, count(*) FROM copy_config
"""

SOURCE_CONSTRAINED_LOAD = """
WITH products AS (
    SELECT product_id, if(category_id IN (SELECT category_id FROM shop_categories), NULL, 'missing_parent') AS reason
    FROM shop_products
),
headers AS (
    SELECT order_id, CASE
        WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR status IS NULL THEN 'null_value'
        WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'repeated_key'
        WHEN status NOT IN ('CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN 'bad_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM shop_customers) THEN 'missing_parent' END AS reason
    FROM shop_orders
),
lines AS (
    SELECT order_item_id, CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL OR quantity IS NULL OR unit_price IS NULL
            THEN 'null_value'
        WHEN count(*) OVER (PARTITION BY order_item_id) > 1 THEN 'repeated_key'
        WHEN quantity <= 0 THEN 'bad_value'
        WHEN order_id NOT IN (SELECT order_id FROM headers WHERE reason IS NULL)
            OR product_id NOT IN (SELECT product_id FROM products WHERE reason IS NULL) THEN 'missing_parent'
        END AS reason
    FROM shop_order_items
)
SELECT 'shop_products' AS table_name, product_id AS row_key, reason FROM products WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_orders', * FROM headers WHERE reason IS NOT NULL
UNION ALL SELECT 'shop_order_items', * FROM lines WHERE reason IS NOT NULL
"""

ACTIVE_COPY_LIST = """
SELECT config_id, row_number() OVER (ORDER BY load_order, config_id)::INT AS position,
       source_schema || '.' || source_table AS source_name, sink_schema || '.' || sink_table AS sink_name, load_order
FROM copy_config WHERE is_active
"""

_CHECKED_CONFIG = f"""
checked AS (
    SELECT *,
           NOT regexp_full_match(source_schema || '.' || source_table, '[A-Za-z_]\\w*[.][A-Za-z_]\\w*') AS bad_source,
           NOT regexp_full_match(sink_schema || '.' || sink_table, '[A-Za-z_]\\w*[.][A-Za-z_]\\w*') AS bad_sink,
           source_table NOT IN {tuple(SHOP_EXTRACTS)} AS unknown_source,
           EXISTS (
               FROM copy_config other
               WHERE other.is_active AND other.config_id <> c.config_id
                 AND lower(other.sink_schema) = lower(c.sink_schema) AND lower(other.sink_table) = lower(c.sink_table)
           ) AS shared_sink
    FROM copy_config c
)"""

COPY_CONFIG_CHECK = f"""
WITH {_CHECKED_CONFIG}
SELECT config_id, 'bad_identifier' AS problem, is_active FROM checked WHERE bad_source OR bad_sink
UNION ALL SELECT config_id, 'unknown_source', is_active FROM checked WHERE unknown_source
UNION ALL SELECT config_id, 'shared_sink', is_active FROM checked WHERE shared_sink
"""

_SOURCE_SIZES = " UNION ALL ".join(
    f"SELECT '{name}' AS name, count(*) AS row_count, count(DISTINCT {spec.primary_key}) AS key_count FROM {name}"
    for name, spec in SHOP_EXTRACTS.items()
)

STAGE_TABLES = f"""
WITH {_CHECKED_CONFIG},
copies AS (SELECT *, NOT (bad_sink OR unknown_source OR shared_sink) AS copied FROM checked WHERE is_active)
SELECT config_id, sink_schema || '.' || sink_table AS sink_name, copied, row_count, key_count,
       if(bool_and(copied) OVER (), 'SUCCESS', 'FAILED') AS run_status
FROM copies LEFT JOIN ({_SOURCE_SIZES}) sizes ON copied AND sizes.name = source_table
"""

STAGING_LOAD_FROM_QUERY = """
SELECT customer_id, full_name, email, city, country_code, NULL::TIMESTAMP AS created_at
FROM customer_batches WHERE customer_id IS NOT NULL
"""

DATABASE_TABLE_COPY = "SELECT * FROM shop_order_items"

_TYPED_FEED = r"""
typed AS (
    SELECT *,
           if(regexp_full_match(trim(unit_price, ' '), '[+-]?[0-9]+(\.[0-9]+)?'),
              try_cast(regexp_extract(unit_price, '[+-]?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(38,3)), NULL) AS mills,
           if(abs(round(mills, 2)) < 10000000000, round(mills, 2), NULL)::DECIMAL(12,2) AS price,
           CASE lower(trim(is_active, ' ')) WHEN 'true' THEN true WHEN 'false' THEN false END AS flag,
           trim(created_at, ' ') AS stamp,
           if(regexp_full_match(stamp, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?')
              AND stamp NOT LIKE '0000%', try_cast(stamp[:19] AS TIMESTAMP), NULL) AS made
    FROM product_feed
)"""

FEED_CONFORM = f"""
WITH {_TYPED_FEED}
SELECT feed_row_id, product_name, category_id, price AS unit_price, flag AS is_active, made AS created_at,
       concat_ws(',', if(t.unit_price IS NOT NULL AND price IS NULL, 'unit_price', NULL),
                      if(t.is_active IS NOT NULL AND flag IS NULL, 'is_active', NULL),
                      if(t.created_at IS NOT NULL AND made IS NULL, 'created_at', NULL)) AS invalid_columns
FROM typed t
"""

FEED_CONVERSION_LOSSES = f"""
WITH {_TYPED_FEED}
SELECT feed_row_id, 'unit_price' AS column_name, unit_price AS raw_value, price AS stored_price, NULL AS stored_time
FROM typed WHERE price IS NOT NULL AND length(rtrim(split_part(unit_price, '.', 2), '0 ')) > 2
UNION ALL
SELECT feed_row_id, 'created_at', created_at, NULL, made
FROM typed WHERE made IS NOT NULL AND rtrim(split_part(created_at, '.', 2), '0 ') <> ''
"""

PRODUCT_APPEND_DEFAULTS = f"""
WITH {_TYPED_FEED}
SELECT * FROM shop_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM shop_products) + row_number() OVER (ORDER BY feed_row_id),
       product_name, category_id, price, true, TIMESTAMP '2027-01-06 00:00:00'
FROM typed SEMI JOIN shop_categories USING (category_id)
WHERE length(rtrim(product_name, ' ')) <= 200 AND price IS NOT NULL
"""

# Surrogate keys for new members are assigned in nondeterministic order, so the tests check them separately.
DIM_CUSTOMER_WITHOUT_KEYS = f"WITH {MEMBERS} FROM customers"
DIM_PRODUCT_WITHOUT_KEYS = f"WITH {MEMBERS} FROM products"

LATEST_CUSTOMERS = """
latest AS (
    SELECT customer_id, full_name, city, country_code, batch_date AS last_batch_date
    FROM (FROM usable UNION ALL BY NAME FROM prior_dim_customer)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC NULLS LAST, row_id DESC) = 1
)"""

REPLAYED_CUSTOMERS_WITHOUT_KEYS = f"""
WITH sound AS (
    SELECT batch_date FROM customer_batches GROUP BY batch_date
    HAVING count(DISTINCT customer_id) = count(*) AND count(full_name) = count(*) AND 0 = count(*) FILTER (
        length(rtrim(full_name, ' ')) > 200 OR length(rtrim(city, ' ')) > 100 OR length(rtrim(country_code, ' ')) > 2)
),
usable AS (FROM customer_batches SEMI JOIN sound USING (batch_date)), {LATEST_CUSTOMERS}
FROM latest
"""

LATE_CUSTOMER_PLACEHOLDERS = """
SELECT customer_id,
       (SELECT coalesce(max(customer_sk), 0) FROM prior_dim_customer) + row_number() OVER (ORDER BY customer_id)
           AS customer_sk,
       'Unknown' AS full_name, min(order_date) AS first_order_date, count(*) AS order_rows
FROM shop_orders ANTI JOIN prior_dim_customer USING (customer_id)
WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

CALENDAR_COVER_ORDERS = """
WITH years AS (SELECT 2026 AS y UNION SELECT year(order_date) FROM shop_orders WHERE order_date IS NOT NULL),
days AS (
    SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY))::DATE AS d FROM years
)
SELECT strftime(d, '%Y%m%d')::INT AS date_sk, d AS full_date, year(d)::SMALLINT AS year,
       quarter(d)::TINYINT AS quarter, month(d)::TINYINT AS month, monthname(d) AS month_name, day(d)::TINYINT AS day,
       isodow(d)::TINYINT AS day_of_week, year(d) <> 2026 AS added, count(order_date) AS order_rows
FROM days LEFT JOIN shop_orders ON order_date::DATE = d GROUP BY d
"""

CANDIDATES = f"""{LINES},
candidates AS (
    SELECT l.order_item_id, strftime(order_date, '%Y%m%d')::INT AS date_sk, customer_sk, product_sk, l.order_id,
           l.quantity, l.unit_price, if(abs(amount) < 1000000000000, amount, NULL)::DECIMAL(14,2) AS line_total
    FROM lines l JOIN shop_orders USING (order_id)
    JOIN prior_dim_customer USING (customer_id) JOIN prior_dim_product USING (product_id)
    WHERE year(order_date) = 2026
)"""

# The fact table's surrogate keys are assigned in nondeterministic order, so this query cannot reproduce them.
FACT_SALES_WITHOUT_KEYS = f"""
WITH {CANDIDATES} SELECT * EXCLUDE (order_item_id) FROM candidates WHERE line_total IS NOT NULL
"""

FACT_RELOAD_GUARDED = f"""
WITH {CANDIDATES},
totals AS (SELECT count(*) AS offered, count(line_total) AS good, coalesce(sum(line_total), 0) AS total FROM candidates)
SELECT 1 AS attempt, good AS offered_rows, 0 AS violating_rows, true AS committed, good AS rows_after,
       total AS total_after
FROM totals
UNION ALL SELECT 2, offered, offered - good, offered = good, good, total FROM totals
"""

FACT_BACKFILL_DAYS = f"""
WITH {FACTS}
SELECT date_sk,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM prior_dim_customer)
                        AND product_id IN (SELECT product_id FROM prior_dim_product)) AS rows_before,
       count(*) AS rows_after, sum(amount) AS revenue_after, rows_after > rows_before AS rewritten
FROM facts GROUP BY date_sk
"""

WAREHOUSE_LOAD_ALL = f"""
WITH {FACTS}
SELECT full_date, order_id, customer_id, full_name, city, product_id, category_name, quantity, unit_price,
       amount::DECIMAL(14,2) AS line_total
FROM facts
"""

SOURCE_TO_STAR = f"""
WITH {FACTS}
SELECT date_sk, count(*) AS fact_rows, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, count(DISTINCT product_id) AS product_count,
       count(*) - count(category_name) AS uncategorised_rows, sum(quantity)::BIGINT AS units, sum(amount) AS revenue
FROM facts SEMI JOIN shop_customers USING (customer_id) SEMI JOIN shop_products USING (product_id) GROUP BY date_sk
"""

STAGE_TRUNCATION_POLICY = f"""
WITH {_TYPED_FEED},
judged AS (
    SELECT price, (unit_price IS NULL) = (price IS NULL) AND (created_at IS NULL) = (made IS NULL) AS converts,
           coalesce(length(rtrim(split_part(unit_price, '.', 2), '0 ')) > 2, false)
               OR coalesce(rtrim(split_part(created_at, '.', 2), '0 ') <> '', false) AS lossy
    FROM typed
),
runs AS (
    SELECT run_no, count(converts) AS offered_rows, coalesce(sum(price), 0) AS total,
           count(*) FILTER (NOT converts OR lossy AND run_no <= 2) = 0 AS succeeds
    FROM (VALUES (1), (2), (3), (4)) AS numbers(run_no)
    LEFT JOIN judged ON run_no = 4 OR converts AND (run_no > 1 OR NOT lossy) GROUP BY run_no
)
SELECT run_no, offered_rows, if(succeeds, 'SUCCESS', 'FAILED') AS run_status,
       if(succeeds, offered_rows, NULL) AS row_count, if(succeeds, total, NULL) AS price_total
FROM runs
"""

TABLE_APPEND_CONSTRAINED = """
WITH judged AS (
    SELECT 'customers' AS table_name, count(*) AS offered, count(*) FILTER (
        length(rtrim(full_name, ' ')) > 200 OR length(rtrim(email, ' ')) > 200
        OR length(rtrim(city, ' ')) > 100 OR length(rtrim(country_code, ' ')) > 2) AS bad
    FROM customer_batches
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (
        order_id IS NOT NULL AND NOT EXISTS (FROM shop_orders o WHERE o.order_id = l.order_id)
        OR product_id IS NOT NULL AND NOT EXISTS (FROM shop_products p WHERE p.product_id = l.product_id))
    FROM shop_order_items l
)
SELECT table_name, attempt, offered - if(attempt = 1, bad, 0) AS offered_rows,
       if(attempt = 1, 0, bad) AS violating_rows,
       attempt <> 2 OR bad = 0 AS committed, (offered - bad) * (attempt - (attempt > 1 AND bad > 0)::INT) AS rows_after,
       if(attempt = 3, bad, 0) AS quarantined_rows
FROM (SELECT *, unnest([1, 2, 3]) AS attempt FROM judged)
"""

EXTRACT_CHANGE_FEED = " UNION ALL ".join(f"""
    SELECT 'shop_{spec.name}' AS table_name, {spec.primary_key} AS key_value,
           CASE WHEN NOT bool_or(part = 'before') THEN 'insert' WHEN NOT bool_or(part = 'after') THEN 'delete'
                ELSE 'update' END AS action,
           count(*) FILTER (part = 'before') AS rows_before, count(*) FILTER (part = 'after') AS rows_after,
           count(*) FILTER (part = 'removed') AS rows_removed, count(*) FILTER (part = 'added') AS rows_added
    FROM (
        SELECT 'before' AS part, * FROM shop_{spec.name} UNION ALL SELECT 'after', * FROM {later_name}
        UNION ALL SELECT 'removed', * FROM (FROM shop_{spec.name} EXCEPT ALL FROM {later_name})
        UNION ALL SELECT 'added', * FROM (FROM {later_name} EXCEPT ALL FROM shop_{spec.name})
    )
    GROUP BY key_value HAVING rows_removed + rows_added > 0
    """ for later_name, spec in LATER_EXTRACTS.items())

_DAY_FACTS = "SELECT date_sk, order_id, customer_id, product_id, quantity, unit_price, amount FROM facts"

FACT_CORRECT_DAYS = f"""
WITH earlier AS (WITH {FACTS} {_DAY_FACTS}), later AS (WITH {FACTS.replace("shop_order", "later_order")} {_DAY_FACTS})
SELECT date_sk, count(*) FILTER (part = 'before') AS rows_before, count(*) FILTER (part = 'removed') AS rows_removed,
       count(*) FILTER (part = 'added') AS rows_added, count(*) FILTER (part = 'after') AS rows_after,
       coalesce(sum(amount) FILTER (part = 'after'), 0) AS revenue_after, rows_removed + rows_added > 0 AS rewritten
FROM (
    SELECT 'before' AS part, * FROM earlier UNION ALL SELECT 'after', * FROM later
    UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
)
GROUP BY date_sk
"""
