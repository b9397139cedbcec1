"""DuckDB reference queries for the data quality checks. Tests compare the Spark results against these."""

from starload.model import PRIOR_EXTRACTS, SHOP_EXTRACTS, TEXT
from starload.reports.sql import LINES, MEMBERS
from starload.schema import TableSpec

_union = " UNION ALL ".join

TABLE_ROW_COUNTS = _union(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in SHOP_EXTRACTS | PRIOR_EXTRACTS
)

COLUMN_PROFILE = _union(f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count,
           count(*) - count(v) AS null_count, count(DISTINCT v) AS distinct_count,
           coalesce(max(copies), 0) AS top_frequency,
           {"max(length(v))" if column.type == TEXT else "NULL"}::INT AS max_length
    FROM (SELECT {column.name} AS v, count(v) OVER (PARTITION BY v) AS copies FROM {table})
    """ for table, spec in SHOP_EXTRACTS.items() for column in spec.fields)

CHECK_NOT_NULL = _union(
    f"SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name FROM {table} WHERE {column} IS NULL"
    for table, key, columns in (
        ("shop_orders", "order_id", "order_id customer_id order_date status"),
        (
            "shop_order_items",
            "order_item_id",
            "order_item_id order_id product_id quantity unit_price",
        ),
        ("customer_batches", "row_id", "customer_id full_name country_code"),
    )
    for column in columns.split()
)

CHECK_TEXT_WIDTHS = _union(
    f"""
    SELECT '{table}' AS table_name, {key} AS row_key, '{column}' AS column_name, {width} AS max_length,
           length(rtrim({column}, ' '))::INT AS actual_length
    FROM {table} WHERE actual_length > {width}
    """
    for table, key, column, width in (
        ("customer_batches", "row_id", "full_name", 200),
        ("customer_batches", "row_id", "email", 200),
        ("customer_batches", "row_id", "city", 100),
        ("customer_batches", "row_id", "country_code", 2),
        ("product_feed", "feed_row_id", "product_name", 200),
    )
)

CHECK_PRIMARY_KEYS = _union(
    f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {table} t GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL
    """
    for table, key in (
        ("shop_orders", "order_id"),
        ("shop_order_items", "order_item_id"),
    )
)

CHECK_UNIQUE_BUSINESS_KEY = """
SELECT batch_date, customer_id, count(*) AS row_count, count(DISTINCT [full_name, city, country_code]) AS version_count,
       customer_id IN (SELECT customer_id FROM prior_dim_customer) AS in_dimension
FROM customer_batches WHERE customer_id IS NOT NULL GROUP BY batch_date, customer_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS = _union(
    f"""
    SELECT '{child}' AS child_table, '{key}' AS child_column, {key} AS missing_key, count(*) AS row_count
    FROM {child} ANTI JOIN {parent} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}
    """
    for child, key, parent in (
        ("shop_products", "category_id", "shop_categories"),
        ("shop_orders", "customer_id", "shop_customers"),
        ("shop_order_items", "order_id", "shop_orders"),
        ("shop_order_items", "product_id", "shop_products"),
    )
)

CHECK_ORDER_STATUS = """
WITH allowed AS (SELECT unnest(['CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED']) AS likely_status)
SELECT order_id, status, likely_status
FROM shop_orders LEFT JOIN allowed ON likely_status = upper(trim(status, ' ')) WHERE status NOT IN (FROM allowed)
"""

CHECK_POSITIVE_QUANTITY = "SELECT * FROM shop_order_items WHERE quantity <= 0"

CUSTOMER_MERGE_PREVIEW = """
SELECT customer_id,
       CASE WHEN p.full_name IS NULL THEN 'insert' WHEN s.full_name IS NULL THEN 'keep'
            WHEN changes <> '' THEN 'update' ELSE 'unchanged' END AS action,
       customer_sk, if(action = 'update', changes, NULL) AS changed_columns
FROM shop_customers s FULL JOIN prior_dim_customer p USING (customer_id), (
    SELECT concat_ws(',', if(s.full_name IS DISTINCT FROM p.full_name, 'full_name', NULL),
                          if(s.city IS DISTINCT FROM p.city, 'city', NULL),
                          if(s.country_code IS DISTINCT FROM p.country_code, 'country_code', NULL)) AS changes
)
"""

CUSTOMER_DUPLICATE_GROUPS = """
WITH RECURSIVE tidy AS (
    SELECT customer_id, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(lower(trim(full_name, ' ')), '') AS name, nullif(lower(trim(city, ' ')), '') AS city
    FROM shop_customers
),
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM tidy a JOIN tidy b USING (email)
    UNION SELECT a.customer_id, b.customer_id FROM tidy a JOIN tidy b USING (name, city)
),
reached AS (
    SELECT customer_id, customer_id AS member FROM tidy
    UNION SELECT customer_id, other FROM reached JOIN links ON one = member
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
"""

_PAIRS = f"""{MEMBERS}, {LINES},
pairs AS (
    SELECT l.*, o.customer_id, o.order_date, row_number() OVER (PARTITION BY line) AS nth, CASE
        WHEN o.order_id IS NULL THEN 'order'
        WHEN c.customer_id IS NULL THEN 'customer'
        WHEN p.product_id IS NULL THEN 'product'
        WHEN year(o.order_date) IS DISTINCT FROM 2026 THEN 'date'
        WHEN l.amount IS NULL OR abs(l.amount) >= 1000000000000 THEN 'amount' END AS reason
    FROM (SELECT *, row_number() OVER () AS line FROM lines) l
    LEFT JOIN shop_orders o ON o.order_id = l.order_id
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    LEFT JOIN products p ON p.product_id = l.product_id
)"""

FACT_REJECTS = f"""
WITH {_PAIRS}
SELECT order_item_id, order_id, product_id, customer_id, order_date, reason FROM pairs WHERE reason IS NOT NULL
"""

STAGING_FACT_RECONCILIATION = f"WITH {_PAIRS} " + _union(
    f"SELECT '{bucket}' AS bucket, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM pairs WHERE {predicate}"
    for bucket, predicate in (
        ("staged", "nth = 1"),
        ("no_order", "reason = 'order'"),
        ("repeated_order", "nth > 1"),
        ("no_customer", "reason = 'customer'"),
        ("no_product", "reason = 'product'"),
        ("no_date", "reason = 'date'"),
        ("bad_amount", "reason = 'amount'"),
        ("fact", "reason IS NULL"),
    )
)

REPEATED_ORDER_INFLATION = f"""
WITH {LINES},
repeated AS (SELECT order_id, count(order_id) AS header_rows FROM shop_orders GROUP BY order_id HAVING header_rows > 1)
SELECT r.order_id, header_rows, count(l.order_id) AS line_rows, coalesce(sum(amount), 0) AS line_amount,
       line_rows * (header_rows - 1) AS extra_rows, line_amount * (header_rows - 1) AS extra_amount
FROM repeated r LEFT JOIN lines l ON l.order_id = r.order_id GROUP BY r.order_id, header_rows
"""

APPROX_HOT_JOIN_KEYS = _union(
    f"""
    SELECT '{table}.{column}' AS join_column, {column} AS key_value, count(*) AS estimated_rows,
           sum(count(*)) OVER ()::BIGINT AS total_rows
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY 100 * estimated_rows >= total_rows
    """
    for table, column in (
        ("shop_order_items", "product_id"),
        ("shop_order_items", "order_id"),
        ("shop_orders", "customer_id"),
    )
)

APPROX_ORPHAN_SCREEN = """
SELECT order_id, count(*) AS line_rows
FROM shop_order_items ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL GROUP BY order_id
"""

PRODUCT_MERGE_PREVIEW = """
SELECT product_id,
       CASE WHEN p.product_name IS NULL THEN 'insert' WHEN s.product_name IS NULL THEN 'keep'
            WHEN changes <> '' THEN 'update' ELSE 'unchanged' END AS action,
       product_sk, if(action = 'update', changes, NULL) AS changed_columns
FROM (FROM shop_products LEFT JOIN shop_categories USING (category_id)) s
FULL JOIN prior_dim_product p USING (product_id), (
    SELECT concat_ws(',', if(s.product_name <> p.product_name, 'product_name', NULL),
                          if(s.category_name IS DISTINCT FROM p.category_name, 'category_name', NULL),
                          if(s.unit_price <> p.unit_price, 'unit_price', NULL)) AS changes
)
"""

CUSTOMER_BATCH_FAULTS = """
SELECT batch_date, count(*) AS row_count,
       concat_ws(',', if(count(customer_id) < count(*), 'null_customer_id', NULL),
                      if(count(full_name) < count(*), 'null_full_name', NULL),
                      if(max(length(rtrim(full_name, ' '))) > 200, 'long_full_name', NULL),
                      if(max(length(rtrim(city, ' '))) > 100, 'long_city', NULL),
                      if(max(length(rtrim(country_code, ' '))) > 2, 'long_country_code', NULL),
                      if(count(DISTINCT customer_id) < count(customer_id), 'repeated_customer_id', NULL)) AS faults
FROM customer_batches GROUP BY batch_date
"""


def _violation_predicates(table: str, spec: TableSpec) -> dict[str, str]:
    key = spec.primary_key
    return {
        **{f"null_{name}": f"{name} IS NULL" for name in spec.required},
        **{
            f"bad_{name}": f"NOT ({condition})"
            for name, condition in spec.checks.items()
        },
        **{
            f"long_{name}": f"length(rtrim({name}, ' ')) > {width}"
            for name, width in spec.widths.items()
        },
        f"repeated_{key}": f"{key} IN (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1)",
        **{
            f"unknown_{name}": f"{name} IS NOT NULL AND NOT EXISTS (FROM shop_{parent.name} WHERE {name} = t.{name})"
            for name, parent in spec.foreign_keys.items()
        },
    }


CONSTRAINT_SCORECARD = _union(
    f"SELECT '{spec.name}' AS table_name, '{rule}' AS rule, count(*) AS failing_rows FROM {table} t WHERE {predicate}"
    for table, spec in SHOP_EXTRACTS.items()
    for rule, predicate in _violation_predicates(table, spec).items()
)
