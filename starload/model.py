"""Data model for the sales warehouse: source, staging, warehouse and control tables, and raw inputs."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    TimestampNTZType,
)

from starload.schema import Field, GeneratedDefault, TableSpec

ID = LongType()
COUNT = LongType()
INT = IntegerType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
LINE_TOTAL = DecimalType(14, 2)

# Allowed order statuses, default customer country and default range of the date dimension.
ORDER_STATUSES = ("CONFIRMED", "SHIPPED", "DELIVERED", "CANCELLED")
DEFAULT_COUNTRY = "PE"
FIRST_DAY = date(2026, 1, 1)
LAST_DAY = date(2026, 12, 31)

_CREATED_AT = Field(
    "created_at", TIMESTAMP_NTZ, required=True, default=GeneratedDefault.UTC_NOW
)

CATEGORIES = TableSpec(
    "source",
    "categories",
    (
        Field("category_id", ID, required=True),
        Field("category_name", TEXT, required=True, width=100),
        _CREATED_AT,
    ),
    primary_key="category_id",
)
PRODUCTS = TableSpec(
    "source",
    "products",
    (
        Field("product_id", ID, required=True),
        Field("product_name", TEXT, required=True, width=200),
        Field("category_id", ID, required=True),
        Field("unit_price", PRICE, required=True),
        Field("is_active", BOOLEAN, required=True, default=True),
        _CREATED_AT,
    ),
    primary_key="product_id",
    foreign_keys={"category_id": CATEGORIES},
)
CUSTOMERS = TableSpec(
    "source",
    "customers",
    (
        Field("customer_id", ID, required=True),
        Field("full_name", TEXT, required=True, width=200),
        Field("email", TEXT, width=200),
        Field("city", TEXT, width=100),
        Field("country_code", TEXT, required=True, width=2, default=DEFAULT_COUNTRY),
        _CREATED_AT,
    ),
    primary_key="customer_id",
)
ORDERS = TableSpec(
    "source",
    "orders",
    (
        Field("order_id", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("order_date", TIMESTAMP_NTZ, required=True),
        Field("status", TEXT, required=True, width=20, default="CONFIRMED"),
    ),
    primary_key="order_id",
    foreign_keys={"customer_id": CUSTOMERS},
    checks={"status": f"status IN {ORDER_STATUSES}"},
)
ORDER_ITEMS = TableSpec(
    "source",
    "order_items",
    (
        Field("order_item_id", ID, required=True),
        Field("order_id", ID, required=True),
        Field("product_id", ID, required=True),
        Field("quantity", INT, required=True),
        Field("unit_price", PRICE, required=True),
    ),
    primary_key="order_item_id",
    foreign_keys={"order_id": ORDERS, "product_id": PRODUCTS},
    checks={"quantity": "quantity > 0"},
)

DIM_DATE = TableSpec(
    "warehouse",
    "dim_date",
    (
        Field("date_sk", INT, required=True),
        Field("full_date", DATE, required=True),
        Field("year", ShortType(), required=True),
        Field("quarter", ByteType(), required=True),
        Field("month", ByteType(), required=True),
        Field("month_name", TEXT, required=True, width=20),
        Field("day", ByteType(), required=True),
        Field("day_of_week", ByteType(), required=True),
    ),
    primary_key="date_sk",
)
DIM_CUSTOMER = TableSpec(
    "warehouse",
    "dim_customer",
    (
        Field("customer_sk", ID, required=True),
        Field("customer_id", ID, required=True),
        Field("full_name", TEXT, required=True, width=200),
        Field("city", TEXT, width=100),
        Field("country_code", TEXT, width=2),
    ),
    primary_key="customer_sk",
    business_key="customer_id",
)
DIM_PRODUCT = TableSpec(
    "warehouse",
    "dim_product",
    (
        Field("product_sk", ID, required=True),
        Field("product_id", ID, required=True),
        Field("product_name", TEXT, required=True, width=200),
        Field("category_name", TEXT, width=100),
        Field("unit_price", PRICE, required=True),
    ),
    primary_key="product_sk",
    business_key="product_id",
)
FACT_SALES = TableSpec(
    "warehouse",
    "fact_sales",
    (
        Field("sale_sk", ID, required=True),
        Field("date_sk", INT, required=True),
        Field("customer_sk", ID, required=True),
        Field("product_sk", ID, required=True),
        Field("order_id", ID, required=True),
        Field("quantity", INT, required=True),
        Field("unit_price", PRICE, required=True),
        Field("line_total", LINE_TOTAL, required=True),
    ),
    primary_key="sale_sk",
    foreign_keys={
        "date_sk": DIM_DATE,
        "customer_sk": DIM_CUSTOMER,
        "product_sk": DIM_PRODUCT,
    },
)
ETL_LOG = TableSpec(
    "warehouse",
    "etl_log",
    (
        Field("log_id", ID, required=True),
        Field("run_id", TEXT, width=100),
        Field("job_name", TEXT, width=100),
        Field("started_at", TIMESTAMP_NTZ, required=True),
        Field("finished_at", TIMESTAMP_NTZ),
        Field("status", TEXT, required=True, width=20),
        Field("rows_copied", COUNT),
    ),
    primary_key="log_id",
)
COPY_CONFIG = TableSpec(
    "control",
    "copy_config",
    (
        Field("config_id", ID, required=True),
        Field("source_schema", TEXT, required=True, width=20),
        Field("source_table", TEXT, required=True, width=50),
        Field("sink_schema", TEXT, required=True, width=20),
        Field("sink_table", TEXT, required=True, width=50),
        Field("load_order", INT, required=True, default=0),
        Field("is_active", BOOLEAN, required=True, default=True),
    ),
    primary_key="config_id",
)

CUSTOMER_ATTRIBUTES = ("full_name", "city", "country_code")
PRODUCT_ATTRIBUTES = ("product_name", "category_name", "unit_price")

# Each tuple is in dependency order: parent tables come before their children.
SOURCE_TABLES = (CATEGORIES, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)
STAGING_TABLES = tuple(
    TableSpec.unconstrained("staging", spec.name, spec.schema) for spec in SOURCE_TABLES
)
STAR_TABLES = (DIM_DATE, DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES)
ALL_TABLES = (*SOURCE_TABLES, *STAGING_TABLES, *STAR_TABLES, ETL_LOG, COPY_CONFIG)

CUSTOMER_BATCHES = TableSpec(
    "raw",
    "customer_batches",
    (
        Field("row_id", ID),
        Field("batch_date", DATE),
        *(field for field in CUSTOMERS.fields if field is not _CREATED_AT),
    ),
)
PRODUCT_FEED = TableSpec(
    "raw",
    "product_feed",
    (
        Field("feed_row_id", ID),
        Field("product_name", TEXT, width=200),
        Field("category_id", ID),
        Field("unit_price", TEXT),
        Field("is_active", TEXT),
        Field("created_at", TEXT),
    ),
)
RUN_EVENTS = TableSpec(
    "raw",
    "run_events",
    (
        Field("event_id", ID),
        Field("run_id", TEXT),
        Field("job_name", TEXT),
        Field("event_at", TIMESTAMP_NTZ),
        Field("status", TEXT),
        Field("rows_copied", COUNT),
    ),
)
DOC_FILES = TableSpec(
    "raw",
    "doc_files",
    (
        Field("doc_id", ID),
        Field("project_id", ID),
        Field("doc_kind", TEXT),
        Field("file_path", TEXT),
        Field("body", TEXT),
    ),
)

# Table spec for each Parquet extract, keyed by file name.
SHOP_EXTRACTS = {f"shop_{spec.name}": spec for spec in SOURCE_TABLES}
PRIOR_EXTRACTS = {f"prior_{spec.name}": spec for spec in (DIM_CUSTOMER, DIM_PRODUCT)}
LATER_EXTRACTS = {f"later_{spec.name}": spec for spec in (ORDERS, ORDER_ITEMS)}
EXTRACTS = {
    **SHOP_EXTRACTS,
    **PRIOR_EXTRACTS,
    **LATER_EXTRACTS,
    **{
        spec.name: spec
        for spec in (COPY_CONFIG, CUSTOMER_BATCHES, PRODUCT_FEED, RUN_EVENTS, DOC_FILES)
    },
}
