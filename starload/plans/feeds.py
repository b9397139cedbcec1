"""Load the product feed, a loosely typed source whose prices, flags and timestamps arrive as strings."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.operators.conform import get_conversions, try_conform_to_schema
from starload.operators.constraints import width_rules
from starload.plans.intake import insert_rows
from starload.schema import Field, TableSpec
from starload.sources.tables import Table, Warehouse

TYPED_FEED = TableSpec(
    "staging",
    "product_feed",
    (
        Field("feed_row_id", model.ID),
        *(Field(column.name, column.type) for column in model.PRODUCTS.fields[1:]),
    ),
)
INVALID_FEED = TYPED_FEED.extended(
    Field("invalid_columns", model.TEXT), namespace="quarantine"
)


def stage_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Cast the feed to the product table's types and stage it, quarantining rows that fail to cast."""
    typed = try_conform_to_schema(feed, TYPED_FEED.schema)
    is_valid = F.col("invalid_columns") == ""
    warehouse.table(INVALID_FEED).replace(typed.filter(~is_valid))
    warehouse.table(TYPED_FEED).replace(typed.filter(is_valid).drop("invalid_columns"))


def find_conversion_losses(feed: DataFrame) -> DataFrame:
    """Return one row for each price that staging would round and each timestamp that it would truncate."""
    conversions = get_conversions(feed, TYPED_FEED.schema)
    aliases = {"unit_price": "stored_price", "created_at": "stored_time"}

    def build_loss_struct(name: str) -> Column:
        value, is_lossy = conversions[name]
        stored_columns = [
            (value if column == name else F.lit(None)).alias(alias)
            for column, alias in aliases.items()
        ]
        return F.when(
            is_lossy,
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(name).alias("raw_value"),
                *stored_columns
            ),
        )

    return feed.select(
        "feed_row_id",
        F.inline(F.array_compact(F.array(*map(build_loss_struct, aliases)))),
    )


def append_new_products(
    products: Table, feed: DataFrame, categories: DataFrame, now: datetime | None = None
) -> int:
    """Append feed rows with a valid name, category and price to the product table, in arrival order."""
    typed = try_conform_to_schema(
        feed.select("feed_row_id", "product_name", "category_id", "unit_price"),
        products.spec.schema,
    )
    valid_rows = (
        typed.drop("invalid_columns")
        .dropna(subset=["product_name", "unit_price"])
        .filter(~width_rules(products.spec)["long_product_name"])
        .join(categories, "category_id", "left_semi")
    )
    return insert_rows(
        products, valid_rows, ["feed_row_id"], now, category_id=categories
    )
