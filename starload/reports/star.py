"""Reporting views of the star schema: the stored tables, or a preview of the next load."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.dates import in_date_range
from starload.functions.money import line_total, money_sum
from starload.operators.calendar import build_date_dimension
from starload.operators.joins import union_all
from starload.plans.dimensions import customer_members, product_members
from starload.sources.extracts import Extracts
from starload.sources.scratch import materialize
from starload.sources.tables import Warehouse


class Star(Protocol):
    """Interface that reports use to read the sales fact table and its dimensions."""

    def sales(self, *columns: str) -> DataFrame:
        """Return the requested columns for each fact row.

        Available columns are `full_date`, `order_id`, `quantity`, `unit_price`, `line_total` and those
        of `customers` and `products`.
        """

    def customers(self) -> DataFrame:
        """Return the customer dimension."""

    def products(self) -> DataFrame:
        """Return the product dimension, with `unit_price` renamed to `list_price`."""

    def days(self) -> DataFrame:
        """Return the date dimension."""


@dataclass(frozen=True)
class StoredStar:
    """Star schema backed by warehouse tables. `sales` also exposes the surrogate keys."""

    warehouse: Warehouse

    def sales(self, *columns: str) -> DataFrame:
        sales = self.warehouse.existing(model.FACT_SALES).read()
        missing_columns = set(columns) - set(sales.columns)
        dimensions = {
            "date_sk": self.days(),
            "product_sk": self.products(),
            "customer_sk": self.customers(),
        }
        for key, dimension in dimensions.items():
            if missing_columns.intersection(dimension.columns):
                sales = sales.join(dimension, key)
        return sales.select(*columns)

    def customers(self) -> DataFrame:
        return self.warehouse.existing(model.DIM_CUSTOMER).read()

    def products(self) -> DataFrame:
        return (
            self.warehouse.existing(model.DIM_PRODUCT)
            .read()
            .withColumnRenamed("unit_price", "list_price")
        )

    def days(self) -> DataFrame:
        return self.warehouse.existing(model.DIM_DATE).read()

    def control_totals(self) -> DataFrame:
        """Compute daily control totals for the sales fact table.

        Totals cover fact rows, distinct orders, customers and products, uncategorised rows, units and revenue.
        Surrogate keys map one-to-one to business keys, so only the product category needs a dimension lookup.
        """
        fact = self.warehouse.existing(model.FACT_SALES).read()
        daily_product_totals = fact.groupBy("date_sk", "product_sk").agg(
            F.count("*").alias("rows"),
            F.sum("quantity").alias("units"),
            F.sum("line_total").alias("revenue"),
        )
        partial_aggs = daily_product_totals.join(
            self.products().select("product_sk", "category_name"), "product_sk"
        )
        for key in ("order_id", "customer_sk"):
            partial_aggs = partial_aggs.unionByName(
                fact.select("date_sk", key).distinct(), allowMissingColumns=True
            )
        return partial_aggs.groupBy("date_sk").agg(
            F.sum("rows").alias("fact_rows"),
            F.count("order_id").alias("order_count"),
            F.count("customer_sk").alias("customer_count"),
            F.count("product_sk").alias("product_count"),
            F.zeroifnull(F.sum(F.when(F.isnull("category_name"), F.col("rows")))).alias(
                "uncategorised_rows"
            ),
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
        )


@dataclass(frozen=True)
class PreviewStar:
    """Star schema computed from the extracts without writing to the warehouse. `sales` also exposes `status`."""

    extracts: Extracts
    first_day: date = model.FIRST_DAY
    last_day: date = model.LAST_DAY

    def sales(self, *columns: str) -> DataFrame:
        read = self.extracts.read

        def join_dimension(
            df: DataFrame,
            dim_name: str,
            get_members: Callable[[], DataFrame],
            dim_columns: Sequence[str],
        ) -> DataFrame:
            key = f"{dim_name}_id"
            attributes = [name for name in dim_columns if name in columns]
            if attributes:
                # Materialize the dimension so Spark knows its size before choosing a broadcast or shuffle join.
                return df.join(materialize(get_members().select(key, *attributes)), key)
            return df.join(
                union_all(table.select(key) for table in self._tables_of(dim_name)),
                key,
                "left_semi",
            )

        orders = read("shop_orders").filter(
            in_date_range("order_date", self.first_day, self.last_day)
        )
        orders = orders.withColumn("full_date", F.to_date("order_date"))
        orders = join_dimension(
            orders, "customer", self.customers, model.CUSTOMER_ATTRIBUTES
        )
        lines = (
            read("shop_order_items")
            .withColumn("line_total", line_total())
            .filter(F.isnotnull("line_total"))
        )
        lines = join_dimension(
            lines,
            "product",
            self.products,
            ("product_name", "category_name", "list_price"),
        )
        return lines.join(orders, "order_id").select(*columns)

    def customers(self) -> DataFrame:
        return self._merged("customer", customer_members)

    def products(self) -> DataFrame:
        members = self._merged(
            "product",
            partial(product_members, categories=self.extracts.read("shop_categories")),
        )
        return members.withColumnRenamed("unit_price", "list_price")

    def ids(self, dim_name: str) -> DataFrame:
        """Return the business keys of the `customer` or `product` dimension."""
        return self._merged(dim_name, lambda current: current.select(f"{dim_name}_id"))

    def days(self) -> DataFrame:
        return build_date_dimension(self.extracts.spark, self.first_day, self.last_day)

    def _tables_of(self, dim_name: str) -> tuple[DataFrame, DataFrame]:
        return self.extracts.read(f"shop_{dim_name}s"), self.extracts.read(
            f"prior_dim_{dim_name}"
        )

    def _merged(
        self, dim_name: str, to_members: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Build dimension members from the current source rows, retaining prior members missing from the source."""
        current, prior = self._tables_of(dim_name)
        members = to_members(current)
        return members.unionByName(
            prior.join(current, f"{dim_name}_id", "left_anti").select(*members.columns)
        )
