"""Read a directory of Parquet extracts as a source system."""

import re
from collections.abc import Mapping
from string import Formatter
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from starload.model import EXTRACTS
from starload.schema import IDENTIFIER, TableSpec
from starload.session import configure_session


class Source(Protocol):
    """Interface for a source system that can be ingested into staging."""

    def read(self, table: str, namespace: str) -> DataFrame:
        """Read a full table."""

    def query(self, sql: str) -> DataFrame:
        """Run a query against the source and return its result."""


class Extracts:
    """A source whose tables are stored as `<folder>/<table>.parquet`.

    Only the tables in `layouts` can be read, each with its declared schema. With `layouts=None`,
    any table in the folder can be read and its schema is inferred from the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layouts: Mapping[str, TableSpec] | None = EXTRACTS,
    ):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")
        self.layouts = layouts

    def read(self, table: str, namespace: str | None = None) -> DataFrame:
        """Read a full table. Extracts have no namespaces, so `namespace` is ignored."""
        if not re.fullmatch(IDENTIFIER, table) or (
            self.layouts is not None and table not in self.layouts
        ):
            raise LookupError(f"no extract is named {table!r}")
        reader = (
            self.spark.read
            if self.layouts is None
            else self.spark.read.schema(self.layouts[table].schema)
        )
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query that references extracts by placeholder, as in `SELECT * FROM {shop_orders}`."""
        table_names = {name for _, name, _, _ in Formatter().parse(sql) if name}
        return self.spark.sql(sql, **{name: self.read(name) for name in table_names})
