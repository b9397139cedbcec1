"""Relational database source and sink, using Spark's JDBC connector."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import IntegralType

from starload.schema import split_name
from starload.session import is_local

URL_SETTING = "spark.starload.jdbc.url"
WRITE_ATTEMPTS = 3
# Without preferTimestampNTZ, timezone-naive database timestamps would shift by the session time zone.
CONNECTOR_OPTIONS = {
    "fetchsize": 10_000,
    "batchsize": 10_000,
    "preferTimestampNTZ": True,
}
# Disable the log file and serialize writers with table locks, which is faster than contending for the last page.
EMBEDDED_DERBY = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "-1",
}


@dataclass(frozen=True)
class Database:
    """A JDBC connection. `options` (user, password, encryption, etc.) are passed through to the connector.

    `connections` limits how many tasks use the database concurrently. `quote` is its identifier quote character.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    quote: str = '"'

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._reader().load(query=sql)

    def read(
        self, table: str, namespace: str, partition_column: str | None = None
    ) -> DataFrame:
        """Read a table in parallel ranges of `partition_column`, which defaults to its first integer column."""
        table_name = _qualified_name(namespace, table)
        unpartitioned_df = self._reader().load(dbtable=table_name)
        integer_columns = (
            col.name
            for col in unpartitioned_df.schema
            if isinstance(col.dataType, IntegralType)
        )
        partition_column = partition_column or next(integer_columns, None)
        if partition_column is None:
            return unpartitioned_df
        column = f"{self.quote}{partition_column.replace(self.quote, self.quote * 2)}{self.quote}"
        low, high = self.query(
            f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table_name}"
        ).first()
        if low is None:
            return unpartitioned_df
        return self._reader().load(
            dbtable=table_name,
            partitionColumn=partition_column,
            lowerBound=low,
            upperBound=high,
        )

    def replace(self, rows: DataFrame, table: str, namespace: str) -> int:
        """Truncate a table, keeping its definition, and insert `rows`. Create the table if it is missing.

        A task that fails just after committing inserts duplicates when retried, so the row count is
        verified afterwards and the table is reloaded on a mismatch.
        """
        table_name = _qualified_name(namespace, table)
        row_count = rows.count()
        for _ in range(WRITE_ATTEMPTS):
            rows.write.format("jdbc").options(**self._options()).save(
                mode="overwrite", dbtable=table_name, truncate=True
            )
            if (
                self.query(f"SELECT COUNT(*) AS stored_rows FROM {table_name}").first()[
                    0
                ]
                == row_count
            ):
                return row_count
        raise RuntimeError(
            f"{table_name} did not hold the rows sent to it after {WRITE_ATTEMPTS} attempts"
        )

    def _options(self) -> dict[str, object]:
        return {
            **CONNECTOR_OPTIONS,
            "numPartitions": self.connections,
            **self.options,
            "url": self.url,
        }

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self._options())


def _qualified_name(namespace: str, table: str) -> str:
    return ".".join(split_name(f"{namespace}.{table}"))


@contextmanager
def session_database(spark: SparkSession) -> Iterator[Database]:
    """The database named by `spark.starload.jdbc.url`.

    A local session without that setting gets a new in-memory Derby database for the length of the
    block. It opens no port and only this process sees it, which is why a cluster cannot use it.
    """
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    if not is_local(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    for name, value in EMBEDDED_DERBY.items():
        spark._jvm.System.setProperty(name, spark._jvm.System.getProperty(name, value))
    url = f"jdbc:derby:memory:starload{uuid4().hex}"
    try:
        yield Database(spark, f"{url};create=true")
    finally:
        # Derby signals a successful drop by raising an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")
