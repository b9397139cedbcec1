"""Shared test helpers."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starload.model import EXTRACTS


def get_sample_folder(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_extracts(
    folder: Path, tables: Mapping[str, Iterable[Sequence]], **options
) -> str:
    """Write one Parquet file per extract to `folder`. Extracts missing from `tables` are written empty."""
    for name, spec in EXTRACTS.items():
        records = [
            dict(zip(spec.columns, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(spec.schema))
        pq.write_table(table, folder / f"{name}.parquet", **options)
    return str(folder)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in EXTRACTS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return rows as a multiset. Floats are rounded to 10 significant digits because engines order divisions differently."""
    return Counter(
        tuple(
            float(f"{value:.10g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_tuples(data)
    )


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
