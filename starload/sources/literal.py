"""Build DataFrames and columns from small collections of values on the driver."""

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from `rows`. Using Arrow avoids Python workers and gives Spark size statistics."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(values: Sequence[float], element_type: str) -> Column:
    """Create an array literal, sending the values in one JVM call where `lit` would make one per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
