"""Conform DataFrames to a target schema: match columns by name, cast types and apply defaults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starload.functions.conversion import Conversion, convert
from starload.functions.dates import timestamp_ntz_literal, utc_now
from starload.functions.text import joined_labels
from starload.schema import GeneratedDefault, TableSpec


def quoted(name: str) -> Column:
    """Return a column reference for `name`, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def conform_to_schema(
    df: DataFrame, schema: StructType, allow_truncation: bool = True
) -> DataFrame:
    """Reorder and cast columns to `schema`, matching names case-insensitively.

    Missing columns are filled with null and extra columns raise an error. Values that cannot be cast
    fail the job. Lossy casts (rounding or truncation) also fail unless `allow_truncation` is set.
    """
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_fields = _columns_by_name(df)
    if extra_cols := source_fields.keys() - {name.lower() for name in schema.names}:
        raise ValueError(f"the sink has no column for {', '.join(sorted(extra_cols))}")

    def conform_column(target: StructField) -> Column:
        source = source_fields.get(target.name.lower())
        if source is None:
            return F.lit(None).cast(target.dataType)
        source_col = quoted(source.name)
        if source.dataType == target.dataType:
            return source_col
        converted_col, is_lossy = convert(source_col, source.dataType, target.dataType)
        is_invalid = source_col.isNotNull() & converted_col.isNull()
        cast_error = F.raise_error(
            F.lit(
                f"a value of {target.name} does not fit {target.dataType.simpleString()}"
            )
        )
        return F.when(
            is_invalid if allow_truncation else is_invalid | is_lossy, cast_error
        ).otherwise(converted_col)

    return df.select(*(conform_column(target).alias(target.name) for target in schema))


def get_conversions(df: DataFrame, schema: StructType) -> dict[str, Conversion]:
    """Return a conversion for each column of `df` whose type differs from `schema`."""
    source_fields = _columns_by_name(df)
    field_pairs = (
        (source_fields.get(target.name.lower()), target) for target in schema
    )
    return {
        source.name: convert(quoted(source.name), source.dataType, target.dataType)
        for source, target in field_pairs
        if source and source.dataType != target.dataType
    }


def try_conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in `schema`. Invalid values become null and their columns are listed in `invalid_columns`."""
    converted_cols = {
        name: conversion.value
        for name, conversion in get_conversions(df, schema).items()
    }
    invalid_flags = {
        name: quoted(name).isNotNull() & value.isNull()
        for name, value in converted_cols.items()
    }
    return df.withColumns(
        {**converted_cols, "invalid_columns": joined_labels(invalid_flags)}
    )


def apply_defaults(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> DataFrame:
    """Add missing columns that have a default. Nulls in existing columns are preserved.

    `now` overrides the current UTC timestamp.
    """
    current_ts = utc_now() if now is None else timestamp_ntz_literal(now)
    source_fields = _columns_by_name(df)
    missing_fields = [
        field
        for field in spec.fields
        if field.default is not None and field.name.lower() not in source_fields
    ]
    return df.withColumns(
        {
            field.name: (
                current_ts
                if field.default is GeneratedDefault.UTC_NOW
                else F.lit(field.default).cast(field.type)
            )
            for field in missing_fields
        }
    )


def _columns_by_name(df: DataFrame) -> dict[str, StructField]:
    fields = {field.name.lower(): field for field in df.schema}
    if len(fields) < len(df.columns):
        raise ValueError(f"column names repeat: {', '.join(df.columns)}")
    return fields
