"""Exact summaries of tables and groups: counts, profiles, fingerprints, shares and medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starload.functions.money import safe_divide
from starload.functions.text import first_label
from starload.operators.conform import quoted
from starload.operators.joins import join_null_safe, union_with_label
from starload.sources.literal import literal_rows
from starload.sources.scratch import materialize


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`. Tables are counted separately, so an empty table reports 0."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and distinct counts, top value frequency and maximum string length.

    Grouping sets count the values of all columns in a single scan while preserving their types.
    """
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    value_counts_df = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
        first_label({name: F.grouping(name) == 0 for name in df.columns}).alias(
            "_column"
        ),
        F.count("*").alias("_rows"),
    )
    # A grouping set nulls out all other columns, so any non-null value belongs to the profiled column.
    has_value = F.greatest(F.lit(False), *map(F.isnotnull, df.columns))
    stats_df = value_counts_df.groupBy(F.col("_column").alias("column_name")).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(F.when(~has_value, F.col("_rows"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.max(F.when(has_value, F.col("_rows"))).alias("top_frequency"),
        F.max(F.length(F.coalesce(*string_cols, F.lit(None).cast("string")))).alias(
            "max_length"
        ),
    )
    column_names_df = literal_rows(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    count_cols = ["row_count", "null_count", "distinct_count", "top_frequency"]
    return column_names_df.join(stats_df, "column_name", "left").fillna(0, count_cols)


def fingerprint(columns: Sequence[str]) -> Column:
    """Build an order-independent checksum aggregate that is equal for equal multisets of rows."""
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    values = [quoted(name) for name in columns]
    return F.sum(F.xxhash64(*values, *map(F.isnull, values)).cast("decimal(28,0)"))


def with_share(
    totals_df: DataFrame, output_col: str, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each row's share of its group's `value_col` total as `output_col`, or null if the total is 0."""
    totals_df = materialize(totals_df)
    group_totals_df = totals_df.groupBy(*group_cols).agg(
        F.sum(value_col).alias(output_col)
    )
    return join_null_safe(totals_df, group_totals_df, group_cols).withColumn(
        output_col, safe_divide(F.col(value_col), F.col(output_col))
    )


def mark_median_rows(
    histogram_df: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add a `middle` column with the value for each group's one or two median rows, and null elsewhere.

    The mean of `middle` is the exact median of the non-null values. `histogram_df` has one row per
    group and value, so the window size depends on cardinality rather than the raw row count.
    """
    weight = F.when(F.isnotnull(value_col), F.col(count_col))
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    cumulative = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram_df.withColumn(
        "middle",
        F.when(
            total.between(2 * (cumulative - weight), 2 * cumulative), F.col(value_col)
        ),
    )
