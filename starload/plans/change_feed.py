"""A persisted change feed of inserts, updates and deletes, built by diffing two full extracts of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.text import first_label
from starload.operators.changes import summarize_changes, diff_rows
from starload.operators.joins import join_null_safe
from starload.schema import Field, TableSpec
from starload.sources.tables import Warehouse


def get_change_feed_spec(spec: TableSpec) -> TableSpec:
    """Return a table's change feed spec: full rows plus a `change` count, positive if added and negative if removed."""
    return TableSpec.unconstrained("changes", spec.name, spec.schema).extended(
        Field("change", model.COUNT)
    )


def store_changes(
    warehouse: Warehouse, spec: TableSpec, previous_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Overwrite the table's change feed with the diff from `previous_df` to `current_df` and return the stored feed."""
    feed_table = warehouse.table(get_change_feed_spec(spec))
    feed_table.replace(diff_rows(previous_df, current_df))
    return feed_table.read()


def classify_key_changes(
    previous_df: DataFrame, feed_df: DataFrame, key: str
) -> DataFrame:
    """Return each changed `key_value` with its `action` and its before, after, removed and added row counts.

    All rows with a null key are grouped together.
    """
    affected_df = join_null_safe(
        previous_df.select(key), feed_df.select(key), [key], "left_semi"
    )
    totals_df = join_null_safe(
        summarize_changes(feed_df, key), affected_df.groupBy(key).count(), [key], "left"
    )
    rows_before = F.zeroifnull("count")
    rows_after = rows_before - F.col("rows_removed") + F.col("rows_added")
    return totals_df.select(
        F.col(key).alias("key_value"),
        first_label(
            {
                "insert": rows_before == 0,
                "delete": rows_after == 0,
                "update": F.lit(True),
            }
        ).alias("action"),
        rows_before.alias("rows_before"),
        rows_after.alias("rows_after"),
        "rows_removed",
        "rows_added",
    )
