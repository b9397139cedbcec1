"""SCD Type 1 merges, which overwrite attributes and keep no history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.text import first_label, joined_labels


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation reduces hot keys before the shuffle."""
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.max_by(values, F.struct(*order_by)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def merge_dimension(
    target_df: DataFrame, source_df: DataFrame, business_key: str
) -> DataFrame:
    """Return the result of upserting `source_df` into `target_df`, using a single join.

    Matched rows take the source values, including nulls, and keep target-only columns such as the
    surrogate key. Rows missing from the source are retained. New rows have nulls in target-only columns.
    Duplicate source keys remain duplicated in the result, where the table's constraints reject them.
    """
    attributes = [name for name in source_df.columns if name != business_key]
    updates_df = source_df.select(business_key, F.struct(*attributes).alias("_update"))
    merged_values = F.coalesce("_update", F.struct(*attributes))
    merged_df = target_df.join(updates_df, business_key, "full").withColumns(
        {name: merged_values[name] for name in attributes}
    )
    return merged_df.select(*target_df.columns)


def classify_merge_actions(
    target_df: DataFrame,
    source_df: DataFrame,
    business_key: str,
    surrogate_key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Preview each member's merge action (`insert`, `keep`, `update` or `unchanged`) and changed columns."""
    old_df = target_df.select(
        business_key, surrogate_key, F.struct(*attributes).alias("old")
    )
    new_df = source_df.select(business_key, F.struct(*attributes).alias("new"))
    changed_cols = joined_labels(
        {
            name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
            for name in attributes
        }
    )
    action = first_label(
        {
            "insert": F.isnull("old"),
            "keep": F.isnull("new"),
            "update": changed_cols != "",
            "unchanged": F.lit(True),
        }
    )
    return old_df.join(new_df, business_key, "full").select(
        business_key,
        action.alias("action"),
        surrogate_key,
        F.when(action == "update", changed_cols).alias("changed_columns"),
    )
