"""SCD Type 2 history and as-of joins for dimensions.

Both expect snapshots with at most one row per key and date. Each window partition is therefore
bounded by the number of dates, regardless of how many raw rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.joins import prepare_for_skew_join


def build_scd2_history(
    snapshots_df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Return one row per period of unchanged attributes, with `version_no`, `valid_from` and exclusive `valid_to`."""
    window = Window.partitionBy(key).orderBy(date_col)
    values = F.struct(*attributes)
    changes_df = snapshots_df.withColumn(
        "_changed", ~F.lag(values).over(window).eqNullSafe(values)
    ).filter("_changed")
    return changes_df.select(
        key,
        F.row_number().over(window).alias("version_no"),
        *attributes,
        F.col(date_col).alias("valid_from"),
        F.lead(date_col).over(window).alias("valid_to"),
    )


def join_as_of(
    df: DataFrame, as_of_date: Column, snapshots_df: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the latest snapshot for its key on or before `as_of_date`.

    A snapshot with a null `date_col` has no lower bound on its validity.
    """
    intervals_df = snapshots_df.withColumn(
        "_until", F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    )
    intervals_df = prepare_for_skew_join(
        intervals_df.withColumnsRenamed({key: "_key", date_col: "_since"})
    )
    join_conditions = [
        F.col(key) == F.col("_key"),
        F.isnull("_since") | (F.col("_since") <= as_of_date),
        F.isnull("_until") | (as_of_date < F.col("_until")),
    ]
    return df.join(intervals_df, join_conditions, "left").drop(
        "_key", "_since", "_until"
    )
