"""Diffs between two full snapshots of a table, for sources without change data capture.

Tables are compared as multisets over all columns: duplicates count, nulls are equal and row order is ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.conform import quoted

# Replicate each row in batches of this size, so that no single array has to hold all its copies.
_COPY_BATCH_SIZE = 10_000


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs, with the delta in `change`: negative if removed, positive if added."""
    return _sum_net_changes(
        old_df.withColumn("change", F.lit(-1)).unionByName(
            new_df.withColumn("change", F.lit(1))
        )
    )


def apply_changes(old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Reconstruct the new snapshot by applying the output of `diff_rows` to the old one."""
    num_copies = F.col("change")
    batch_offset = F.col("_made")
    row_counts_df = _sum_net_changes(
        old_df.withColumn("change", F.lit(1)).unionByName(changes_df)
    ).filter(num_copies > 0)
    return (
        row_counts_df.withColumn(
            "_made",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(_COPY_BATCH_SIZE))),
        )
        .withColumn(
            "_copy",
            F.explode(
                F.sequence(
                    F.lit(1),
                    F.least(num_copies - batch_offset, F.lit(_COPY_BATCH_SIZE)),
                )
            ),
        )
        .drop("change", "_made", "_copy")
    )


def summarize_changes(changes_df: DataFrame, key: str) -> DataFrame:
    """Aggregate the output of `diff_rows` into `rows_removed` and `rows_added` per `key`."""
    change, zero = F.col("change"), F.lit(0)
    return changes_df.groupBy(key).agg(
        F.sum(F.greatest(-change, zero)).alias("rows_removed"),
        F.sum(F.greatest(change, zero)).alias("rows_added"),
    )


def _sum_net_changes(changes_df: DataFrame) -> DataFrame:
    group_cols = [quoted(name) for name in changes_df.columns if name != "change"]
    return (
        changes_df.groupBy(*group_cols)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )
