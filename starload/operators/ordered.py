"""Row numbers, ranks and running aggregates over groups of any size.

A standard window sorts each group in a single task, or the whole table if it is unpartitioned. These
operators instead split rows into similarly sized range partitions, regardless of group boundaries. Each
partition is processed independently, then adjusted using a summary of one or two rows per partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.operators.joins import join_null_safe
from starload.sources.literal import literal_array
from starload.sources.scratch import materialize_with_metric

_PARTITION_ID = "_slice"
_ROW_OFFSET = "_place"
# The lower 33 bits of monotonically_increasing_id hold the row offset within a partition.
_ROW_OFFSET_MASK = 2**33 - 1


def _with_partition_offsets(
    df: DataFrame, order_by: Sequence[Column | str], only: Column | None = None
) -> tuple[DataFrame, int]:
    """Return `df` with partition IDs and row offsets, along with the highest partition ID.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    if only is not None:
        # The counter increments only for rows where it is evaluated.
        row_offset = F.when(only, row_offset)
    indexed_df = df.withColumns(
        {_PARTITION_ID: F.spark_partition_id(), _ROW_OFFSET: row_offset}
    )
    return materialize_with_metric(
        indexed_df, F.coalesce(F.max(_PARTITION_ID), F.lit(0))
    )


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
    only: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `after` + 1 as `output_col`. Without `order_by`, rows are not shuffled.

    If the `only` condition is given, rows that do not match it get null and do not consume a number.
    """
    indexed_df, max_partition_id = _with_partition_offsets(df, order_by, only)
    partition_sizes = (
        dict(indexed_df.groupBy(_PARTITION_ID).agg(F.count(_ROW_OFFSET)).collect())
        if max_partition_id
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in range(max_partition_id)),
            initial=after,
        )
    )
    offset = literal_array(offsets, "bigint")[F.col(_PARTITION_ID)]
    return indexed_df.withColumn(output_col, offset + F.col(_ROW_OFFSET) + 1).drop(
        _PARTITION_ID, _ROW_OFFSET
    )


def rank_descending(
    df: DataFrame, output_col: str, value_col: str, key: str
) -> DataFrame:
    """Add the descending SQL RANK of `value_col` as `output_col`. The unique `key` spreads ties across partitions."""
    numbered_df = number_rows(df, output_col, [F.desc(value_col), key])
    ranks_df = numbered_df.groupBy(value_col).agg(F.min(output_col).alias(output_col))
    return join_null_safe(numbered_df.drop(output_col), ranks_df, [value_col])


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the preceding or following rows in a group, excluding the current row."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def frame(self, group_cols: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        # An expanding window frame runs in linear time, so reverse the sort to aggregate following rows.
        direction = F.desc if self.backwards else F.asc
        return (
            Window.partitionBy(*group_cols)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum over preceding rows, defaulting to 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carry: F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0)),
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum over following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, backwards=True)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates grouped by `group_cols`. `order_by` must uniquely identify rows within a group."""
    indexed_df, max_partition_id = _with_partition_offsets(df, [*group_cols, *order_by])
    partition_keys = [_PARTITION_ID, *group_cols]

    # A group spans partitions only if it contains the first row of a later partition, so both
    # broadcasts below hold at most two rows per shuffle partition.
    boundary_groups_df = indexed_df.filter(
        (F.col(_PARTITION_ID) > 0) & (F.col(_ROW_OFFSET) == 0)
    ).select(*group_cols)
    totals_df = (
        join_null_safe(
            indexed_df, F.broadcast(boundary_groups_df), group_cols, "left_semi"
        )
        .groupBy(*partition_keys)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    carry_df = totals_df.withColumns(
        {
            name: agg.aggregate(name).over(agg.frame(group_cols, [_PARTITION_ID]))
            for name, agg in aggregates.items()
        }
    )
    combined_exprs = {
        name: agg.combine(
            agg.aggregate(agg.value).over(agg.frame(partition_keys, order_by)),
            F.col(name),
        )
        for name, agg in aggregates.items()
    }
    # Use one task per range partition. Hash partitioning could send several ranges of a skewed group to one task.
    repartitioned_df = indexed_df.repartitionById(max_partition_id + 1, _PARTITION_ID)
    joined_df = join_null_safe(
        repartitioned_df, F.broadcast(carry_df), partition_keys, "left"
    )
    return joined_df.withColumns(combined_exprs).drop(_PARTITION_ID, _ROW_OFFSET)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Spark applies the limit within each task before the shuffle, so even large groups shuffle few rows.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)
