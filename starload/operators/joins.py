"""Join and union helpers designed to avoid straggler tasks on skewed keys.

No broadcast is forced here. Spark broadcasts a side if it is small enough, and otherwise
shuffles both sides and splits the skewed partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with `union_all`, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def prepare_for_skew_join(lookup_df: DataFrame) -> DataFrame:
    """Prepare an aggregate or window result to be joined on its partition key with potentially skewed data.

    Adaptive query execution splits a skewed partition only if both sides were shuffled for the join
    itself. A side already partitioned by the join key would skip that shuffle, preventing the split.
    If the result is likely to be small, `materialize` it instead: that also lets Spark broadcast it
    without first shuffling the other side.
    """
    return lookup_df.hint("rebalance")


def select_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of `key`, prepared for a skew join."""
    return prepare_for_skew_join(df.select(key).dropna().distinct())


def with_match_flag(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add `flag_col`, indicating whether the row's key exists in `parent_df`. Parent keys must be unique."""
    return df.join(
        parent_df.select(key, F.lit(True).alias(flag_col)), key, "left"
    ).fillna({flag_col: False})


def denormalize(
    child_df: DataFrame, parent_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Left join the parent's `columns` onto the child rows. Unmatched rows get nulls."""
    return child_df.join(parent_df.select(key, *columns), key, "left")


def resolve_surrogate_key(
    df: DataFrame, dimension_df: DataFrame, business_key: str, surrogate_key: str
) -> DataFrame:
    """Replace a business key with its surrogate key, dropping rows with no match in the dimension."""
    return df.join(dimension_df.select(business_key, surrogate_key), business_key).drop(
        business_key
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns.

    Spark shuffles null-safe joins on derived keys, so neither side needs `prepare_for_skew_join`.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
