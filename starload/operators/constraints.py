"""Distributed table constraint checks: NOT NULL, CHECK, maximum length, unique keys and foreign keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import all_labels, first_label, stored_length
from starload.operators.joins import select_distinct_keys, with_match_flag
from starload.schema import TableSpec
from starload.sources.scratch import materialize


class ConstraintError(ValueError):
    """Raised when a load violates table constraints. `violations` maps each failed rule to its row count.

    When known, `offered_rows` is the input row count and `violating_rows` is the number of rows that fail any rule.
    """

    def __init__(
        self,
        table: str,
        violations: Mapping[str, int],
        offered_rows: int | None,
        violating_rows: int | None,
    ):
        self.violations = dict(violations)
        self.offered_rows = offered_rows
        self.violating_rows = violating_rows
        details = ", ".join(
            f"{rule} ({count} rows)" for rule, count in violations.items()
        )
        super().__init__(f"{table} refused the load: {details}")

    @classmethod
    def raise_for(
        cls,
        spec: TableSpec,
        counts: Mapping[str, int],
        offered_rows: int | None = None,
        violating_rows: int | None = None,
    ) -> None:
        """Raise if any rule has a nonzero violation count."""
        if violations := {rule: count for rule, count in counts.items() if count}:
            raise cls(spec.qualified_name, violations, offered_rows, violating_rows)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. An empty input evaluates to false."""
    return reduce(or_, conditions, F.lit(False))


def null_rules(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate for each required column that is true where the column is null."""
    return {f"null_{name}": F.isnull(name) for name in spec.required}


def check_rules(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate for each CHECK constraint that is true where the check fails."""
    return {
        f"bad_{name}": ~F.expr(condition) for name, condition in spec.checks.items()
    }


def width_rules(spec: TableSpec) -> dict[str, Column]:
    """Return a predicate for each length-limited string column that is true where the value is too long."""
    return {
        f"long_{name}": stored_length(name) > max_length
        for name, max_length in spec.widths.items()
    }


def row_rules(spec: TableSpec) -> dict[str, Column]:
    """Return the row-level rules enforced on every write."""
    return null_rules(spec) | check_rules(spec)


def with_foreign_key_rules(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `df` with a match flag per foreign key, and the predicates that identify orphan rows."""
    for column, parent_df in parents.items():
        df = with_match_flag(
            df, select_distinct_keys(parent_df, column), column, f"_has_{column}"
        )
    return df, {
        f"unknown_{column}": F.isnotnull(column) & ~F.col(f"_has_{column}")
        for column in parents
    }


def find_missing_values(
    df: DataFrame, row_key: str, required_cols: Sequence[str]
) -> DataFrame:
    """Return `row_key` and `column_name` for each null in a required column."""
    null_checks = {name: F.isnull(name) for name in required_cols}
    return df.filter(any_of(null_checks.values())).select(
        F.col(row_key).alias("row_key"),
        F.explode(all_labels(null_checks)).alias("column_name"),
    )


def find_overlong_values(
    df: DataFrame, row_key: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return `row_key`, `column_name`, `max_length` and `actual_length` for each value over its length limit."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(max_length).alias("max_length"),
            stored_length(name).alias("actual_length"),
        )
        for name, max_length in max_lengths.items()
    ]
    lengths_df = df.select(
        F.col(row_key).alias("row_key"), F.inline(F.array(*length_structs))
    )
    return lengths_df.filter(F.col("actual_length") > F.col("max_length"))


def find_check_violations(df: DataFrame, spec: TableSpec, column: str) -> DataFrame:
    """Return the rows where the CHECK constraint on `column` evaluates to false."""
    return df.filter(~F.expr(spec.checks[column]))


def count_rows_per_key(
    df: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return each key's `row_count` and its number of `distinct_rows` over `compare_cols`."""
    versions_df = df.groupBy(*dict.fromkeys([*keys, *compare_cols])).agg(
        F.count("*").alias("copies")
    )
    return versions_df.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def count_duplicate_key_rows(df: DataFrame, keys: Sequence[str]) -> dict[str, int]:
    """Count the rows with a duplicate value in each unique key column. The columns must have the same type."""
    duplicates_df = find_duplicate_keys(
        df.unpivot([], list(keys), "key", "value"), "key", "value"
    )
    return {
        f"repeated_{key}": count
        for key, count in duplicates_df.groupBy("key").sum("row_count").collect()
    }


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null child keys missing from the parent, with their `row_count`."""
    key_counts_df = (
        child_df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts_df.join(parent_df.select(key).distinct(), key, "left_anti")


def with_rejection_reason(
    df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a `reason` column with the first type of constraint the row violates, or null if there is none.

    `parents` maps each foreign key column to the accepted rows of its parent table. All rows with
    a duplicate primary key are rejected, since there is no way to tell which one is correct.
    """
    key = spec.primary_key
    flagged_df = with_match_flag(
        df, materialize(find_duplicate_keys(df, key)), key, "_repeated"
    )
    for column in spec.foreign_keys:
        flagged_df = with_match_flag(
            flagged_df, parents[column], column, f"_has_{column}"
        )
    reason = first_label(
        {
            "null_value": any_of(null_rules(spec).values()),
            "repeated_key": F.col("_repeated"),
            "bad_value": any_of(check_rules(spec).values()),
            "missing_parent": any_of(
                F.isnotnull(column) & ~F.col(f"_has_{column}")
                for column in spec.foreign_keys
            ),
        }
    )
    return flagged_df.select(*df.columns, reason.alias("reason"))
