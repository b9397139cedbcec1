"""Validate tables against all of their declared constraints."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.constraints import (
    find_orphan_keys,
    find_duplicate_keys,
    row_rules,
    width_rules,
)
from starload.operators.joins import union_all, union_with_label
from starload.schema import TableSpec


def build_scorecard(
    specs: Iterable[TableSpec], read_table: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Count `failing_rows` per `table_name` and declared `rule`, reading each table with `read_table`.

    All row-level rules share one scan; each key constraint adds a scan of that column only.
    """

    def count_violations(spec: TableSpec) -> DataFrame:
        df = read_table(spec)
        rules = row_rules(spec) | width_rules(spec)
        rule_counts_df = df.agg(
            *(
                F.count_if(is_violated).alias(name)
                for name, is_violated in rules.items()
            )
        )
        key_violations = {
            f"repeated_{key}": find_duplicate_keys(df.filter(F.isnotnull(key)), key)
            for key in spec.unique_keys
        }
        for column, parent in spec.foreign_keys.items():
            key_violations[f"unknown_{column}"] = find_orphan_keys(
                df, read_table(parent), column
            )
        failing_rows = F.zeroifnull(F.sum("row_count")).alias("failing_rows")
        key_count_dfs = (
            keys_df.agg(F.lit(rule).alias("rule"), failing_rows)
            for rule, keys_df in key_violations.items()
        )
        return union_all(
            [
                rule_counts_df.unpivot([], list(rules), "rule", "failing_rows"),
                *key_count_dfs,
            ]
        )

    return union_with_label(
        "table_name", {spec.name: count_violations(spec) for spec in specs}
    )
