"""Corpus mixing to target sizes by entropy balancing (Hainmueller, 2012), using built-in Spark functions.

Finds per-document sampling rates that meet every group's target word count while minimizing relative
entropy to sampling each word once. A document's rate is the exponential of the sum of its groups'
multipliers, clipped to the cap. The multipliers are solved by Newton's method on the convex dual
(see `balancing`). Groups and their targets stay in DataFrames throughout, so high-cardinality
grouping columns, such as the host in a web crawl, are supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.balancing import solve_rates
from starload.llm.expressions import (
    indices,
    materialize_lookup_table,
    null_to_empty,
    text_variant_hash,
)
from starload.operators.joins import union_all
from starload.operators.ordered import sum_before, with_running_aggregates
from starload.sources.scratch import materialize, materialize_with_metric


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")


def compute_document_sizes(docs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each row's `doc_id`, `group_cols`, text hash (`variant`) and word count (`size`) for mixing."""
    return docs.select(
        "doc_id",
        *group_cols,
        text_variant_hash("text").alias("variant"),
        word_count("text").alias("size"),
    )


def compute_group_sizes(sizes_df: DataFrame, group_col: str) -> DataFrame:
    """Return the total `size` for each value of `group_col`, including null."""
    return sizes_df.groupBy(group_col).agg(F.zeroifnull(F.sum("size")).alias("size"))


def allocate_targets(
    groups_df: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Add a `target` column that allocates `fraction` of the total `size` across groups by their positive `weight`.

    Targets are capped at `max_copies` times the group's size. The excess is redistributed by weight
    among the remaining groups until none exceeds its cap.
    """
    groups_df, total_size = materialize_with_metric(
        groups_df, F.zeroifnull(F.sum("size"))
    )
    cap = max_copies * F.col("size")
    weight = F.col("weight")
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = weight * next_scale > cap
        capped_size, uncapped_weight = groups_df.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_scale = (
            (fraction * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
    return groups_df.withColumn("target", F.least(cap, weight * scale))


def balance_mix(
    sizes_df: DataFrame, targets: Mapping[str, DataFrame], max_copies: int = 2
) -> DataFrame:
    """Add a sampling `rate` and integer `copies`, capped at `max_copies`, so each group's `size` meets its target.

    `targets` maps one or more grouping columns to a DataFrame of that column's distinct values and
    their `target` word counts; null is a valid group. Rows in a group without a positive target get
    zero copies. A null size counts as 0, and duplicate rows are separate documents. Raises `ValueError`
    if the targets are jointly infeasible. Rounding is deterministic, based on a hash of `doc_id`, and
    keeps each combination of groups within half a document of its allocation. Other columns are
    preserved but go through a shuffle, so omit the texts here and pass them to `resample_documents`.
    """
    group_exprs = {
        f"group_{index}": _group(index, column) for index, column in enumerate(targets)
    }
    keys = list(group_exprs)
    key_cols = (expr.alias(key) for key, expr in group_exprs.items())
    rows_df = sizes_df.select(
        "doc_id",
        F.zeroifnull("size").alias("size"),
        *key_cols,
        F.struct("*").alias("row"),
    )
    cells_df = (
        rows_df.groupBy(*keys)
        .agg(F.sum("size").alias("size"))
        .filter(F.col("size") > 0)
    )
    targets_df = union_all(
        df.select(expr.alias("group"), F.col("target").cast("double")).filter(
            F.col("target") > 0
        )
        for expr, df in zip(group_exprs.values(), targets.values())
    )
    solved_df = solve_rates(
        materialize(cells_df), keys, materialize(targets_df), max_copies
    )
    # Floating-point sums vary slightly between runs, so round the rates to keep copy counts deterministic.
    rates_df = solved_df.select(
        *keys,
        F.round("rate", 6).alias("rate"),
        F.monotonically_increasing_id().alias("cell"),
    )
    rounded_df = _round_to_copies(
        rows_df.join(materialize_lookup_table(rates_df), keys, "left")
        .drop(*keys)
        .fillna({"rate": 0, "cell": -1})
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in sizes_df.columns
        if name.lower() not in ("rate", "copies")
    )
    return rounded_df.select(*input_cols, "rate", "copies")


def resample_documents(
    docs: DataFrame, plan_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Emit the planned number of copies of each row, adding or overwriting a zero-based `copy` column.

    `plan_df` is the result of `balance_mix` on `compute_document_sizes(docs, group_cols)`. It is reduced
    to one sampling rule per combination of groups and joined as a lookup table to avoid shuffling the
    texts. The only exceptions to the rules are rows that share an id but have different copy counts.
    These are looked up individually, and duplicates among them are merged into one row with their
    combined copy count. Nulls are treated as ordinary values.
    """
    join_keys = ["cell", "draw", "variant"]
    sampling_cols = F.struct(*group_cols).alias("cell"), _sampling_hash().alias("draw")
    keyed_plan_df = materialize(
        plan_df.select(*sampling_cols, "variant", "rate", "copies")
    )
    row_hash = F.col("draw")
    is_rounded_up = F.col("copies") > F.floor("rate")
    rules_df = materialize_lookup_table(
        keyed_plan_df.groupBy("cell").agg(
            F.floor(F.min("rate")).alias("whole"),
            F.min(F.when(~is_rounded_up, row_hash)).alias("first_unserved"),
            F.max(F.when(is_rounded_up, row_hash)).alias("last_served"),
        )
    )
    has_extra_copy = (
        F.isnull("first_unserved")
        | (row_hash < F.col("first_unserved"))
        | row_hash.eqNullSafe(F.col("last_served"))
    )
    rule_copies = F.col("whole") + has_extra_copy.cast("long")
    grouped_plan = keyed_plan_df.join(rules_df, "cell").groupBy(*join_keys)
    totals_df = grouped_plan.agg(
        F.sum("copies").alias("copies"), F.sum(rule_copies).alias("ruled")
    )
    overrides_df = materialize_lookup_table(
        totals_df.filter("copies != ruled").drop("ruled")
    )

    rows_df = docs.select(
        *sampling_cols,
        text_variant_hash("text").alias("variant"),
        F.struct("*").alias("row"),
    )
    rule_based_df = (
        rows_df.join(overrides_df, join_keys, "left_anti")
        .join(rules_df, "cell")
        .select("row", rule_copies.alias("copies"))
    )
    overridden_df = (
        rows_df.join(overrides_df, join_keys)
        .dropDuplicates(join_keys)
        .select("row", "copies")
    )
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() != "copy"
    )
    return rule_based_df.union(overridden_df).select(
        *input_cols, F.explode(indices(F.col("copies"))).alias("copy")
    )


def _sampling_hash() -> Column:
    return F.xxhash64("doc_id")


def _group(index: int, column: str) -> Column:
    """Build a non-null group key, prefixed with `index` to avoid collisions between grouping columns."""
    return F.concat_ws("=", F.lit(str(index)), F.col(column).cast("string"))


def _round_to_copies(df: DataFrame) -> DataFrame:
    """Assign each row floor(rate) copies, plus one more for rows that fit in their cell's fractional budget.

    The budget is the cell's total size times the fractional part of its rate. Rows are rounded up in
    hash order until one exceeds the budget. The remaining row whose size is closest to the unused
    budget is then also rounded up, if that reduces the rounding error.
    """
    size = F.col("size")
    fraction = F.col("rate") - F.floor("rate")
    hashed_df = df.withColumns(
        {"draw": _sampling_hash(), "serial": F.monotonically_increasing_id()}
    )
    cumulative_df = materialize(
        with_running_aggregates(
            hashed_df, ["cell"], ["draw", "size", "serial"], before=sum_before(size)
        )
    )
    budgets_df = cumulative_df.groupBy("cell").agg(
        (F.sum(size) * F.max(fraction)).alias("budget")
    )
    within_budget = (fraction > 0) & (F.col("before") + size <= F.col("budget"))
    flagged_df = cumulative_df.join(
        materialize_lookup_table(budgets_df), "cell"
    ).withColumn("fits", within_budget)
    remainders_df = flagged_df.groupBy("cell").agg(
        (F.max("budget") - F.sum(size * F.col("fits").cast("int"))).alias("rest")
    )
    rounding_error = F.abs(size - F.col("rest"))
    best_fit_df = (
        flagged_df.join(materialize_lookup_table(remainders_df), "cell")
        .filter(~F.col("fits") & (rounding_error < F.col("rest")))
        .groupBy("cell")
        .agg(F.min_by("serial", F.struct(rounding_error, "draw")).alias("closer"))
    )
    has_extra_copy = F.col("fits") | F.col("serial").eqNullSafe(F.col("closer"))
    copies = F.floor("rate").cast("int") + has_extra_copy.cast("int")
    return flagged_df.join(
        materialize_lookup_table(best_fit_df), "cell", "left"
    ).withColumn("copies", copies)
