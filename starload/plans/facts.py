"""Load the sales fact table, which has one row per order line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.money import line_total
from starload.operators.joins import resolve_surrogate_key
from starload.operators.summaries import fingerprint
from starload.schema import Field, TableSpec
from starload.session import run_concurrently
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.tables import Warehouse

DAILY_FACT_SALES = model.FACT_SALES.extended(partition_by="date_sk")
UNSTORABLE_SALES = TableSpec(
    "quarantine",
    "unstorable_sales",
    (
        Field("order_item_id", model.ID),
        *(Field(column.name, column.type) for column in model.FACT_SALES.fields[1:]),
    ),
)
_FACT_VALUES = model.FACT_SALES.columns[1:]


def resolve_order_keys(warehouse: Warehouse, orders: DataFrame) -> DataFrame:
    """Return `order_id`, `date_sk` and `customer_sk` for orders that match the date and customer dimensions."""
    headers = orders.select(
        "order_id", "customer_id", F.to_date("order_date").alias("full_date")
    )
    with_date_sk = resolve_surrogate_key(
        headers, warehouse.existing(model.DIM_DATE).read(), "full_date", "date_sk"
    )
    return resolve_surrogate_key(
        with_date_sk,
        warehouse.existing(model.DIM_CUSTOMER).read(),
        "customer_id",
        "customer_sk",
    )


def resolve_line_keys(
    warehouse: Warehouse, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Resolve `product_sk`, dropping unknown products, and join each line to every matching row in `headers`."""
    with_product_sk = resolve_surrogate_key(
        lines, warehouse.existing(model.DIM_PRODUCT).read(), "product_id", "product_sk"
    )
    return (
        with_product_sk.join(headers, "order_id")
        .withColumn("line_total", line_total())
        .select(UNSTORABLE_SALES.columns)
    )


def build_fact_candidates(
    warehouse: Warehouse, lines: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the order lines that match all dimensions. `line_total` is null if the fact table cannot store it.

    Date and customer keys are resolved on the order headers before joining the much larger lines table.
    Rows are neither deduplicated nor filtered by order status.
    """
    return resolve_line_keys(warehouse, lines, resolve_order_keys(warehouse, orders))


def load_fact(warehouse: Warehouse, candidates: DataFrame, by_day: bool = False) -> int:
    """Overwrite the fact table with the valid candidates and the quarantine table with the invalid ones.

    The fact table is written once. Validity is known before the joins, so the quarantine write only
    joins the few invalid lines. Partitioning with `by_day` costs an extra shuffle but enables
    backfills, corrections and partition pruning on `date_sk`.
    """
    valid_rows, invalid_rows = _split_candidates(candidates)
    writes = (
        lambda: _replace_fact(warehouse, valid_rows, by_day),
        lambda: warehouse.table(UNSTORABLE_SALES).replace(invalid_rows),
    )
    row_count, _ = run_concurrently(warehouse.spark, writes)
    return row_count


def load_fact_strictly(
    warehouse: Warehouse, candidates: DataFrame, by_day: bool = False
) -> int:
    """Overwrite the fact table with all candidates, or raise `ConstraintError` and leave it unchanged."""
    row_count = _replace_fact(warehouse, candidates.select(_FACT_VALUES), by_day)
    warehouse.table(UNSTORABLE_SALES).drop()
    return row_count


@scratch_scope()
def backfill_days(warehouse: Warehouse, candidates: DataFrame) -> list[int]:
    """Backfill the partitioned fact table for late-arriving dimension members and return the rewritten date keys.

    Surrogate keys increase monotonically, so new members are those above the fact table's watermarks.
    Only their lines are joined, and the join is skipped if there are no new members. Existing rows keep
    their keys. Use `correct_days` to detect changes in the order lines themselves.
    """
    fact = warehouse.table(DAILY_FACT_SALES)
    current_watermarks = _get_last_dimension_keys(warehouse)
    stored_watermarks = fact.version().marks
    if current_watermarks.items() <= stored_watermarks.items():
        return []
    is_new_customer, is_new_product = (
        F.col(key) > stored_watermarks[key] if key in stored_watermarks else F.lit(True)
        for key in current_watermarks
    )
    # Each predicate references a single dimension, so Spark can push it down below the joins.
    new_rows = materialize(
        candidates.filter(is_new_customer).unionByName(
            candidates.filter(~is_new_customer & is_new_product)
        )
    )
    valid_rows, invalid_rows = _split_candidates(new_rows)
    date_keys = sorted(
        date_sk for (date_sk,) in valid_rows.select("date_sk").distinct().collect()
    )
    is_existing = ~is_new_customer & ~is_new_product
    warehouse.table(UNSTORABLE_SALES).update(
        lambda stored: stored.filter(is_existing).unionByName(invalid_rows)
    )
    rows = (
        fact.read(date_keys)
        .filter(is_existing)
        .unionByName(valid_rows, allowMissingColumns=True)
    )
    fact.replace_partitions(
        date_keys,
        rows,
        keys_after=fact.last_key(),
        check_keys=False,
        marks=current_watermarks,
    )
    return date_keys


def correct_days(warehouse: Warehouse, candidates: DataFrame) -> list[int]:
    """Overwrite the fact partitions that differ from the candidates and return their date keys.

    Partitions are compared by row count and fingerprint, which detects late, updated and deleted
    lines. Rewritten rows get new surrogate keys; files in other partitions are untouched. The
    quarantine table is compared in the same pass.
    """
    fact = warehouse.table(DAILY_FACT_SALES)
    quarantine = warehouse.table(UNSTORABLE_SALES)
    changes = _find_changed_days(
        candidates, fact.read().unionByName(quarantine.read(), allowMissingColumns=True)
    )
    if not changes:
        return []
    date_keys = sorted(date_sk for date_sk, is_storable in changes if is_storable)
    on_changed_day = F.col("date_sk").isin([date_sk for date_sk, _ in changes])
    valid_rows, invalid_rows = _split_candidates(candidates.filter(on_changed_day))
    options = {
        "keys_after": fact.last_key(),
        "check_keys": False,
        "marks": _get_last_dimension_keys(warehouse),
    }
    writes = (
        lambda: fact.replace_partitions(
            date_keys, valid_rows.filter(F.col("date_sk").isin(date_keys)), **options
        ),
        lambda: quarantine.update(
            lambda stored: stored.filter(~on_changed_day).unionByName(invalid_rows)
        ),
    )
    run_concurrently(warehouse.spark, writes)
    return date_keys


def _split_candidates(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into valid rows (fact columns only) and invalid rows (null `line_total`)."""
    is_storable = F.isnotnull("line_total")
    return candidates.filter(is_storable).select(_FACT_VALUES), candidates.filter(
        ~is_storable
    )


def _replace_fact(warehouse: Warehouse, rows: DataFrame, by_day: bool) -> int:
    fact = warehouse.table(DAILY_FACT_SALES if by_day else model.FACT_SALES)
    return fact.replace(
        rows, keys_after=0, check_keys=False, marks=_get_last_dimension_keys(warehouse)
    )


def _get_last_dimension_keys(warehouse: Warehouse) -> dict[str, int]:
    return {
        spec.primary_key: warehouse.table(spec).last_key()
        for spec in (model.DIM_CUSTOMER, model.DIM_PRODUCT)
    }


def _find_changed_days(
    source_df: DataFrame, target_df: DataFrame
) -> list[tuple[int, bool]]:
    """Return the `(date_sk, is_storable)` groups whose row count or fingerprint differs between source and target."""
    keys = ["date_sk", "is_storable"]

    def summarize(lines: DataFrame, alias: str) -> DataFrame:
        summary = F.struct(
            F.count("*").alias("rows"), fingerprint(_FACT_VALUES).alias("hash")
        )
        return (
            lines.withColumn("is_storable", F.isnotnull("line_total"))
            .groupBy(keys)
            .agg(summary.alias(alias))
        )

    joined = summarize(source_df, "wanted").join(
        summarize(target_df, "stored"), keys, "full"
    )
    return (
        joined.filter(~F.col("wanted").eqNullSafe(F.col("stored")))
        .select(keys)
        .collect()
    )
