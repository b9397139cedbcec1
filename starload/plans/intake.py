"""Ingest rows into tables that apply the source system's constraints, identity columns and defaults."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.operators.conform import apply_defaults, conform_to_schema
from starload.operators.constraints import (
    ConstraintError,
    find_orphan_keys,
    with_rejection_reason,
)
from starload.operators.joins import union_with_label
from starload.operators.ordered import number_rows
from starload.schema import Field, TableSpec
from starload.session import run_concurrently
from starload.sources.extracts import Source
from starload.sources.scratch import materialize, scratch_scope
from starload.sources.tables import Table, Warehouse

REJECTED_ROWS = TableSpec(
    "quarantine",
    "refused_rows",
    (
        Field("table_name", model.TEXT),
        Field("row_key", model.ID),
        Field("reason", model.TEXT),
        Field("row_json", model.TEXT),
    ),
)


@scratch_scope()
def load_constrained(
    source: Source,
    warehouse: Warehouse,
    tables: Mapping[str, TableSpec] = model.SHOP_EXTRACTS,
    namespace: str = "shop",
) -> None:
    """Overwrite each table with the rows that satisfy its constraints, and quarantine the rest with a reason.

    `tables` maps source table names to specs. Parent tables load before their children, whose
    foreign keys are validated against accepted rows only, so rejections cascade.
    """

    def load_table(name: str) -> DataFrame:
        spec = tables[name]
        parents = {
            column: warehouse.existing(parent).read()
            for column, parent in spec.foreign_keys.items()
        }
        validated = materialize(
            with_rejection_reason(
                conform_to_schema(source.read(name, namespace), spec.schema),
                spec,
                parents,
            )
        )
        warehouse.table(spec).replace(
            validated.filter(F.isnull("reason")).drop("reason"), check_keys=False
        )
        return validated.filter(F.isnotnull("reason")).select(
            F.col(spec.primary_key).alias("row_key"),
            "reason",
            F.to_json(F.struct(*spec.columns)).alias("row_json"),
        )

    rejected = {}
    for generation in sorted({spec.generation for spec in tables.values()}):
        names = [name for name, spec in tables.items() if spec.generation == generation]
        rejected |= zip(
            names,
            run_concurrently(
                warehouse.spark, [partial(load_table, name) for name in names]
            ),
        )
    warehouse.table(REJECTED_ROWS).replace(union_with_label("table_name", rejected))


@scratch_scope()
def insert_rows(
    table: Table,
    rows: DataFrame,
    order_by: Sequence[str] = (),
    now: datetime | None = None,
    **parents: DataFrame,
) -> int:
    """Atomically append rows that supply a subset of the table's columns.

    Primary keys continue from the table's maximum, sorted by `order_by`; columns used only for sorting
    are dropped. Omitted columns get their defaults, with `now` as the current timestamp.
    Pass the parent DataFrame for each foreign key as a keyword argument named after the column.
    """
    spec = table.spec
    numbered = number_rows(rows, spec.primary_key, order_by, after=table.last_key())
    projected = numbered.drop(*(name for name in order_by if name not in spec.columns))
    conformed = conform_to_schema(apply_defaults(projected, spec, now), spec.schema)
    orphan_counts = {
        f"unknown_{column}": find_orphan_keys(conformed, parents[column], column)
        .agg(F.sum("row_count"))
        .first()[0]
        for column in spec.foreign_keys
    }
    ConstraintError.raise_for(spec, orphan_counts)
    return table.append(conformed, check_keys=False)
