"""Provision a warehouse from its table specs and extend its date dimension as needed."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload import model
from starload.operators.calendar import (
    build_date_dimension,
    add_date_attributes,
    expand_to_full_years,
)
from starload.operators.joins import union_all
from starload.plans.intake import insert_rows
from starload.runlog.log import RunLog
from starload.schema import TableSpec, split_name
from starload.session import run_concurrently
from starload.sources.literal import literal_rows
from starload.sources.tables import Warehouse


def build_default_copy_config(
    spark: SparkSession, source_schema: str = "shop", prefix: str = "shop_"
) -> DataFrame:
    """Build control rows to stage the five source tables, parents first. `prefix` is the source table name prefix."""
    rows = [
        (
            load_order,
            source_schema,
            prefix + spec.name,
            spec.namespace,
            spec.name,
            load_order,
            True,
        )
        for load_order, spec in enumerate(model.STAGING_TABLES, start=1)
    ]
    return literal_rows(spark, rows, model.COPY_CONFIG.schema)


def reset_warehouse(
    warehouse: Warehouse,
    copy_config: DataFrame,
    start_date: date = model.FIRST_DAY,
    end_date: date = model.LAST_DAY,
) -> None:
    """Drop the warehouse tables, children before parents, and recreate them."""
    dates = build_date_dimension(warehouse.spark, start_date, end_date)
    for spec in reversed(model.ALL_TABLES):
        warehouse.table(spec).drop()
    create_missing_tables(warehouse, copy_config, dates)


def create_missing_tables(
    warehouse: Warehouse, copy_config: DataFrame, dates: DataFrame
) -> None:
    """Create any missing tables, seeding the control table and date dimension and leaving the others empty."""
    seed_data = {
        model.COPY_CONFIG.qualified_name: copy_config,
        model.DIM_DATE.qualified_name: dates,
    }
    for namespace in {spec.namespace for spec in model.ALL_TABLES}:
        warehouse.create_namespace(namespace)
    tasks = [
        partial(warehouse.table(spec).create, seed_data.get(spec.qualified_name))
        for spec in model.ALL_TABLES
    ]
    run_concurrently(warehouse.spark, tasks)


def add_copy(
    warehouse: Warehouse, source_name: str, sink_name: str, load_order: int = 0
) -> None:
    """Add an active row to the control table. Both names have the form `schema.table`."""
    row = (*split_name(source_name), *split_name(sink_name), load_order)
    schema = "source_schema string, source_table string, sink_schema string, sink_table string, load_order int"
    insert_rows(
        warehouse.existing(model.COPY_CONFIG),
        literal_rows(warehouse.spark, [row], schema),
    )


def get_table_stats(
    warehouse: Warehouse, specs: Iterable[TableSpec] = model.ALL_TABLES
) -> DataFrame:
    """Return the `column_count` and `row_count` of each stored table, by `layer` and `table_name`."""

    def compute_stats(spec: TableSpec) -> DataFrame:
        table = warehouse.named(spec.namespace, spec.name)
        df = RunLog(warehouse).runs() if spec == model.ETL_LOG else table.read()
        return df.agg(
            F.lit(spec.namespace).alias("layer"),
            F.lit(spec.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
        )

    return union_all(map(compute_stats, specs))


def cover_years(warehouse: Warehouse, dates: DataFrame) -> int:
    """Append missing dates to the date dimension for every year in the `full_date` column of `dates`."""
    dim_date = warehouse.table(model.DIM_DATE)
    missing_dates = expand_to_full_years(dates).join(
        dim_date.read(), "full_date", "left_anti"
    )
    return dim_date.append(add_date_attributes(missing_dates), check_keys=False)
