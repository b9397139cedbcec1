"""End-to-end load: stage the source, then load the dimension and fact tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.operators.calendar import build_date_dimension
from starload.plans import facts
from starload.plans.dimensions import (
    add_placeholders,
    load_dim_customer,
    load_dim_product,
)
from starload.plans.provision import (
    cover_years,
    create_missing_tables,
    build_default_copy_config,
)
from starload.plans.staging import stage
from starload.runlog.calls import SUCCESS
from starload.runlog.log import RunLog
from starload.session import run_concurrently
from starload.sources.extracts import Extracts, Source
from starload.sources.scratch import scratch_scope
from starload.sources.tables import Warehouse

STAGE_JOB = "stage"
LOAD_JOB = "load"


class LoadOptions(NamedTuple):
    """Options for the star schema load. By default, invalid order lines are dropped or quarantined.

    `strict` fails the load if a line total cannot be stored. `by_day` partitions the fact table by
    day and, unless strict, overwrites only the changed partitions. `extend_calendar` and `placeholders`
    add missing dates and customers to the dimensions, so lines that reference them are not rejected.
    """

    strict: bool = False
    by_day: bool = False
    extend_calendar: bool = False
    placeholders: bool = False


class StagingError(RuntimeError):
    """Raised when staging is incomplete and must not be loaded."""


class Shop(NamedTuple):
    """The five source tables of the star schema."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    orders: DataFrame
    lines: DataFrame

    @classmethod
    def extracted(cls, extracts: Extracts) -> "Shop":
        return cls(*(extracts.read(name) for name in model.SHOP_EXTRACTS))

    @classmethod
    def staged(cls, warehouse: Warehouse) -> "Shop":
        return cls(*(warehouse.existing(spec).read() for spec in model.STAGING_TABLES))


def load_dimensions(warehouse: Warehouse, shop: Shop) -> None:
    """Merge the customer and product dimensions concurrently, as they are independent."""
    merge_tasks = (
        lambda: load_dim_customer(warehouse, shop.customers),
        lambda: load_dim_product(warehouse, shop.products, shop.categories),
    )
    run_concurrently(warehouse.spark, merge_tasks)


def load_star(
    warehouse: Warehouse, shop: Shop, options: LoadOptions = LoadOptions()
) -> int:
    """Merge both dimensions, then load the fact table. Return the fact row count.

    Each table is updated atomically and dimension keys are never deleted, so the previous version
    of the fact table stays valid throughout. An interrupted load can be recovered by rerunning it.
    """
    load_dimensions(warehouse, shop)
    if options.extend_calendar:
        cover_years(
            warehouse, shop.orders.select(F.to_date("order_date").alias("full_date"))
        )
    if options.placeholders:
        with scratch_scope():
            add_placeholders(warehouse, shop.orders)
    candidates_df = facts.build_fact_candidates(warehouse, shop.lines, shop.orders)
    fact_table = warehouse.table(facts.DAILY_FACT_SALES)
    if options.strict:
        return facts.load_fact_strictly(warehouse, candidates_df, options.by_day)
    if options.by_day and fact_table.version().partition_by:
        facts.correct_days(warehouse, candidates_df)
        return fact_table.read().count()
    return facts.load_fact(warehouse, candidates_df, options.by_day)


def stage_all(
    source: Source, warehouse: Warehouse, run_id: str, allow_truncation: bool = True
) -> int:
    """Run the copies listed in the control table, raising if any fail. Return the number of rows copied."""

    def read_copy_config() -> DataFrame:
        return warehouse.existing(model.COPY_CONFIG).read()

    run_log = RunLog(warehouse)
    results = stage(
        source,
        warehouse,
        read_copy_config,
        run_log,
        run_id,
        STAGE_JOB,
        allow_truncation=allow_truncation,
    )
    if failures := [
        f"{result.sink_name}: {result.error}" for result in results if not result.copied
    ]:
        raise StagingError("\n".join(failures))
    return sum(result.rows for result in results)


def load_staged(
    warehouse: Warehouse, run_id: str, options: LoadOptions = LoadOptions()
) -> int:
    """Load the star schema from staging as one logged run. Return the fact row count.

    Raises `StagingError` after a failed or unfinished staging run, since the sinks then hold data from different days.
    """
    run_log = RunLog(warehouse)
    if (status := run_log.last_status(STAGE_JOB)) not in (SUCCESS, None):
        raise StagingError(
            f"the last staging run is {status}; stage again before loading"
        )
    return run_log.record(
        run_id, LOAD_JOB, lambda: load_star(warehouse, Shop.staged(warehouse), options)
    )


def refresh(
    source: Source,
    warehouse: Warehouse,
    run_id: str,
    options: LoadOptions = LoadOptions(),
    allow_truncation: bool = True,
) -> int:
    """Create any missing tables, stage the source and, only if every copy succeeded, load the star schema."""
    spark = warehouse.spark
    create_missing_tables(
        warehouse,
        build_default_copy_config(spark),
        build_date_dimension(spark, model.FIRST_DAY, model.LAST_DAY),
    )
    stage_all(source, warehouse, run_id, allow_truncation)
    return load_staged(warehouse, run_id, options)
