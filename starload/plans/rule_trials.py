"""Trial loads that preview how a sink's constraints would affect the data before they are enforced."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload import model
from starload.functions.money import money_sum
from starload.operators.conform import get_conversions
from starload.operators.constraints import ConstraintError, any_of
from starload.operators.joins import union_all
from starload.plans.staging import stage
from starload.runlog.calls import SUCCESS
from starload.runlog.log import RunLog
from starload.schema import Field, TableSpec
from starload.sources.literal import literal_rows
from starload.sources.tables import Table, Warehouse

PRICED_FEED = TableSpec(
    "staging",
    "priced_feed",
    (
        Field("feed_row_id", model.ID),
        Field("unit_price", model.PRICE),
        Field("created_at", model.TIMESTAMP_NTZ),
    ),
)
_STAGED = {spec.name: spec for spec in model.STAGING_TABLES}
NARROW_CUSTOMERS = TableSpec(
    "intake",
    "customers",
    tuple(
        Field(column.name, column.type, width=column.width)
        for column in model.CUSTOMER_BATCHES.fields
    ),
)
LINKED_LINES = TableSpec.unconstrained(
    "intake", "order_items", model.ORDER_ITEMS.schema
).extended(
    foreign_keys={"order_id": _STAGED["orders"], "product_id": _STAGED["products"]}
)
_JOB = "stage_feed"


class DataFrameSource:
    """A staging source backed by named DataFrames."""

    def __init__(self, frames: Mapping[str, DataFrame]):
        self.frames = frames

    def read(self, table: str, namespace: str | None = None) -> DataFrame:
        return self.frames[table]

    def query(self, sql: str) -> DataFrame:
        """Run a Spark SQL query that references the DataFrames with `{name}` placeholders."""
        return next(iter(self.frames.values())).sparkSession.sql(sql, **self.frames)


def run_truncation_scenarios(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Stage the feed's prices and timestamps in four logged runs, reporting the status and sink totals of each.

    Runs 1 and 2 disallow truncation and load the rows that convert losslessly, then all convertible rows.
    Runs 3 and 4 allow it and load all convertible rows, then the entire feed.
    """
    spark = warehouse.spark
    sink = warehouse.table(PRICED_FEED)
    log = RunLog(warehouse)
    sink.create()
    control_row = (1, "raw", "feed", PRICED_FEED.namespace, PRICED_FEED.name, 0, True)
    read_control = partial(literal_rows, spark, [control_row], model.COPY_CONFIG.schema)
    feed = feed.select(PRICED_FEED.columns)
    conversions = get_conversions(feed, PRICED_FEED.schema)
    convertible = feed.filter(
        ~any_of(
            F.isnotnull(name) & F.isnull(value)
            for name, (value, _) in conversions.items()
        )
    )
    lossless = convertible.filter(
        ~any_of(is_lossy for _, is_lossy in conversions.values())
    )

    def run(run_no: int, input_df: DataFrame, allow_truncation: bool) -> DataFrame:
        source = DataFrameSource({"feed": input_df})
        stage(
            source,
            warehouse,
            read_control,
            log,
            f"trial-{run_no}",
            _JOB,
            allow_truncation=allow_truncation,
        )
        status = F.lit(log.last_status(_JOB))
        return sink.read().agg(
            F.lit(run_no).alias("run_no"),
            F.lit(input_df.count()).cast("bigint").alias("offered_rows"),
            status.alias("run_status"),
            F.when(status == SUCCESS, F.count("*")).alias("row_count"),
            F.when(status == SUCCESS, money_sum("unit_price")).alias("price_total"),
        )

    return union_all(
        [
            run(1, lossless, False),
            run(2, convertible, False),
            run(3, convertible, True),
            run(4, feed, True),
        ]
    )


def run_append_scenarios(table: Table, rows: DataFrame) -> DataFrame:
    """Append the valid rows, then all rows, then all rows with quarantine enabled, and report each attempt."""
    quarantine_table = table.quarantine()

    def try_append(
        attempt: int, input_df: DataFrame, quarantine: bool = False
    ) -> tuple:
        quarantined_before = quarantine_table.read().count()
        try:
            appended_count = table.append(input_df, quarantine)
        except ConstraintError as error:
            return (
                attempt,
                error.offered_rows,
                error.violating_rows,
                False,
                table.read().count(),
                quarantined_before,
            )
        invalid_count = quarantine_table.read().count() - quarantined_before
        return (
            attempt,
            appended_count + invalid_count,
            invalid_count,
            True,
            table.read().count(),
            quarantined_before + invalid_count,
        )

    return literal_rows(
        table.spark,
        [
            try_append(1, table.acceptable(rows)),
            try_append(2, rows),
            try_append(3, rows, quarantine=True),
        ],
        "attempt int, offered_rows bigint, violating_rows bigint, committed boolean, "
        "rows_after bigint, quarantined_rows bigint",
    )
