"""Maintain the run log incrementally from a stream of start and end events that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from starload import model
from starload.runlog.calls import STARTED, pair_run_events
from starload.schema import Field, TableSpec
from starload.sources.scratch import materialize_with_metric
from starload.sources.tables import MicroBatch, Table, Warehouse
from starload.streaming.sinks import build_foreach_batch_writer

# Sentinel `end_month` for open runs; sorts after every real month.
OPEN_RUNS_PARTITION = 999_999

EVENTS_BY_MONTH = model.RUN_EVENTS.extended(
    Field("month", model.INT), partition_by="month"
)
LIVE_RUN_LOG = TableSpec(
    "warehouse",
    "live_run_log",
    (
        Field("start_event_id", model.ID, required=True),
        *model.ETL_LOG.fields[1:],
        Field("end_month", model.INT),
    ),
    primary_key="start_event_id",
    partition_by="end_month",
)


def maintain_run_log(warehouse: Warehouse, events_df: DataFrame) -> DataStreamWriter:
    """Append each micro-batch to the event history and recompute the runs it may affect.

    An end event may arrive before its start, and a late end event with an earlier timestamp replaces
    the one already applied. For each run ID, pairing covers only the runs not yet finished at the
    batch's earliest event and the events from then on. Earlier month partitions are pruned, and only
    partitions with affected runs are rewritten.
    """
    event_history = warehouse.table(EVENTS_BY_MONTH)
    run_log = warehouse.table(LIVE_RUN_LOG)
    is_start = F.col("status") == STARTED
    since = F.col("since")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        event_history.append(
            batch_df.withColumn("month", _month_key("event_at")), batch=batch
        )
        cutoffs_df = (
            batch_df.filter(F.isnotnull("run_id"))
            .groupBy("run_id")
            .agg(F.min("event_at").alias("since"))
        )
        cutoffs_df, first_month = materialize_with_metric(
            cutoffs_df,
            F.coalesce(F.min(_month_key("since")), F.lit(OPEN_RUNS_PARTITION)),
        )

        def read_recent_rows(table: Table) -> DataFrame:
            months = [
                month for month in table.version().partitions() if month >= first_month
            ]
            return table.read(months).join(cutoffs_df, "run_id")

        affected_df = read_recent_rows(run_log).filter(
            F.coalesce("finished_at", since) >= since
        )
        affected_df, months = materialize_with_metric(
            affected_df, F.collect_set("end_month")
        )
        prior_starts_df = affected_df.select(
            F.col("start_event_id").alias("event_id"),
            "run_id",
            "job_name",
            F.col("started_at").alias("event_at"),
            F.lit(STARTED).alias("status"),
        )
        ends_df = (
            read_recent_rows(event_history)
            .filter(~is_start & (F.col("event_at") >= since))
            .select(*batch_df.columns)
        )
        runs_df = pair_run_events(
            batch_df.filter(is_start)
            .unionByName(ends_df)
            .unionByName(prior_starts_df, allowMissingColumns=True)
        )
        updates_df = runs_df.withColumn(
            "end_month",
            F.coalesce(_month_key("finished_at"), F.lit(OPEN_RUNS_PARTITION)),
        )
        unchanged_df = run_log.read(months).join(
            affected_df, "start_event_id", "left_anti"
        )
        run_log.replace_partitions(
            months, unchanged_df.unionByName(updates_df), check_keys=False, batch=batch
        )

    return build_foreach_batch_writer(
        events_df, warehouse, "maintain_run_log", process_batch
    )


def _month_key(timestamp_col: str) -> Column:
    return F.year(timestamp_col) * 100 + F.month(timestamp_col)
