"""Reconstruct runs from the raw log events of multiple jobs.

Events are ordered by `event_at`, then `event_id`. A STARTED event opens a run, and the next event
with the same run ID and any other status ends all open runs with that ID. Events with a null
status have no effect, and a run with a null ID is never ended.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.text import all_labels
from starload.model import ETL_LOG
from starload.operators.ordered import (
    max_before,
    min_after,
    number_rows,
    with_running_aggregates,
)
from starload.sources.scratch import scratch_scope
from starload.sources.tables import Warehouse

STARTED = "STARTED"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

EVENT_ORDER = ("event_at", "event_id")


def _is_start() -> Column:
    return F.col("status") == STARTED


def _end_event_struct(*columns: str) -> Column:
    """Return a struct of the sort keys and `columns` for events that can end a run, and null otherwise."""
    return F.when(
        F.isnotnull("run_id") & ~_is_start(), F.struct(*EVENT_ORDER, *columns)
    )


def pair_run_events(events: DataFrame) -> DataFrame:
    """Return one row per start event, with the timestamp, status and row count of its end event, if any."""
    valid_events = events.filter(F.isnotnull("status"))
    paired = with_running_aggregates(
        valid_events,
        ["run_id"],
        EVENT_ORDER,
        end=min_after(_end_event_struct("status", "rows_copied")),
    )
    return paired.filter(_is_start()).select(
        F.col("event_id").alias("start_event_id"),
        "run_id",
        "job_name",
        F.col("event_at").alias("started_at"),
        F.col("end.event_at").alias("finished_at"),
        F.coalesce("end.status", "status").alias("status"),
        F.col("end.rows_copied").alias("rows_copied"),
    )


@scratch_scope()
def rebuild_log(warehouse: Warehouse, events: DataFrame) -> int:
    """Overwrite the run log with runs reconstructed from `events`, numbered from 1 in start order."""
    numbered = number_rows(
        pair_run_events(events), "log_id", ["started_at", "start_event_id"]
    )
    return warehouse.table(ETL_LOG).replace(
        numbered.drop("start_event_id"), check_keys=False
    )


def find_event_anomalies(events: DataFrame) -> DataFrame:
    """Return one row per anomalous event and `fault`: `never_ended`, `started_twice`, `idle_end` or `no_status`."""
    is_valid = F.isnotnull("run_id") & F.isnotnull("status")
    annotated = with_running_aggregates(
        events.select("run_id", "status", *EVENT_ORDER),
        ["run_id"],
        EVENT_ORDER,
        previous=max_before(
            F.when(is_valid, F.struct(*EVENT_ORDER, _is_start().alias("is_start")))
        ),
        end=min_after(_end_event_struct()),
    )
    run_is_open = F.coalesce("previous.is_start", F.lit(False))
    anomaly_rules = {
        "never_ended": _is_start() & F.isnull("end"),
        "started_twice": _is_start() & run_is_open,
        "idle_end": ~_is_start() & ~run_is_open,
        "no_status": F.isnull("status"),
    }
    return annotated.select(
        "event_id",
        F.explode(all_labels(anomaly_rules)).alias("fault"),
        "run_id",
        "event_at",
    )
