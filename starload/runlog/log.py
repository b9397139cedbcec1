"""The warehouse run log: one row per run, recording its start and final status."""

import json
import time
from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.model import ETL_LOG, RUN_EVENTS
from starload.operators.ordered import number_rows
from starload.runlog.calls import FAILED, STARTED, SUCCESS, pair_run_events
from starload.sources.tables import Warehouse


def utc_clock() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


class RunLog:
    """Reads and writes `warehouse.etl_log`, which concurrent jobs can share.

    Writes are append-only: each event is a small, uniquely named file. Reads return the runs stored in
    the table, followed by those reconstructed from the event files. Dropping the table resets both.
    """

    def __init__(self, warehouse: Warehouse, clock: Callable[[], datetime] = utc_clock):
        self.table = warehouse.table(ETL_LOG)
        self.clock = clock
        self._files = warehouse.files

    def start(self, run_id: str, job_name: str) -> None:
        """Log the start of a new run, even if the run ID has been used before."""
        self._add_call(run_id=run_id, job_name=job_name, status=STARTED)

    def end(self, run_id: str, status: str, rows_copied: int | None = None) -> None:
        """End all open runs with this ID. Finished runs keep their status, and an unknown ID has no effect."""
        if status not in (SUCCESS, FAILED):
            raise ValueError(f"a run ends as {SUCCESS} or {FAILED}, not as {status!r}")
        self._add_call(run_id=run_id, status=status, rows_copied=rows_copied)

    def record(self, run_id: str, job_name: str, job: Callable[[], int]) -> int:
        """Run a job that returns a row count, logging its start and final status. Exceptions are re-raised."""
        self.start(run_id, job_name)
        try:
            row_count = job()
        except Exception:
            self.end(run_id, FAILED)
            raise
        self.end(run_id, SUCCESS, row_count)
        return row_count

    def runs(self) -> DataFrame:
        """Return all runs, numbered in start order."""
        stored_runs = self.table.read()
        events_dir = self._calls_folder()
        if not self._files.exists(events_dir):
            return stored_runs
        events = self.table.spark.read.schema(RUN_EVENTS.schema).json(
            events_dir, pathGlobFilter="*.json"
        )
        is_open = F.col("status") == STARTED
        stored_starts = stored_runs.filter(is_open).withColumnsRenamed(
            {"log_id": "event_id", "started_at": "event_at"}
        )
        paired = pair_run_events(events.unionByName(stored_starts.drop("finished_at")))
        last_id = self.table.last_key()
        start_id = F.col("start_event_id")
        numbered = number_rows(
            paired,
            "log_id",
            ["started_at", start_id],
            after=last_id,
            only=start_id > last_id,
        )
        derived_runs = numbered.withColumn(
            "log_id", F.coalesce("log_id", start_id)
        ).select(ETL_LOG.columns)
        return stored_runs.filter(~is_open).unionByName(derived_runs)

    def history(self) -> DataFrame:
        """Return all runs, newest first."""
        return self.runs().orderBy(F.desc("log_id"))

    def last_status(self, job_name: str) -> str | None:
        """Return the status of the job's latest run, if any. Event files from before that run are not read."""
        events_dir = self._calls_folder()
        end_statuses = {}
        for filename in reversed(self._files.names(f"{events_dir}/*.json")):
            event = json.loads(self._files.read_text(f"{events_dir}/{filename}"))
            if event["status"] != STARTED:
                end_statuses[event["run_id"]] = event["status"]
            elif event["job_name"] == job_name:
                return end_statuses.get(event["run_id"], STARTED)
        latest_run = (
            self.table.read()
            .filter(F.col("job_name") == job_name)
            .orderBy(F.desc("log_id"))
            .first()
        )
        if latest_run is None:
            return None
        return (
            end_statuses.get(latest_run.run_id, STARTED)
            if latest_run.status == STARTED
            else latest_run.status
        )

    def _add_call(self, **event) -> None:
        self.table.create()
        event |= {"event_id": time.time_ns(), "event_at": self.clock().isoformat()}
        self._files.create_text(
            f"{self._calls_folder()}/{event['event_id']:020}-{uuid4().hex}.json",
            json.dumps(event),
        )

    def _calls_folder(self) -> str:
        return f"{self.table.location}/calls-since-{self.table.version().since}"
