"""Health metrics for ETL jobs, computed from the output of `pair_run_events`.

The log may be heavily skewed toward one job, so windows and medians avoid putting all of a job's runs in one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import seconds_between
from starload.operators.ordered import min_after, sum_before, with_running_aggregates
from starload.operators.summaries import mark_median_rows
from starload.runlog.calls import FAILED, STARTED, SUCCESS
from starload.sources.scratch import materialize

START_ORDER = ("started_at", "start_event_id")


def _duration() -> Column:
    return seconds_between("started_at", "finished_at").alias("duration_seconds")


def summarize_monthly_health(runs: DataFrame) -> DataFrame:
    """Aggregate status counts, rows copied, and median and maximum duration by job and start month."""
    status = F.col("status")
    metrics = {
        "run_count": F.count("*"),
        "succeeded": F.count_if(status == SUCCESS),
        "failed": F.count_if(status == FAILED),
        "other_ended": F.count_if(~status.isin(SUCCESS, FAILED, STARTED)),
        "still_open": F.count_if(status == STARTED),
        "rows_copied": F.sum("rows_copied"),
    }
    by_duration = runs.groupBy(
        "job_name",
        F.trunc(F.to_date("started_at"), "month").alias("run_month"),
        _duration(),
    )
    histogram = by_duration.agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    return (
        mark_median_rows(
            histogram, ["job_name", "run_month"], "duration_seconds", "run_count"
        )
        .groupBy("job_name", "run_month")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.avg("middle").alias("median_seconds"),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )


def find_failure_streaks(runs: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find streaks of consecutive failures per job, with the finish time of the next successful run.

    All failures in a streak share the same next successful run, so it serves as the grouping key.
    """
    finished = runs.filter(
        F.isnotnull("job_name") & F.col("status").isin(SUCCESS, FAILED)
    ).drop("run_id", "rows_copied")
    success = F.when(F.col("status") == SUCCESS, F.struct(*START_ORDER, "finished_at"))
    return (
        with_running_aggregates(
            finished, ["job_name"], START_ORDER, recovery=min_after(success)
        )
        .filter(F.col("status") == FAILED)
        .groupBy("job_name", "recovery")
        .agg(
            F.min_by("start_event_id", F.struct(*START_ORDER)).alias("first_event_id"),
            F.count("*").alias("failed_runs"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .filter(F.col("failed_runs") >= min_failures)
        .withColumn("recovered_at", F.col("recovery.finished_at"))
        .drop("recovery")
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find finished runs that started while earlier runs of the same job were active, with the overlap count.

    A sweep line over start and end events counts active runs, avoiding pairwise comparisons. Ends sort
    before starts at the same timestamp, and zero-duration runs never count as active.
    """
    finished = runs.filter(F.isnotnull("job_name") & F.isnotnull("finished_at")).drop(
        "status", "rows_copied"
    )
    delta = (F.col("finished_at") > F.col("started_at")).cast("int")
    endpoints = F.array(
        F.struct(
            F.col("started_at").alias("at"),
            F.lit(True).alias("is_start"),
            delta.alias("change"),
        ),
        F.struct(
            F.col("finished_at").alias("at"),
            F.lit(False).alias("is_start"),
            (-delta).alias("change"),
        ),
    )
    concurrency = with_running_aggregates(
        finished.select("*", F.inline(endpoints)),
        ["job_name"],
        ["at", "is_start", "start_event_id"],
        already_running=sum_before(F.col("change")),
    )
    return concurrency.filter(
        F.col("is_start") & (F.col("already_running") > 0)
    ).select(*finished.columns, "already_running")


def find_duration_outliers(runs: DataFrame, factor: float = 3.0) -> DataFrame:
    """Find successful runs that took more than `factor` times their job's exact median duration."""
    successes = runs.filter(F.isnotnull("job_name") & (F.col("status") == SUCCESS))
    durations = materialize(
        successes.select("start_event_id", "job_name", "started_at", _duration())
    )
    histogram = durations.groupBy("job_name", "duration_seconds").count()
    medians = (
        mark_median_rows(histogram, ["job_name"], "duration_seconds", "count")
        .groupBy("job_name")
        .agg(F.avg("middle").alias("median_seconds"))
    )
    return (
        durations.join(materialize(medians), "job_name")
        .filter(F.col("duration_seconds") > factor * F.col("median_seconds"))
        .select(*durations.columns, "median_seconds")
    )
