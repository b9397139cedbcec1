"""Entry points for the run log analyses, each reading the `run_events` extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.runlog import health
from starload.runlog.calls import find_event_anomalies, pair_run_events, rebuild_log
from starload.runlog.log import RunLog
from starload.sources.extracts import Extracts
from starload.sources.tables import Warehouse


def _read_run_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Extracts(spark, sf_dir).read("run_events")


def run_log_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the run log from start and end events and return the runs, newest first."""
    warehouse = Warehouse.temporary(spark)
    run_count = rebuild_log(warehouse, _read_run_events(spark, sf_dir))
    return (
        RunLog(warehouse)
        .history()
        .withColumn("list_position", run_count + 1 - F.col("log_id"))
    )


def run_call_faults(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find silent logging errors: unfinished runs, duplicate starts, unmatched end events and null statuses."""
    return find_event_anomalies(_read_run_events(spark, sf_dir))


def run_monthly_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each job's status counts, durations and rows copied by month."""
    return health.summarize_monthly_health(
        pair_run_events(_read_run_events(spark, sf_dir))
    )


def run_failure_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outages (two or more consecutive failures of a job) and when the job recovered."""
    return health.find_failure_streaks(pair_run_events(_read_run_events(spark, sf_dir)))


def run_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs that started while the same job was still running, risking a race condition on its tables."""
    return health.find_overlapping_runs(
        pair_run_events(_read_run_events(spark, sf_dir))
    )


def run_duration_outliers(
    spark: SparkSession, sf_dir: str, factor: float = 3.0
) -> DataFrame:
    """Find successful runs that took more than `factor` times their job's median duration."""
    return health.find_duration_outliers(
        pair_run_events(_read_run_events(spark, sf_dir)), factor
    )
