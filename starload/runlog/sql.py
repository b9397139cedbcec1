"""DuckDB reference queries for the run log analyses. Tests run them on the extracts to validate the Spark jobs."""

RUNS = """
runs AS (
    SELECT s.event_id AS start_event_id, s.run_id, s.job_name, s.event_at AS started_at, e.event_at AS finished_at,
           coalesce(e.status, 'STARTED') AS status, e.rows_copied, e.event_id AS end_event_id,
           (epoch_us(e.event_at) - epoch_us(s.event_at)) // 1000000 AS duration_seconds
    FROM run_events s
    LEFT JOIN run_events e
        ON e.run_id = s.run_id AND e.status <> 'STARTED' AND (e.event_at, e.event_id) > (s.event_at, s.event_id)
    WHERE s.status = 'STARTED'
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e.event_at, e.event_id) = 1
)"""

RUN_LOG_HISTORY = f"""
WITH {RUNS}
SELECT row_number() OVER (ORDER BY started_at, start_event_id) AS log_id,
       run_id, job_name, started_at, finished_at, status, rows_copied,
       row_number() OVER (ORDER BY started_at DESC, start_event_id DESC) AS list_position
FROM runs
"""

RUN_CALL_FAULTS = f"""
WITH {RUNS}
SELECT start_event_id AS event_id, 'never_ended' AS fault, run_id, started_at AS event_at
FROM runs WHERE end_event_id IS NULL
UNION ALL
SELECT start_event_id, 'started_twice', run_id, started_at FROM runs WHERE run_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, end_event_id ORDER BY started_at, start_event_id) > 1
UNION ALL
SELECT event_id, 'idle_end', run_id, event_at FROM run_events e
WHERE status <> 'STARTED' AND NOT EXISTS (FROM runs WHERE end_event_id = e.event_id)
UNION ALL
SELECT event_id, 'no_status', run_id, event_at FROM run_events WHERE status IS NULL
"""

RUN_MONTHLY_HEALTH = f"""
WITH {RUNS}
SELECT job_name, date_trunc('month', started_at)::DATE AS run_month, count(*) AS run_count,
       count(*) FILTER (status = 'SUCCESS') AS succeeded, count(*) FILTER (status = 'FAILED') AS failed,
       count(finished_at) - succeeded - failed AS other_ended, count(*) - count(finished_at) AS still_open,
       sum(rows_copied)::BIGINT AS rows_copied, median(duration_seconds) AS median_seconds,
       max(duration_seconds) AS max_seconds
FROM runs GROUP BY job_name, run_month
"""

RUN_FAILURE_STREAKS = f"""
WITH {RUNS},
decided AS (
    SELECT *, count(*) FILTER (status = 'SUCCESS') OVER by_start AS successes, row_number() OVER by_start AS nth,
           lead(finished_at) OVER by_start AS next_end
    FROM runs WHERE job_name IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW by_start AS (PARTITION BY job_name ORDER BY started_at, start_event_id)
)
SELECT job_name, first(start_event_id ORDER BY nth) AS first_event_id, count(*) AS failed_runs,
       min(started_at) AS first_started_at, max(started_at) AS last_started_at,
       last(next_end ORDER BY nth) AS recovered_at
FROM decided WHERE status = 'FAILED' GROUP BY job_name, successes HAVING count(*) >= 2
"""

RUN_OVERLAPS = f"""
WITH {RUNS}
SELECT r.start_event_id, r.run_id, r.job_name, r.started_at, r.finished_at, count(*) AS already_running
FROM runs r JOIN runs earlier ON earlier.job_name = r.job_name AND earlier.finished_at > r.started_at
    AND (earlier.started_at, earlier.start_event_id) < (r.started_at, r.start_event_id)
WHERE r.finished_at IS NOT NULL GROUP BY ALL
"""

RUN_DURATION_OUTLIERS = f"""
WITH {RUNS}
SELECT start_event_id, job_name, started_at, duration_seconds,
       median(duration_seconds) OVER (PARTITION BY job_name) AS median_seconds
FROM runs WHERE job_name IS NOT NULL AND status = 'SUCCESS' QUALIFY duration_seconds > 3 * median_seconds
"""
