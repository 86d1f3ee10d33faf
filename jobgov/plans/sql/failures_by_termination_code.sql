-- Failed rows of the 24 hours before the snapshot per state and termination code.
SELECT result_state, termination_code, count(*) AS failure_rows, count(DISTINCT job_id) AS jobs
FROM job_run_timeline
WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
  AND period_start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR
GROUP BY 1, 2
