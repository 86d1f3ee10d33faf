-- SLA verdict on the newest completed row of every job, maintained from a stream.
SELECT job_id, CAST(900 AS BIGINT) AS expected_seconds,
       coalesce(run_duration_seconds, 0) AS duration_seconds, result_state, period_start_time,
       coalesce(run_duration_seconds, 0) <= 900 AS compliant
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST, run_id DESC NULLS LAST, period_end_time DESC NULLS LAST,
      result_state DESC NULLS LAST, trigger_type DESC NULLS LAST, run_duration_seconds DESC NULLS LAST,
      termination_code DESC NULLS LAST) AS rn
      FROM job_run_timeline WHERE result_state IS NOT NULL)
WHERE rn = 1
