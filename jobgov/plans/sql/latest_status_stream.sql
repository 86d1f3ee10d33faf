-- Newest timeline row of every job, maintained while the timeline streams in.
SELECT job_id, run_id, result_state, trigger_type, period_start_time, period_end_time,
       coalesce(run_duration_seconds, 0) AS duration_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST, run_id DESC NULLS LAST, period_end_time DESC NULLS LAST,
      result_state DESC NULLS LAST, trigger_type DESC NULLS LAST, run_duration_seconds DESC NULLS LAST,
      termination_code DESC NULLS LAST) AS rn
      FROM job_run_timeline)
WHERE rn = 1
