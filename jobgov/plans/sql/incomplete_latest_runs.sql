-- Jobs whose newest timeline row has no result state.
SELECT job_id, run_id, period_start_time, period_end_time FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST, run_id DESC NULLS LAST, period_end_time DESC NULLS LAST,
      result_state DESC NULLS LAST, trigger_type DESC NULLS LAST, run_duration_seconds DESC NULLS LAST,
      termination_code DESC NULLS LAST) AS rn
  FROM job_run_timeline) WHERE rn = 1 AND result_state IS NULL
