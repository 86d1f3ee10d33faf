-- Every stored timeline row, once per stored occurrence.
SELECT job_id, run_id, result_state, trigger_type, period_start_time, period_end_time,
       run_duration_seconds, termination_code
FROM job_run_timeline
