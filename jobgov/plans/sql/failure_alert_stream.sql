-- One alert per failed timeline row, labeled with the job's current name.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1)
SELECT r.job_id, r.run_id, coalesce(nullif(c.name, ''), r.job_id) AS job_label, r.result_state,
       r.period_start_time, r.termination_code
FROM job_run_timeline r LEFT JOIN cur c ON r.job_id = c.job_id
WHERE r.result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
