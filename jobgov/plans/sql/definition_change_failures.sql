-- Failure rate of a job's runs under each version of its definition.
WITH versions AS (
  SELECT job_id, change_time, lead(change_time) OVER (PARTITION BY job_id ORDER BY change_time) AS valid_to
  FROM (SELECT DISTINCT job_id, change_time FROM jobs)),
outcomes AS (
  SELECT job_id, run_id, min(period_start_time) AS first_start,
         arg_max(result_state, struct_pack(a := period_start_time, b := period_end_time, c := result_state))
           FILTER (WHERE result_state IS NOT NULL) AS final_state
  FROM job_run_timeline GROUP BY job_id, run_id),
rates AS (
  SELECT v.job_id, v.change_time AS valid_from, v.valid_to, count(*) AS completed_runs,
         count(*) FILTER (WHERE final_state IN ('ERROR', 'FAILED', 'TIMEDOUT')) AS failed_runs
  FROM outcomes o JOIN versions v ON o.job_id = v.job_id AND o.first_start >= v.change_time
    AND (v.valid_to IS NULL OR o.first_start < v.valid_to)
  WHERE final_state IS NOT NULL GROUP BY ALL)
SELECT *, failed_runs / completed_runs AS failure_rate,
       lag(failed_runs / completed_runs) OVER (PARTITION BY job_id ORDER BY valid_from) AS previous_failure_rate
FROM rates
