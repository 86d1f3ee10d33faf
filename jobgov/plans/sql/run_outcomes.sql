-- One row per run with its span, row count and final outcome.
WITH agg AS (
  SELECT job_id, run_id, min(period_start_time) AS first_start, max(period_end_time) AS last_end,
         count(*) AS periods FROM job_run_timeline GROUP BY job_id, run_id),
outc AS (
  SELECT job_id, run_id, result_state, termination_code, run_duration_seconds FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, run_id ORDER BY period_start_time DESC,
           period_end_time DESC, result_state DESC, termination_code DESC NULLS LAST,
           run_duration_seconds DESC NULLS LAST) AS rn
    FROM job_run_timeline WHERE result_state IS NOT NULL) WHERE rn = 1)
SELECT a.job_id, a.run_id, a.first_start, a.last_end, a.periods, o.result_state AS final_state,
       o.termination_code, o.run_duration_seconds
FROM agg a LEFT JOIN outc o ON a.job_id = o.job_id AND a.run_id = o.run_id
