WITH failures AS (
  SELECT DISTINCT termination_code, period_start_time AS start, job_id, run_id
  FROM job_run_timeline WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
), marked AS (
  SELECT *, CASE WHEN start - lag(start) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS begins
  FROM failures WINDOW w AS (PARTITION BY termination_code ORDER BY start, job_id, run_id)
), placed AS (
  SELECT *, sum(begins) OVER (PARTITION BY termination_code ORDER BY start, job_id, run_id) AS incident FROM marked
)
SELECT termination_code, min(start), max(start), count(DISTINCT (job_id, run_id)), count(DISTINCT job_id)
FROM placed GROUP BY termination_code, incident
