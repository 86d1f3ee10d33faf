-- Timeline job ids that no job definition carries.
SELECT job_id, count(*) AS timeline_rows, count(DISTINCT run_id) AS distinct_runs,
       min(period_start_time) AS first_start, max(period_start_time) AS last_start
FROM job_run_timeline r
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = r.job_id)
GROUP BY job_id
