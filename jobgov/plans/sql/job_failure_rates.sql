-- Completed rows per job and the share that failed.
SELECT job_id, count(*) AS completed_rows,
       count(*) FILTER (WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')) AS failure_rows,
       count(*) FILTER (WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')) / count(*) AS failure_rate
FROM job_run_timeline WHERE result_state IS NOT NULL GROUP BY job_id
