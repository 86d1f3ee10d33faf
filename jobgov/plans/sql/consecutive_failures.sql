-- Current streak of failed rows among each job's newest completed rows.
WITH ranked AS (
  SELECT job_id, period_start_time, result_state IN ('ERROR', 'FAILED', 'TIMEDOUT') AS failed,
         row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST, run_id DESC NULLS LAST, period_end_time DESC NULLS LAST,
      result_state DESC NULLS LAST, trigger_type DESC NULLS LAST, run_duration_seconds DESC NULLS LAST,
      termination_code DESC NULLS LAST) AS rn
  FROM job_run_timeline WHERE result_state IS NOT NULL),
firstok AS (SELECT job_id, min(rn) AS rn FROM ranked WHERE NOT failed GROUP BY job_id)
SELECT r.job_id, count(*) AS failure_streak, max(r.period_start_time) AS latest_failure_start
FROM ranked r LEFT JOIN firstok f ON r.job_id = f.job_id
WHERE r.failed AND (f.rn IS NULL OR r.rn < f.rn)
GROUP BY r.job_id
