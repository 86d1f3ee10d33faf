-- Runs that span more than 900 seconds from their first start to their last end.
WITH cur AS (
  SELECT job_id, name FROM jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
    name DESC NULLS LAST, creator_user_name DESC NULLS LAST) = 1
), spans AS (
  SELECT job_id, run_id, min(period_start_time) AS first_start, max(period_end_time) AS last_end
  FROM job_run_timeline GROUP BY job_id, run_id
)
SELECT s.job_id, s.run_id, coalesce(nullif(c.name, ''), s.job_id) AS job_label, s.first_start
FROM spans s LEFT JOIN cur c ON s.job_id = c.job_id
WHERE s.last_end - s.first_start > INTERVAL 900 SECOND
