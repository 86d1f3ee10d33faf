-- Deleted jobs with runs starting after the deletion.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1)
SELECT c.job_id, c.delete_time, count(*) AS rows_after_delete,
       max(r.period_start_time) AS last_start_after
FROM cur c JOIN job_run_timeline r ON r.job_id = c.job_id
WHERE c.delete_time IS NOT NULL AND r.period_start_time > c.delete_time
GROUP BY c.job_id, c.delete_time
