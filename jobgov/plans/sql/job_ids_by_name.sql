-- Current name of every job -> smallest job id carrying it, and how many jobs do.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1)
SELECT name, min(job_id) AS job_id, count(*) AS match_count
FROM cur WHERE name IS NOT NULL GROUP BY name
