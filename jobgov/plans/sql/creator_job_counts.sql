-- Jobs per creator, total and live.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1)
SELECT coalesce(nullif(creator_user_name, ''), nullif(run_as_user_name, ''),
                nullif(creator_id, ''), 'Unknown') AS creator,
       count(*) AS jobs, count(*) FILTER (WHERE delete_time IS NULL) AS live_jobs
FROM cur GROUP BY 1
