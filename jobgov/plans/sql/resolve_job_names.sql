-- Job id each named request resolves to by current name.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
idx AS (SELECT name, min(job_id) AS job_id, count(*) AS match_count FROM cur WHERE name IS NOT NULL GROUP BY name)
SELECT r.request_id, r.job_name, i.job_id AS resolved_job_id,
       coalesce(i.match_count, 0) AS match_count
FROM requests r LEFT JOIN idx i ON r.job_name = i.name
WHERE r.job_name IS NOT NULL
