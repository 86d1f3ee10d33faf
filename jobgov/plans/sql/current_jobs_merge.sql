-- Current-jobs table after merging the whole job change log.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1)
SELECT job_id, name, creator_user_name, run_as_user_name, creator_id, change_time, delete_time,
       trigger_type, paused, delete_time IS NOT NULL AS is_deleted
FROM cur
