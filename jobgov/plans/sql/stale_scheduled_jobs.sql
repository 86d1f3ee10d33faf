-- Scheduled unpaused live jobs without a run start in the week before the snapshot.
WITH live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs WHERE delete_time IS NULL) WHERE rn = 1),
ls AS (SELECT job_id, max(period_start_time) AS last_start FROM job_run_timeline GROUP BY job_id)
SELECT l.job_id, l.trigger_type, ls.last_start
FROM live l LEFT JOIN ls ON l.job_id = ls.job_id
WHERE coalesce(l.trigger_type, '') <> '' AND NOT coalesce(l.paused, false)
  AND (ls.last_start IS NULL
       OR ls.last_start < TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY)
