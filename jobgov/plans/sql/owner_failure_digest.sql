-- Failures of the 24 hours before the snapshot rolled up per job owner.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
f AS (
  SELECT r.job_id, r.period_start_time,
         coalesce(nullif(c.creator_user_name, ''), nullif(c.run_as_user_name, ''),
                  nullif(c.creator_id, ''), 'Unknown') AS creator
  FROM job_run_timeline r LEFT JOIN cur c ON r.job_id = c.job_id
  WHERE r.result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
    AND r.period_start_time >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 24 HOUR)
SELECT creator, count(DISTINCT job_id) AS failing_jobs, count(*) AS failure_rows,
       list_sort(list(DISTINCT job_id)) AS job_ids, max(period_start_time) AS latest_failure
FROM f GROUP BY creator
