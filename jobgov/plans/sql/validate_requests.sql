-- First error code of every request, null when it can be answered.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
idx AS (SELECT name, min(job_id) AS job_id, count(*) AS match_count FROM cur WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT q.*, coalesce(q.job_id, i.job_id) AS own, coalesce(q.thread_id, 'default') AS thread
      FROM requests q LEFT JOIN idx i ON q.job_name = i.name),
c AS (SELECT *, last_value(own IGNORE NULLS) OVER (PARTITION BY thread ORDER BY request_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ctx FROM r)
SELECT request_id,
  CASE WHEN op IS NULL OR op NOT IN ('job_id', 'job_creator', 'job_status', 'run_history',
                                     'failed_jobs', 'sla_check', 'job_tasks', 'job_schedule',
                                     'table_lineage') THEN 'unknown_op'
       WHEN op = 'job_id' AND job_name IS NULL THEN 'missing_name'
       WHEN op NOT IN ('job_id', 'failed_jobs') AND job_id IS NULL AND job_name IS NULL
            AND ctx IS NULL THEN 'missing_job'
       WHEN op = 'sla_check' AND expected_seconds IS NULL THEN 'missing_limit'
       WHEN op = 'run_history' AND coalesce(n, 5) < 0 THEN 'negative_n'
  END AS error
FROM c
