-- Last job referenced earlier in each request's thread.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
idx AS (SELECT name, min(job_id) AS job_id, count(*) AS match_count FROM cur WHERE name IS NOT NULL GROUP BY name),
r AS (SELECT q.request_id, coalesce(q.thread_id, 'default') AS thread,
             coalesce(q.job_id, i.job_id) AS own
      FROM requests q LEFT JOIN idx i ON q.job_name = i.name)
SELECT request_id, thread,
       last_value(own IGNORE NULLS) OVER (PARTITION BY thread ORDER BY request_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS context_job_id
FROM r
