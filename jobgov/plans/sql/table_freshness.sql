-- Last write per table and the job that made it.
WITH job_ev AS (
  SELECT entity_metadata.job_info.job_id AS job_id, source_table_full_name AS src,
         target_table_full_name AS dst, created_by, event_date, event_time
  FROM table_lineage
  WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL),
w AS (SELECT dst AS table_name, job_id, event_time FROM job_ev WHERE coalesce(dst, '') <> ''),
last AS (SELECT table_name, max(event_time) AS t, count(DISTINCT job_id) AS n FROM w GROUP BY 1)
SELECT l.table_name, l.t AS last_write_time, min(w.job_id) AS last_writer_job_id, l.n AS writer_jobs
FROM last l JOIN w ON w.table_name = l.table_name AND w.event_time = l.t
GROUP BY l.table_name, l.t, l.n
