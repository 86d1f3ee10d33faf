-- Per table, role and job: number of events and last day.
WITH job_ev AS (
  SELECT entity_metadata.job_info.job_id AS job_id, source_table_full_name AS src,
         target_table_full_name AS dst, created_by, event_date, event_time
  FROM table_lineage
  WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL),
ev AS (SELECT src AS table_name, 'reads' AS role, job_id, event_date FROM job_ev WHERE coalesce(src, '') <> ''
       UNION ALL
       SELECT dst, 'writes', job_id, event_date FROM job_ev WHERE coalesce(dst, '') <> '')
SELECT table_name, role, job_id, count(*) AS events, max(event_date) AS last_event_date
FROM ev GROUP BY 1, 2, 3
