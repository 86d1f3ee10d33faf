-- Tables written by at least two jobs.
WITH job_ev AS (
  SELECT entity_metadata.job_info.job_id AS job_id, source_table_full_name AS src,
         target_table_full_name AS dst, created_by, event_date, event_time
  FROM table_lineage
  WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL)
SELECT dst AS table_name, count(DISTINCT job_id) AS writer_count,
       list_sort(list(DISTINCT job_id)) AS writers
FROM job_ev WHERE coalesce(dst, '') <> ''
GROUP BY dst HAVING count(DISTINCT job_id) >= 2
