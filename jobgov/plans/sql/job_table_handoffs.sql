-- Job pairs where one writes a table the other reads.
WITH job_ev AS (
  SELECT entity_metadata.job_info.job_id AS job_id, source_table_full_name AS src,
         target_table_full_name AS dst, created_by, event_date, event_time
  FROM table_lineage
  WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL)
SELECT DISTINCT w.job_id AS upstream_job_id, r.job_id AS downstream_job_id, w.dst AS table_name
FROM job_ev w JOIN job_ev r ON w.dst = r.src
WHERE coalesce(w.dst, '') <> '' AND w.job_id <> r.job_id
