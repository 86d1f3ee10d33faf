WITH writes AS (
  SELECT target_table_full_name AS table_name, entity_type, created_by, event_time,
         coalesce(entity_type = 'JOB', false) OR entity_metadata.job_info.job_id IS NOT NULL AS of_job
  FROM table_lineage WHERE target_table_full_name <> ''
), jobs_last AS (SELECT table_name, max(event_time) AS last FROM writes WHERE of_job GROUP BY 1)
SELECT w.table_name, entity_type, created_by, count(DISTINCT event_time), max(event_time), any_value(j.last)
FROM writes w JOIN jobs_last j ON w.table_name = j.table_name WHERE NOT of_job GROUP BY 1, 2, 3
