-- Distinct tables each job read and wrote, per user and day.
SELECT DISTINCT entity_metadata.job_info.job_id AS job_id,
       source_table_full_name AS source_table, target_table_full_name AS target_table,
       created_by, event_date
FROM table_lineage
WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL
