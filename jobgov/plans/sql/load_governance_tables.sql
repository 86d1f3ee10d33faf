-- Stored rows of each governance table.
SELECT 'jobs' AS table_name, count(*) AS row_count FROM jobs
UNION ALL SELECT 'job_run_timeline', count(*) FROM job_run_timeline
UNION ALL SELECT 'job_tasks', count(*) FROM job_tasks
UNION ALL SELECT 'table_lineage', count(*) FROM table_lineage
