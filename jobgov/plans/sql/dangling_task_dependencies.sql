-- Current task dependencies naming the task itself or no current task.
WITH cur_tasks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC,
        coalesce(array_to_string(depends_on_keys, ', '), '') DESC,
        coalesce(len(depends_on_keys), -1) DESC) AS rn
    FROM job_tasks WHERE delete_time IS NULL) WHERE rn = 1),
deps AS (SELECT DISTINCT job_id, task_key, unnest(depends_on_keys) AS dep_key FROM cur_tasks)
SELECT d.job_id, d.task_key, d.dep_key,
       CASE WHEN d.dep_key = d.task_key THEN 'self' ELSE 'missing' END AS problem
FROM deps d
WHERE d.dep_key IS NOT NULL AND (d.dep_key = d.task_key OR NOT EXISTS (
  SELECT 1 FROM cur_tasks t WHERE t.job_id = d.job_id AND t.task_key = d.dep_key))
