-- Newest undeleted version of every task with its dependency list.
SELECT job_id, task_key, depends_on_keys,
       CASE WHEN coalesce(array_to_string(depends_on_keys, ', '), '') = '' THEN 'none'
            ELSE array_to_string(depends_on_keys, ', ') END AS depends_on
FROM (SELECT *, row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC,
        coalesce(array_to_string(depends_on_keys, ', '), '') DESC,
        coalesce(len(depends_on_keys), -1) DESC) AS rn
      FROM job_tasks WHERE delete_time IS NULL)
WHERE rn = 1
