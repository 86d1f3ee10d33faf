-- One governance line per job.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
live AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs WHERE delete_time IS NULL) WHERE rn = 1),
st AS (SELECT job_id, result_state, period_start_time FROM (
         SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST, run_id DESC NULLS LAST, period_end_time DESC NULLS LAST,
      result_state DESC NULLS LAST, trigger_type DESC NULLS LAST, run_duration_seconds DESC NULLS LAST,
      termination_code DESC NULLS LAST) AS rn
         FROM job_run_timeline) WHERE rn = 1),
cur_tasks AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id, task_key ORDER BY change_time DESC,
        coalesce(array_to_string(depends_on_keys, ', '), '') DESC,
        coalesce(len(depends_on_keys), -1) DESC) AS rn
    FROM job_tasks WHERE delete_time IS NULL) WHERE rn = 1),
tc AS (SELECT job_id, count(*) AS n FROM cur_tasks GROUP BY job_id),
job_ev AS (
  SELECT entity_metadata.job_info.job_id AS job_id, source_table_full_name AS src,
         target_table_full_name AS dst, created_by, event_date, event_time
  FROM table_lineage
  WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL),
le AS (SELECT job_id, count(*) AS n FROM (SELECT DISTINCT job_id, src, dst, created_by, event_date FROM job_ev) GROUP BY job_id)
SELECT c.job_id, c.name,
       coalesce(nullif(c.creator_user_name, ''), nullif(c.run_as_user_name, ''),
                nullif(c.creator_id, ''), 'Unknown') AS creator,
       c.delete_time IS NOT NULL AS is_deleted, st.result_state AS latest_state,
       st.period_start_time AS latest_start,
       CASE WHEN l.job_id IS NULL THEN NULL ELSE coalesce(l.trigger_type, '') = '' END AS is_manual,
       coalesce(tc.n, 0) AS task_count, coalesce(le.n, 0) AS lineage_edges
FROM cur c LEFT JOIN st ON st.job_id = c.job_id LEFT JOIN live l ON l.job_id = c.job_id
LEFT JOIN tc ON tc.job_id = c.job_id LEFT JOIN le ON le.job_id = c.job_id
