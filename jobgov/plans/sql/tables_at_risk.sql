-- Tables written by failing jobs, and tables derived from them.
WITH RECURSIVE newest AS (
  SELECT job_id, result_state, row_number() OVER (PARTITION BY job_id ORDER BY period_start_time DESC NULLS LAST,
           run_id DESC NULLS LAST, period_end_time DESC NULLS LAST, result_state DESC NULLS LAST) AS n
  FROM job_run_timeline WHERE result_state IS NOT NULL),
failing AS (SELECT job_id FROM newest WHERE n = 1 AND result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')),
events AS (
  SELECT DISTINCT entity_metadata.job_info.job_id AS job_id, nullif(source_table_full_name, '') AS s,
         nullif(target_table_full_name, '') AS t
  FROM table_lineage WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL),
edges AS (SELECT DISTINCT s, t FROM events WHERE s IS NOT NULL AND t IS NOT NULL),
walk(table_name, job_id, hops) AS (
  SELECT DISTINCT t, job_id, 0 FROM events JOIN failing USING (job_id) WHERE t IS NOT NULL
  UNION
  SELECT e.t, w.job_id, w.hops + 1 FROM walk w JOIN edges e ON e.s = w.table_name WHERE w.hops < 30),
nearest AS (
  SELECT table_name, hops, min(job_id) AS failing_job_id
  FROM walk JOIN (SELECT table_name, min(hops) AS hops FROM walk GROUP BY table_name) USING (table_name, hops)
  GROUP BY table_name, hops),
current AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST, name DESC NULLS LAST,
           creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST, creator_id DESC NULLS LAST) AS n
  FROM jobs)
SELECT table_name, hops, failing_job_id, coalesce(nullif(name, ''), failing_job_id) AS job_label,
       CASE WHEN c.job_id IS NOT NULL THEN coalesce(nullif(creator_user_name, ''), nullif(run_as_user_name, ''),
                                                    nullif(creator_id, ''), 'Unknown') END AS creator
FROM nearest LEFT JOIN current c ON c.job_id = failing_job_id AND c.n = 1
