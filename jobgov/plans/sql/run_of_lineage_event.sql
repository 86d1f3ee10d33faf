WITH events AS (
  SELECT DISTINCT entity_metadata.job_info.job_id AS job_id, event_time, source_table_full_name AS source_table,
         target_table_full_name AS target_table
  FROM table_lineage WHERE entity_type = 'JOB' AND entity_metadata.job_info.job_id IS NOT NULL
), outcomes AS (
  SELECT job_id, run_id, min(period_start_time) AS first_start,
         arg_max(result_state, (period_start_time, period_end_time, result_state)) FILTER (result_state IS NOT NULL) AS final_state
  FROM job_run_timeline GROUP BY 1, 2
), going AS (
  SELECT DISTINCT e.job_id, e.event_time, r.run_id FROM (SELECT DISTINCT job_id, event_time FROM events) e
  JOIN job_run_timeline r ON e.job_id = r.job_id AND r.period_start_time <= e.event_time AND e.event_time < r.period_end_time
), ranked AS (
  SELECT g.*, o.final_state, count(*) OVER (PARTITION BY g.job_id, event_time) AS n,
         row_number() OVER (PARTITION BY g.job_id, event_time ORDER BY first_start DESC, g.run_id DESC) AS k
  FROM going g JOIN outcomes o ON g.job_id = o.job_id AND g.run_id = o.run_id
)
SELECT e.*, r.run_id, r.final_state, coalesce(r.n, 0)
FROM events e LEFT JOIN ranked r ON e.job_id = r.job_id AND e.event_time = r.event_time AND r.k = 1
