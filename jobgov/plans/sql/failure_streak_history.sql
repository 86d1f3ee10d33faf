-- Every unbroken sequence of failed rows per job, oldest first.
WITH done AS (
  SELECT job_id, period_start_time, result_state IN ('ERROR', 'FAILED', 'TIMEDOUT') AS fails,
         row_number() OVER (PARTITION BY job_id ORDER BY period_start_time NULLS FIRST, run_id NULLS FIRST,
           period_end_time NULLS FIRST, result_state NULLS FIRST, trigger_type NULLS FIRST,
           run_duration_seconds NULLS FIRST, termination_code NULLS FIRST) AS n
  FROM job_run_timeline WHERE result_state IS NOT NULL),
numbered AS (
  SELECT *, n - row_number() OVER (PARTITION BY job_id, fails ORDER BY n) AS island,
         lead(period_start_time) OVER (PARTITION BY job_id ORDER BY n) AS next_start
  FROM done),
streaks AS (
  SELECT job_id, min(n) AS first_n, count(*) AS failure_count, min(period_start_time) AS first_failure_start,
         max(period_start_time) AS last_failure_start, arg_max(struct_pack(t := next_start), n).t AS recovery_start
  FROM numbered WHERE fails GROUP BY job_id, island)
SELECT job_id, row_number() OVER (PARTITION BY job_id ORDER BY first_n) AS streak_number, failure_count,
       first_failure_start, last_failure_start, recovery_start
FROM streaks
