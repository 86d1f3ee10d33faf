-- Failed timeline rows per UTC clock hour of start and failure state.
SELECT date_trunc('hour', timezone('UTC', period_start_time)) AS window_start, result_state,
       count(*) AS failure_rows
FROM job_run_timeline WHERE result_state IN ('ERROR', 'FAILED', 'TIMEDOUT')
GROUP BY 1, 2
