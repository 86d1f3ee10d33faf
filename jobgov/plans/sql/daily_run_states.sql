-- Timeline rows and jobs per UTC start date and state.
SELECT CAST(timezone('UTC', period_start_time) AS DATE) AS run_date, result_state,
       count(*) AS timeline_rows, count(DISTINCT job_id) AS jobs
FROM job_run_timeline GROUP BY 1, 2
