-- Requests with default thread, n and hours.
SELECT request_id, coalesce(thread_id, 'default') AS thread_id, op, job_id, job_name,
       coalesce(n, 5) AS n, coalesce(hours, 24) AS hours, expected_seconds
FROM requests
