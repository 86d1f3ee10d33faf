-- Former names of each job and what a lookup of them finds today.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs) WHERE rn = 1),
idx AS (SELECT name, min(job_id) AS job_id FROM cur WHERE name IS NOT NULL GROUP BY name),
old AS (SELECT DISTINCT job_id, name AS former_name FROM jobs WHERE name IS NOT NULL)
SELECT o.job_id, o.former_name, c.name AS current_name, i.job_id AS resolves_to
FROM old o JOIN cur c ON o.job_id = c.job_id
LEFT JOIN idx i ON i.name = o.former_name
WHERE c.name IS NULL OR o.former_name <> c.name
