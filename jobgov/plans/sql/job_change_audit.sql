WITH versions AS (
  SELECT DISTINCT job_id, change_time, name, creator_user_name, run_as_user_name, creator_id, delete_time, trigger_type, paused,
         trigger.schedule.quartz_cron_expression AS cron, trigger.schedule.timezone_id AS timezone,
         trigger.periodic."interval" AS periodic_interval, trigger.periodic.units AS periodic_units
  FROM jobs
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time, name NULLS FIRST, creator_user_name NULLS FIRST,
         run_as_user_name NULLS FIRST, creator_id NULLS FIRST, delete_time NULLS FIRST, trigger_type NULLS FIRST,
         paused NULLS FIRST, cron NULLS FIRST, timezone NULLS FIRST, periodic_interval NULLS FIRST, periodic_units NULLS FIRST) AS v
  FROM versions
), fields AS (
  SELECT job_id, v, change_time, unnest([
    {'field': 'name', 'value': name}, {'field': 'creator_user_name', 'value': creator_user_name},
    {'field': 'run_as_user_name', 'value': run_as_user_name}, {'field': 'creator_id', 'value': creator_id},
    {'field': 'trigger_type', 'value': trigger_type}, {'field': 'paused', 'value': paused::VARCHAR},
    {'field': 'cron', 'value': cron}, {'field': 'timezone', 'value': timezone},
    {'field': 'periodic_interval', 'value': periodic_interval::VARCHAR}, {'field': 'periodic_units', 'value': periodic_units},
    {'field': 'deleted', 'value': (delete_time IS NOT NULL)::VARCHAR}]) AS f
  FROM numbered
)
SELECT b.job_id, b.v, b.f.field, b.change_time, a.f.value, b.f.value
FROM fields a JOIN fields b ON a.job_id = b.job_id AND a.v + 1 = b.v AND a.f.field = b.f.field
WHERE a.f.value IS DISTINCT FROM b.f.value
