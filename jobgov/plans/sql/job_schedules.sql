-- Trigger settings of the newest undeleted version of every job.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY change_time DESC NULLS LAST,
      name DESC NULLS LAST, creator_user_name DESC NULLS LAST, run_as_user_name DESC NULLS LAST,
      creator_id DESC NULLS LAST, delete_time DESC NULLS LAST, trigger_type DESC NULLS LAST,
      paused DESC NULLS LAST) AS rn
    FROM jobs WHERE delete_time IS NULL) WHERE rn = 1)
SELECT job_id, coalesce(trigger_type, '') = '' AS is_manual, trigger_type, paused,
       trigger.schedule.quartz_cron_expression AS cron, trigger.schedule.timezone_id AS timezone,
       trigger.periodic.interval AS periodic_interval, trigger.periodic.units AS periodic_units
FROM cur
