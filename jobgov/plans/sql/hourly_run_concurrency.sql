-- Runs going on per clock hour: how many in all, and at one instant at most.
WITH periods AS (
  SELECT DISTINCT job_id, run_id, period_start_time::TIMESTAMP AS s, period_end_time::TIMESTAMP AS e
  FROM job_run_timeline WHERE period_start_time < period_end_time),
hours AS (
  SELECT *, unnest(generate_series(date_trunc('hour', s), date_trunc('hour', e - INTERVAL 1 MICROSECOND),
                                   INTERVAL 1 HOUR)) AS h
  FROM periods),
instants AS (SELECT DISTINCT h, greatest(s, h) AS t FROM hours),
going AS (
  SELECT i.h, i.t, count(DISTINCT (p.job_id, p.run_id)) AS n
  FROM instants i JOIN hours p ON p.h = i.h AND p.s <= i.t AND i.t < p.e GROUP BY i.h, i.t)
SELECT a.h AS hour_start, a.n AS active_runs, g.n AS peak_runs
FROM (SELECT h, count(DISTINCT (job_id, run_id)) AS n FROM hours GROUP BY h) a
JOIN (SELECT h, max(n) AS n FROM going GROUP BY h) g ON a.h = g.h
