"""Reference SQL (DuckDB dialect) for the integration jobs over ``integration_jobs`` and
``series_points``: the trapezoid sums written out point by point."""

from __future__ import annotations

INTEGRATE_SQL = """
WITH j AS (SELECT job_id, a, b, CAST(COALESCE(n, 256) AS BIGINT) AS n_used FROM integration_jobs),
v AS (SELECT job_id, a, b, n_used, (b - a) / n_used AS h FROM j
      WHERE a IS NOT NULL AND b IS NOT NULL AND n_used >= 1),
s AS (SELECT v.job_id, sum(cos(v.a + t.i * v.h)) AS interior FROM v, range(1, v.n_used) AS t(i) GROUP BY v.job_id),
r AS (SELECT v.job_id, v.h * (cos(v.a) / 2 + COALESCE(s.interior, 0) + cos(v.b) / 2) AS integral
      FROM v LEFT JOIN s USING (job_id))
SELECT j.job_id, j.n_used, r.integral FROM j LEFT JOIN r USING (job_id)
"""

INTEGRATION_ERROR_SQL = f"""
SELECT job_id, integral, exact, abs(integral - exact) AS abs_error FROM (
  SELECT i.job_id, i.integral, sin(g.b) - sin(g.a) AS exact
  FROM ({INTEGRATE_SQL}) i JOIN integration_jobs g USING (job_id) WHERE i.integral IS NOT NULL)
"""

CONVERGENCE_SWEEP_SQL = """
WITH v AS (SELECT job_id, a, b, steps, (b - a) / steps AS h FROM integration_jobs,
             (SELECT unnest([10, 100, 1000, 10000, 100000, 1000000]) AS steps)
           WHERE a IS NOT NULL AND b IS NOT NULL),
s AS (SELECT v.job_id, v.steps, sum(cos(v.a + t.i * v.h)) AS interior FROM v, range(1, v.steps) AS t(i)
      GROUP BY v.job_id, v.steps),
r AS (SELECT v.job_id, v.steps, v.h * (cos(v.a) / 2 + s.interior + cos(v.b) / 2) AS integral, v.a, v.b
      FROM v JOIN s USING (job_id, steps))
SELECT job_id, CAST(steps AS BIGINT) AS steps, integral, abs(integral - (sin(b) - sin(a))) AS abs_error FROM r
"""

AREA_UNDER_SERIES_SQL = """
WITH p AS (SELECT series_id, x, avg(y) AS y FROM series_points WHERE y IS NOT NULL AND NOT isnan(y)
           GROUP BY series_id, x),
q AS (SELECT series_id, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py FROM p
      WINDOW w AS (PARTITION BY series_id ORDER BY x))
SELECT series_id, count(*) AS points, COALESCE(sum((x - px) * (y + py) / 2), 0) AS area FROM q GROUP BY series_id
"""
