"""Reference SQL (DuckDB dialect) for the timing-log jobs over ``timing_log_lines``."""

from __future__ import annotations

TAGGED = r"([0-9]+),([0-9]+\.[0-9]+),([0-9]+\.[0-9]+),([0-9:]+\.[0-9]+)"
GNU = r"([0-9]+(?:\.[0-9]+)?)user\s+([0-9]+(?:\.[0-9]+)?)system\s+([0-9]+):([0-9]+\.[0-9]+)"

PARSE_TIMING_LOG_SQL = f"""
SELECT log_name, line_no, workers, seconds FROM (
  SELECT log_name, line_no, TRY_CAST(regexp_extract(line, '{TAGGED}', 1) AS INTEGER) AS workers,
         CASE len(string_split(e, ':'))
           WHEN 1 THEN TRY_CAST(e AS DOUBLE)
           WHEN 2 THEN TRY_CAST(split_part(e, ':', 1) AS DOUBLE) * 60 + TRY_CAST(split_part(e, ':', 2) AS DOUBLE)
         END AS seconds
  FROM (SELECT *, regexp_extract(line, '{TAGGED}', 4) AS e FROM timing_log_lines
        WHERE regexp_matches(line, '{TAGGED}')))
WHERE workers IS NOT NULL AND seconds IS NOT NULL
"""

PARSE_GNU_TIME_LOG_SQL = f"""
SELECT log_name, CAST(row_number() OVER (PARTITION BY log_name ORDER BY line_no) - 1 AS INTEGER) AS workers,
       TRY_CAST(regexp_extract(line, '{GNU}', 3) AS DOUBLE) * 60 + TRY_CAST(regexp_extract(line, '{GNU}', 4) AS DOUBLE) AS seconds
FROM timing_log_lines WHERE regexp_matches(line, '{GNU}')
"""

SCALING_SERIES_SQL = f"""
WITH t AS (
  SELECT log_name, workers, seconds FROM ({PARSE_TIMING_LOG_SQL})
  UNION ALL SELECT log_name, workers, seconds FROM ({PARSE_GNU_TIME_LOG_SQL})),
s AS (SELECT log_name, workers, count(*) AS runs, avg(seconds) AS mean_seconds FROM t GROUP BY log_name, workers),
b AS (SELECT log_name, arg_min(mean_seconds, workers) AS base FROM s GROUP BY log_name),
r AS (SELECT s.*, CASE WHEN mean_seconds <> 0 THEN base / mean_seconds END AS speedup FROM s JOIN b USING (log_name))
SELECT log_name, workers, runs, mean_seconds, speedup,
       CASE WHEN workers <> 0 THEN speedup / workers END AS efficiency
FROM r
"""

BEST_WORKER_COUNT_SQL = f"""
SELECT log_name, arg_min(workers, (mean_seconds, workers)) AS workers, min(mean_seconds) AS mean_seconds,
       arg_min(speedup, (mean_seconds, workers)) AS speedup
FROM ({SCALING_SERIES_SQL}) GROUP BY log_name
"""

TIMING_LOG_STREAM_SQL = SCALING_SERIES_SQL

SCAN_TIMING_LOGS_SQL = "SELECT log_name, line_no, line FROM timing_log_lines"

RUN_FAILURES_SQL = f"""
WITH placed AS (
  SELECT *, lag(line) OVER (PARTITION BY log_name ORDER BY line_no) AS earlier FROM timing_log_lines),
t AS (
  SELECT log_name, line_no, workers, seconds FROM ({PARSE_TIMING_LOG_SQL})
  UNION ALL
  SELECT log_name, line_no, CAST(row_number() OVER (PARTITION BY log_name ORDER BY line_no) - 1 AS INTEGER),
         TRY_CAST(regexp_extract(line, '{GNU}', 3) AS DOUBLE) * 60 + TRY_CAST(regexp_extract(line, '{GNU}', 4) AS DOUBLE)
  FROM timing_log_lines WHERE regexp_matches(line, '{GNU}')),
j AS (SELECT t.*, COALESCE(contains(earlier, 'Command exited with non-zero status'), false) AS failed
      FROM t JOIN placed USING (log_name, line_no))
SELECT log_name, workers, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
       avg(seconds) FILTER (NOT failed) AS ok_seconds
FROM j GROUP BY log_name, workers
"""
