"""Reference SQL (DuckDB dialect) for the student jobs over ``survey_rows``."""

from __future__ import annotations

# The 33 survey columns, in file order.
SURVEY_COLUMNS = [
    "school", "sex", "age", "address", "famsize", "Pstatus", "Medu", "Fedu", "Mjob", "Fjob", "reason",
    "guardian", "traveltime", "studytime", "failures", "schoolsup", "famsup", "paid", "activities",
    "nursery", "higher", "internet", "romantic", "famrel", "freetime", "goout", "Dalc", "Walc", "health",
    "absences", "G1", "G2", "G3",
]


def _whole(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    d = f"TRY_CAST({t} AS DECIMAL(38,10))"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') AND {d} = floor({d}) "
        f"THEN TRY_CAST({d} AS INTEGER) END)"
    )


LOAD_STUDENTS_SQL = f"""
SELECT school, sex, {_whole("age")} AS age, address, {_whole("Dalc")} AS Dalc, {_whole("Walc")} AS Walc
FROM survey_rows
WHERE (school IS NULL OR length(school) <= 5) AND (sex IS NULL OR length(sex) <= 1)
  AND (address IS NULL OR length(address) <= 1)
"""

APPEND_STUDENTS_SQL = f"SELECT * FROM ({LOAD_STUDENTS_SQL}) UNION ALL SELECT * FROM ({LOAD_STUDENTS_SQL})"

COMPARE_DRINKING_MAXIMA_SQL = f"""
SELECT a AS max_workday_intake, b AS max_weekend_intake,
       CASE WHEN a > b THEN 'weekdays' WHEN a < b THEN 'weekends' WHEN a = b THEN 'same' END AS verdict
FROM (SELECT max(Dalc) AS a, max(Walc) AS b FROM ({LOAD_STUDENTS_SQL}))
"""

DROP_STUDENT_COLUMNS_SQL = f"SELECT sex, age, Dalc, Walc FROM ({LOAD_STUDENTS_SQL})"

STUDENT_TABLE_STRUCTURE_SQL = """
SELECT * FROM (VALUES (1, 'sex', 'CHAR(1)'), (2, 'age', 'INT'), (3, 'Dalc', 'INT'), (4, 'Walc', 'INT'))
  AS t(ordinal, column_name, data_type)
"""

STUDENTS_JDBC_ROUND_TRIP_SQL = LOAD_STUDENTS_SQL

SCAN_STUDENTS_CSV_SQL = "SELECT " + ", ".join(f"NULLIF({c}, '') AS {c}" for c in SURVEY_COLUMNS) + " FROM survey_rows"

SKIPPED_STUDENT_ROWS_SQL = """
SELECT school, sex, age, address, Dalc, Walc,
       CASE WHEN length(school) > 5 THEN 'school' WHEN length(sex) > 1 THEN 'sex' ELSE 'address' END AS reason
FROM survey_rows WHERE length(school) > 5 OR length(sex) > 1 OR length(address) > 1
"""
