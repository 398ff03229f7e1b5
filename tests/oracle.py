"""Compare a Spark result with DuckDB running reference SQL over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = [
    "citation_xml", "variant_annotations", "predictor_catalog", "survey_rows", "recall_csv_lines",
    "timing_log_lines", "integration_jobs", "series_points",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    cols, expected = duck_rows(folder, sql)
    got_df = spark_df.select(*cols) if set(cols) <= set(spark_df.columns) else spark_df
    assert got_df.columns == cols, (got_df.columns, cols)
    got = [tuple(r) for r in got_df.collect()]
    if ordered:
        assert [tuple(_norm(v, digits) for v in r) for r in got] == [tuple(_norm(v, digits) for v in r) for r in expected]
        return
    a, b = normalise(got, digits), normalise(expected, digits)
    if a != b and not _close_rows(got, expected, 10.0 ** -digits):
        missing = list((b - a).items())[:5]
        extra = list((a - b).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra} ({len(got)} vs {len(expected)})")


def _sort_key(r):
    return tuple((0, "") if v is None else (1, round(v, 3)) if isinstance(v, float) else (1, str(v)) for v in r)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is y
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return _norm(x, 12) == _norm(y, 12)


def _close_rows(got, expected, tol: float) -> bool:
    """Pairwise comparison after sorting, for floats that round differently at the last digit."""
    if len(got) != len(expected):
        return False
    g, e = sorted(got, key=_sort_key), sorted(expected, key=_sort_key)
    return all(all(_close(p, q, tol) for p, q in zip(r1, r2)) for r1, r2 in zip(g, e))
