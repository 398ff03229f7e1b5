"""Student, recall, timing-log and integration jobs: reference SQL, brute-force checks and
edge cases on rows built here."""

import csv
import math
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F

from quarry.plans import integration as integ
from quarry.plans import integration_sql as isql
from quarry.plans import recalls as rc
from quarry.plans import timing as tm
from quarry.plans import timing_sql as tsql
from quarry.sources.tables import read_table
from quarry.session import work_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

SCALES = ["sf0.01", "odd"]


def _table(spark, prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_whole_number_coercion(spark):
    df = spark.createDataFrame([(v,) for v in ["3", "3.0", " 17", "2.5", "x", "", "NA", "nan", None, "18.0 "]], "v string")
    from quarry.functions.numeric import coerce_whole_number

    got = [r[0] for r in df.select(coerce_whole_number(F.col("v"))).collect()]
    assert got == [3, 3, 17, None, None, None, None, None, None, 18]


def _cut(s):
    return None if s is None else s[:255]


def _recall_reference(pdf):
    latest = {}
    for r in pdf.sort_values(["file_name", "line_no"]).itertuples():
        if r.line_no <= 2 or not r.line.strip():
            continue
        fields = next(csv.reader([r.line]))
        fields = (fields + [None] * 6)[:6]
        fields = [None if f == "" else f for f in fields]
        if not fields[1]:
            continue
        w = fields[5]
        try:
            weight = float(w.replace(",", "").strip()) if w is not None else None
        except ValueError:
            weight = None
        if weight is not None and (math.isnan(weight) or math.isinf(weight)):
            weight = None
        latest[fields[1]] = (fields[1], fields[0], fields[2], _cut(fields[3]), _cut(fields[4]), weight)
    return latest


@pytest.mark.parametrize("sf", SCALES)
def test_recalls_against_csv_module(spark, sf):
    lines = read_table(spark, data_dir(sf), "recall_csv_lines")
    expected = _recall_reference(lines.toPandas())
    root = work_path(spark, "test_recalls", uuid.uuid4().hex)
    loaded = rc.load_recalls(spark, lines, root)
    got = {r.Recall_Number: tuple(r) for r in loaded.collect()}
    assert got == expected
    again = rc.load_recalls(spark, lines, root)
    assert {r.Recall_Number: tuple(r) for r in again.collect()} == expected
    weights = [w[5] for w in expected.values() if w[5] is not None]
    assert rc.max_recall_weight(loaded).first()[0] == max(weights)
    groups = {}
    for number, date, klass, _, _, weight in expected.values():
        m = re.search(r"([0-9]{4})\s*$", date or "")
        key = (klass, int(m.group(1)) if m else None)
        groups.setdefault(key, []).append(weight)
    by_class_year = {
        key: (len(ws), sum(w for w in ws if w is not None) if any(w is not None for w in ws) else None, max((w for w in ws if w is not None), default=None))
        for key, ws in groups.items()
    }
    got_groups = {(r.Recall_Class, r.year): r for r in rc.recall_weight_by_class_year(loaded).collect()}
    assert set(got_groups) == set(by_class_year)
    for key, (n, total, top) in by_class_year.items():
        r = got_groups[key]
        assert r.recalls == n and r.max_pounds == top
        assert (r.total_pounds is None and total is None) or r.total_pounds == pytest.approx(total)


def test_recall_parsing_edge_cases(spark):
    # Made-up recall lines for the test.
    rows = [
        ("f.csv", 1, "Title,,,,,"),
        ("f.csv", 2, "Recall Date,Recall Number,Recall Class,Product,Reason for Recall,Pounds Recalled"),
        ("f.csv", 3, '"Aug 8, 2000",001,I,"ham ""Brand"", 5 oz",Misbranding,"1,250.5 "'),
        ("f.csv", 4, "   "),
        ("f.csv", 5, "Jan 1,002,II,salami"),
        ("f.csv", 6, "Jan 2,,II,salami,x,5"),
        ("g.csv", 3, "Feb 1,001,III,beef,Listeria,Unknown"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.Recall_Number: r for r in rc.latest_recalls(lines).collect()}
    assert set(got) == {"001", "002"}
    assert got["001"].Recall_Class == "III" and got["001"].Pounds_Recalled is None
    assert got["002"].Product == "salami" and got["002"].Reason_for_Recall is None
    first = {r.Recall_Number: r for r in rc.parse_recall_lines(lines).collect() if r.file_name == "f.csv"}
    assert first["001"].Product == 'ham "Brand", 5 oz' and first["001"].Pounds_Recalled == 1250.5


@pytest.mark.parametrize("sf", SCALES)
def test_timing(spark, sf):
    folder = data_dir(sf)
    lines = read_table(spark, folder, "timing_log_lines")
    assert_same_rows(tm.parse_timing_log(lines), folder, tsql.PARSE_TIMING_LOG_SQL)
    assert_same_rows(tm.parse_gnu_time_log(lines), folder, tsql.PARSE_GNU_TIME_LOG_SQL)
    series = tm.scaling_series(tm.all_timings(lines))
    assert_same_rows(series, folder, tsql.SCALING_SERIES_SQL)
    assert_same_rows(tm.best_worker_count(series), folder, tsql.BEST_WORKER_COUNT_SQL)


def test_timing_line_rules(spark):
    # Made-up log lines for the test.
    rows = [
        ("a.log", 1, "Workers,UserTime,SystemTime,ElapsedTime"),
        ("a.log", 2, "2,10.5,0.1,1:02.50"),
        ("a.log", 3, "noise 3,10.5,0.1,12.25 trailing 4,1.0,1.0,9.99"),
        ("a.log", 4, "4,10.5,0.1,1:02:03.00"),
        ("a.log", 5, "5,Command exited with non-zero status 1"),
        ("a.log", 6, "5,0.01,0.00,0:00.03"),
        ("g.log", 1, "Command exited with non-zero status 1"),
        ("g.log", 2, "6.65user 0.01system 0:06.35elapsed 104%CPU"),
        ("g.log", 3, "0inputs+8outputs (0major+12432minor)pagefaults 0swaps"),
        ("g.log", 4, "6.26user 0.05system 1:03.44elapsed 181%CPU"),
        ("g.log", 5, "6.26user 0.05system 1:01:03.44elapsed 181%CPU"),
    ]
    lines = spark.createDataFrame(rows, "log_name string, line_no int, line string")
    tagged = {(r.line_no): (r.workers, r.seconds) for r in tm.parse_timing_log(lines).collect()}
    assert tagged == {2: (2, 62.5), 3: (3, 12.25), 6: (5, 0.03)}
    gnu = sorted(tuple(r) for r in tm.parse_gnu_time_log(lines).collect())
    assert gnu == [("g.log", 0, 6.35), ("g.log", 1, 63.44)]


def test_gnu_numbering_does_not_depend_on_partitioning(spark):
    rows = [("big.log", i, f"{i}.0user 0.1system 0:{i % 60:02d}.50elapsed") for i in range(1, 400)]
    rows += [("small.log", 7, "1.0user 0.1system 0:01.00elapsed")]
    lines = spark.createDataFrame(rows, "log_name string, line_no int, line string").repartition(7)
    got = {(r.log_name, r.workers): r.seconds for r in tm.parse_gnu_time_log(lines).collect()}
    assert got[("small.log", 0)] == 1.0
    assert [got[("big.log", w)] for w in range(399)] == [float(i % 60) + 0.5 for i in range(1, 400)]


def test_integration_against_sql(spark):
    folder = data_dir("sf0.01")
    jobs = read_table(spark, folder, "integration_jobs")
    assert_same_rows(integ.integrate(jobs), folder, isql.INTEGRATE_SQL, digits=9)
    assert_same_rows(integ.integration_error(jobs), folder, isql.INTEGRATION_ERROR_SQL, digits=9)
    assert_same_rows(integ.convergence_sweep(jobs), folder, isql.CONVERGENCE_SWEEP_SQL, digits=9)


def test_integration_does_not_depend_on_parallelism(spark):
    jobs = read_table(spark, data_dir("sf0.01"), "integration_jobs")
    base = {r.job_id: r.integral for r in integ.integrate(jobs).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = {r.job_id: r.integral for r in integ.integrate(jobs, chunk=4096).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert set(other) == set(base)
    for job_id, value in base.items():
        if value is None:
            assert other[job_id] is None
        else:
            assert other[job_id] == pytest.approx(value, rel=1e-6, abs=1e-9)


def test_integration_edge_cases_and_error_law(spark):
    jobs = spark.createDataFrame(
        [(1, 0.0, 1.0, None), (2, 1.0, 1.0, 10), (3, 2.0, 1.0, 100), (4, 0.0, None, 10), (5, 0.0, 1.0, 0),
         (6, 0.0, 1.0, -3), (7, 0.0, 2.0, 1), (8, 0.0, 3.0, 3_000_001)],
        "job_id bigint, a double, b double, n bigint",
    )
    got = {r.job_id: r for r in integ.integrate(jobs, chunk=1000).collect()}
    assert got[1].n_used == 256
    assert got[2].integral == 0.0
    assert got[3].integral == pytest.approx(-(math.sin(2.0) - math.sin(1.0)), abs=1e-4)
    assert got[4].integral is None and got[5].integral is None and got[6].integral is None
    assert got[7].integral == pytest.approx(2.0 * (1 + math.cos(2.0)) / 2)
    assert got[8].integral == pytest.approx(math.sin(3.0), abs=1e-9)
    for r in integ.integration_error(jobs).collect():
        j = got[r.job_id]
        a, b = {1: (0, 1), 2: (1, 1), 3: (2, 1), 7: (0, 2), 8: (0, 3)}[r.job_id]
        assert r.abs_error <= abs(b - a) ** 3 / (12 * j.n_used**2) + 1e-9


def _trap(a, b, m):
    h = (b - a) / m
    return h * (math.cos(a) / 2 + sum(math.cos(a + i * h) for i in range(1, m)) + math.cos(b) / 2)


def test_adaptive_integration_matches_direct_doubling(spark):
    jobs = spark.createDataFrame([(1, 0.0, 0.5), (2, 1.0, 1.0), (3, -1.0, 0.2), (4, 0.0, None)], "job_id bigint, a double, b double")
    got = {r.job_id: r for r in integ.adaptive_integration(jobs, ceiling=1 << 14).collect()}
    assert set(got) == {1, 2, 3}
    for jid, (a, b) in {1: (0.0, 0.5), 2: (1.0, 1.0), 3: (-1.0, 0.2)}.items():
        m = 256
        while True:
            t1, t2 = _trap(a, b, m), _trap(a, b, 2 * m)
            if abs(t2 - t1) <= 1e-10 * max(1.0, abs(t2)):
                conv = True
                break
            if 2 * m >= 1 << 14:
                conv = False
                break
            m *= 2
        assert (got[jid].steps, got[jid].converged) == (2 * m, conv)
        assert got[jid].integral == pytest.approx(t2, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("sf", SCALES)
def test_area_under_series(spark, sf):
    folder = data_dir(sf)
    points = read_table(spark, folder, "series_points")
    assert_same_rows(integ.area_under_series(points), folder, isql.AREA_UNDER_SERIES_SQL, digits=6)
    assert_same_rows(integ.area_under_series(points, pieces=13), folder, isql.AREA_UNDER_SERIES_SQL, digits=6)


def test_area_edge_cases(spark):
    pts = spark.createDataFrame(
        [(1, 0.0, 1.0), (1, 2.0, 3.0), (1, 1.0, 2.0), (1, 1.0, 4.0), (1, 3.0, float("nan")), (2, 5.0, 1.0),
         (3, 1.0, None)],
        "series_id bigint, x double, y double",
    )
    got = {r.series_id: (r.points, r.area) for r in integ.area_under_series(pts, pieces=3).collect()}
    assert got == {1: (3, 0.5 * (1 + 3) + 0.5 * (3 + 3)), 2: (1, 0.0)}


def test_drop_failed_runs(spark):
    # Made-up log lines for the test.
    rows = [
        ("a.log", 1, "1,10.0,0.1,0:10.00"),
        ("a.log", 2, "2,Command exited with non-zero status 1"),
        ("a.log", 3, "2,0.01,0.00,0:00.03"),
        ("a.log", 4, "2,9.0,0.1,0:05.00"),
    ]
    lines = spark.createDataFrame(rows, "log_name string, line_no int, line string")
    assert sorted(r.line_no for r in tm.parse_timing_log(lines).collect()) == [1, 3, 4]
    assert sorted(r.line_no for r in tm.parse_timing_log(lines, drop_failed=True).collect()) == [1, 4]


def test_csv_with_title_line(spark, tmp_path):
    from quarry.sources.delimited import scan_csv_preamble

    # Made-up recall file for the test.
    (tmp_path / "r.csv").write_text('Summary,,\nA,B,C\n"x, y",1,\n\n"q ""z""",2,3\n', encoding="utf-8")
    got = [tuple(r) for r in scan_csv_preamble(spark, str(tmp_path), ["A", "B", "C"]).orderBy("line_no").collect()]
    assert got == [("r.csv", 3, "x, y", "1", None), ("r.csv", 5, 'q "z"', "2", "3")]


def test_split_rejects_keeps_every_row(spark):
    from quarry.operators.columns import split_rejects

    df = spark.createDataFrame([(1, "a"), (2, None), (3, "toolong"), (None, "b")], "k int, v string")
    good, bad = split_rejects(df, [("no_key", F.col("k").isNull()), ("too_long", F.length("v") > 3)])
    assert sorted(tuple(r) for r in good.collect()) == [(1, "a"), (2, None)]
    assert sorted(((r.k, r.reason) for r in bad.collect()), key=str) == [(3, "too_long"), (None, "no_key")]
