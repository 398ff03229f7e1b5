"""Nearest pathogenic variants, predictor accuracy, transcripts, survey factors and scaling fits against plain versions."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from quarry.operators.ordering import running_total
from quarry.plans import clinical, timing, variants
from quarry.sources.tables import read_table
from tests.conftest import data_dir

LOCUS = "chr string, pos_1_based string, ref string, alt string"


def table(spark, name, sf="sf0.001"):
    return read_table(spark, data_dir(sf), name)


def label(line):
    return variants.CLINICAL_LABELS.get(line["clinvar_clnsig"])


def plain_nearest(lines):
    known = [(r["chr"], int(r["pos_1_based"])) for r in lines if label(r) == 1 and r["pos_1_based"].isdecimal()]
    out = Counter()
    for r in lines:
        if label(r) is None:
            pos = int(r["pos_1_based"]) if r["pos_1_based"].isdecimal() else None
            near = min(((abs(p - pos), p) for c, p in known if c == r["chr"]), default=None) if pos is not None else None
            out[r["chr"], r["pos_1_based"], r["ref"], r["alt"], near and near[1], near and near[0]] += 1
    return out


def test_nearest_pathogenic_variant(spark, monkeypatch):
    monkeypatch.setattr(clinical, "BLOCK", 10)  # many blocks, some without a pathogenic variant
    rng = random.Random(3)
    marks = ["Pathogenic", "Likely_pathogenic", "Benign", None, ".", "Uncertain", "Uncertain", "Uncertain"]
    rows = [(rng.choice("12"), str(rng.randrange(400)), "A", rng.choice("CG"), rng.choice(marks)) for _ in range(120)]
    rows += [("1", ".", "A", "C", None), ("3", "7", "A", "C", None), ("3", "8", "A", "C", "Benign"), ("1", "-4", "A", "C", "Pathogenic")]
    rows += rows[:30]
    df = spark.createDataFrame(rows, f"{LOCUS}, clinvar_clnsig string")
    assert Counter(map(tuple, clinical.nearest_pathogenic_variant(df).collect())) == plain_nearest([r.asDict() for r in df.collect()])
    assert clinical.nearest_pathogenic_variant(df.limit(0)).count() == 0


def test_nearest_pathogenic_variant_of_the_table(spark):
    lines = [r.asDict() for r in table(spark, "variant_annotations").select(*variants.LOCUS, "clinvar_clnsig").collect()]
    found = clinical.nearest_pathogenic_variant_job(spark, data_dir("sf0.001"))
    assert Counter(map(tuple, found.collect())) == plain_nearest(lines)


def number(cell):
    try:
        return float(cell) if math.isfinite(float(cell)) else None
    except (TypeError, ValueError):
        return None


def test_predictor_accuracy(spark):
    lines = [r.asDict() for r in table(spark, "variant_annotations", "sf0.01").collect() if label(r.asDict()) is not None]
    found = {r.column_name: r[1:] for r in clinical.predictor_accuracy_job(spark, data_dir("sf0.01")).collect()}
    assert len(found) == 29
    for name, (pathogenic, benign, auc) in found.items():
        bad, good = (np.array([v for r in lines if label(r) == k and (v := number(r[name])) is not None]) for k in (1, 0))
        assert (pathogenic, benign) == (len(bad), len(good))
        if len(bad) and len(good):
            assert auc == pytest.approx((bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2, abs=1e-12)
        else:
            assert auc is None


def test_predictor_without_benign_lines_has_no_area(spark):
    rows = [("Pathogenic", "0.5", "nan"), ("Benign", ".", None), ("Benign", "1e999", "x"), ("other", "0.1", "0.1")]
    df = spark.createDataFrame(rows, "clinvar_clnsig string, a_rankscore string, b_rankscore string")
    assert sorted(map(tuple, clinical.predictor_accuracy(df).collect())) == [("a_rankscore", 1, 0, None), ("b_rankscore", 0, 0, None)]


def plain_transcripts(line, names):
    ids = (line["ensembl_transcriptid"] or "").split(";")
    for i in range(len(ids)):
        values = []
        for name in names:
            pieces = (line[name] or "").split(";")
            value = pieces[i] if len(pieces) == len(ids) else pieces[0] if len(pieces) == 1 else None
            values.append(None if value in ("", ".") else value)
        yield (*(line[c] for c in variants.LOCUS), i, *values)


def test_transcripts(spark):
    found = clinical.transcript_annotations_job(spark, data_dir("sf0.001"))
    names = found.columns[5:]
    assert names[:9] == [*clinical.TRANSCRIPT_FIELDS, "sift_score"] and names[-1] == "mutformer_pred"
    lines = [r.asDict() for r in table(spark, "variant_annotations").collect()]
    assert Counter(map(tuple, found.collect())) == Counter(row for line in lines for row in plain_transcripts(line, names))


def test_transcripts_of_odd_cells(spark):
    fields = clinical.TRANSCRIPT_FIELDS
    cells = [("t1;t2;t1", "p1;p2;p3", "g", "a;b", None, ".", ".;;3", ""), (None, "p", "g1;g2", ".", "", "u", "5", ";"), ("", *[None] * 7), (";", *["x;."] * 7)]
    df = spark.createDataFrame([("1", "2", "A", "C", *c, "0.5") for c in cells], f"{LOCUS}, {', '.join(f'{f} string' for f in fields)}, sift_score string")
    want = Counter(row for r in df.collect() for row in plain_transcripts(r.asDict(), [*fields, "sift_score"]))
    assert Counter(map(tuple, clinical.transcript_annotations(df).collect())) == want


def plain_association(pairs):
    """students, chi_square, degrees_of_freedom and cramers_v from the full table of counts."""
    rows, cols = (sorted({p[k] for p in pairs}) for k in (0, 1))
    n, r, c = len(pairs), len(rows), len(cols)
    if min(r, c) < 2:
        return n, None, 0, None
    seen = np.zeros((r, c))
    for a, b in pairs:
        seen[rows.index(a), cols.index(b)] += 1
    expected = np.outer(seen.sum(axis=1), seen.sum(axis=0)) / n
    chi = ((seen - expected) ** 2 / expected).sum()
    return n, pytest.approx(chi, abs=1e-9), (r - 1) * (c - 1), pytest.approx(math.sqrt(chi / (n * (min(r, c) - 1))), abs=1e-9)


def test_scaling_law(spark):
    # Made-up log lines: "a" follows 3 + 20 / workers exactly but for a failed run, "b" has one worker count.
    lines = [("a", 2 * w, f"{w},1.0,0.1,{3 + 20 / w:.2f}") for w in (1, 2, 4, 5, 10)] + [("a", 90, "Command exited with non-zero status 1"), ("a", 95, "8,1.0,0.1,0.01")]
    lines += [("b", 1, "4,1.0,0.1,3.00"), ("b", 2, "4,1.0,0.1,5.00"), ("b", 3, "0,1.0,0.1,5.00"), ("c", 1, "0,1.0,0.1,5.00")]
    found = {r.log_name: tuple(r)[1:] for r in timing.scaling_law(spark.createDataFrame(lines, "log_name string, line_no int, line string")).collect()}
    assert found == {"a": (5, pytest.approx(3), pytest.approx(20), pytest.approx(0, abs=1e-9)), "b": (2, None, None, None)}


def test_scaling_law_is_the_least_squares_fit(spark):
    folder = data_dir("sf0.01")
    lines = table(spark, "timing_log_lines", "sf0.01")
    runs = timing.parse_timing_log(lines, drop_failed=True).where("workers > 0").toPandas()
    found = timing.scaling_law_job(spark, folder).toPandas().set_index("log_name")
    assert set(found.index) == set(runs.log_name)
    for name, log in runs.groupby("log_name"):
        assert found.runs[name] == len(log)
        if log.workers.nunique() > 1:
            system = np.column_stack([np.ones(len(log)), 1 / log.workers])
            fit = np.linalg.lstsq(system, log.seconds, rcond=None)[0]
            error = np.sqrt(((log.seconds - system @ fit) ** 2).mean())
            assert [found.serial_seconds[name], found.parallel_seconds[name], found.error_seconds[name]] == pytest.approx([*fit, error], abs=1e-6)


def test_running_total_spans_pieces(spark):
    rows = [(g, i, i % 7) for g, n in (("hot", 400), ("cold", 3)) for i in range(n)]
    df = spark.createDataFrame(rows, "g string, i int, v long").repartition(5)
    found = {(r.g, r.i): r.total for r in running_total(df, ["g"], ["i"], "v", pieces=6).collect()}
    assert found == {(g, i): sum(j % 7 for j in range(i + 1)) for g, i, _ in rows}
