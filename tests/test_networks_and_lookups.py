"""Author influence, correlations, column profiles, call lookup and run failures against plain versions on small rows."""

from collections import Counter

import duckdb
import numpy as np
import pytest

from quarry.operators import influence as network
from quarry.operators.correlation import correlations
from quarry.plans import citations, timing, variant_sql, variants
from quarry.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def dense_influence(pairs, damping=0.85):
    """The exact solution of the whole system of equations."""
    names = sorted({x for a, b, _ in pairs for x in (a, b)})
    at = {name: i for i, name in enumerate(names)}
    weight = np.zeros((len(names), len(names)))
    for a, b, w in pairs:
        weight[at[a], at[b]] = weight[at[b], at[a]] = w
    step = weight / weight.sum(axis=0)
    solved = np.linalg.solve(np.eye(len(names)) - damping * step, np.full(len(names), (1 - damping) / len(names)))
    return {name: (int((weight[at[name]] > 0).sum()), solved[at[name]]) for name in names}


def assert_solves(found, pairs):
    want = dense_influence(pairs)
    assert {r[0]: r[1] for r in found} == {name: links for name, (links, _) in want.items()}
    assert all(r[2] == pytest.approx(want[r[0]][1], rel=5e-4) for r in found)
    assert sum(r[2] for r in found) == pytest.approx(1, rel=1e-6)


def test_influence_solves_the_equations(spark, monkeypatch):
    monkeypatch.setattr(network, "LINKS_PER_PIECE", 7)  # the hub's links are dealt over several pieces
    rng = np.random.default_rng(1)
    pairs = [("hub", f"n{i:02}", int(rng.integers(1, 9))) for i in range(30)]
    pairs += [(f"n{i:02}", f"n{j:02}", 1) for i, j in {tuple(sorted(rng.choice(30, 2, replace=False))) for _ in range(25)}]
    pairs += [("x", "y", 3), ("y", "z", 1)]  # a part of its own, and one without odd cycles
    assert_solves(network.influence(spark.createDataFrame(pairs, "a string, b string, weight long")).collect(), pairs)
    assert network.influence(spark.createDataFrame([], "a string, b string, weight long")).count() == 0


def test_author_influence(spark):
    pairs = citations.coauthor_pairs_job(spark, data_dir("sf0.001"))
    assert_solves(citations.author_influence(pairs).collect(), [tuple(r) for r in pairs.collect()])


def test_correlations_match_two_passes(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((500, 4)) @ rng.standard_normal((4, 4)) + [0, 1e9, -5, 1e6]
    x[rng.random(x.shape) < 0.2] = np.nan
    rows = [(*map(float, r), 0.1, 7.0 if i == 3 else None, float("inf")) for i, r in enumerate(x)]
    rows = [tuple(None if v is not None and np.isnan(v) and i % 2 else v for v in r) for i, r in enumerate(rows)]
    cols = ["d", "b", "c", "a", "constant", "single", "endless"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols)).repartition(5)
    found = {(r.column_a, r.column_b): (r.n, r.correlation) for r in correlations(df, cols).collect()}
    assert len(found) == 21 and all(a < b for a, b in found)
    for i in range(4):
        for j in range(i):
            both = ~np.isnan(x[:, i]) & ~np.isnan(x[:, j])
            n, value = found[tuple(sorted((cols[i], cols[j])))]
            assert n == both.sum() and value == pytest.approx(np.corrcoef(x[both, i], x[both, j])[0, 1], rel=1e-6)
    assert found["a", "constant"] == ((~np.isnan(x[:, 3])).sum(), None)
    assert found["constant", "single"] == (1, None) and found["constant", "endless"] == (0, None)
    assert {r.n for r in correlations(df.limit(0), cols).collect()} == {0}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_rankscore_correlations(spark, sf):
    folder = data_dir(sf)
    assert_same_rows(variants.rankscore_correlations_job(spark, folder), folder, variant_sql.RANKSCORE_CORRELATIONS_SQL)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_profile_of_every_column(spark, sf):
    lines = read_table(spark, data_dir(sf), "variant_annotations")
    found = {r.column_name: r for r in variants.profile_variant_columns(lines).collect()}
    assert set(found) == set(lines.columns)
    table = f"read_parquet('{data_dir(sf)}/variant_annotations.parquet')"
    for c, r in found.items():
        text = f"CASE WHEN NOT regexp_full_match({c}, '[.;]*|[nN][aA][nN]') THEN {c} END"
        number = f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST({c} AS DOUBLE) END"
        want = duckdb.sql(f"SELECT count(*) - count({text}), count({number}), min({number}), max({number}), count(DISTINCT {text}) FROM {table}").fetchall()[0]
        assert (r.missing, r.numbers, r.min_number, r.max_number) == want[:4], c
        assert abs(r.distinct_values - want[4]) <= max(1, 0.05 * want[4]), c


def test_calls_keep_every_match_and_every_unknown(spark, monkeypatch):
    monkeypatch.setattr(variants, "PIECES", 4)
    cols = ["chr", "pos_1_based", "ref", "alt", "rs_dbsnp", "genename", "clinvar_clnsig", "a_rankscore", "b_rankscore", "note"]
    rows = [("1", "5", "A", "C", "rs1", "G1", ".", "0.5", "1", None), ("1", "5", "A", "C", "rs1", "G1", ".", "0.5", "1", "")]
    rows += [rows[0]] * 3 + [("1", "7", "A", "C", None, "G2", "Benign", ".", "junk", str(i)) for i in range(200)] + [("2", "5", "A", "C", ".", ".", ".", "1", "1", "x")]
    calls = [("1", "5", "A", "C"), ("1", "7", "A", "C"), ("1", "7", "A", "C"), ("1", "05", "A", "C"), ("3", "1", "G", None), (None, None, None, None)]
    table, text = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), "chr string, pos_1_based string, ref string, alt string"
    found = Counter(map(tuple, variants.annotate_variant_calls(spark.createDataFrame(calls, text), table).collect()))
    want = Counter()
    for call in calls:
        hits = [r for r in set(rows) if r[:4] == call]
        for r in hits:
            want[(*call, True, *r[4:7], sum(float(x) for x in r[7:9] if x not in (".", "junk")) / 2)] += 1
        if not hits:
            want[(*call, False, None, None, None, None)] += 1
    assert found == want


def test_failures_follow_the_line_before(spark):
    # Made-up log lines with gaps in their numbers.
    lines = [("a", 1, "Command exited with non-zero status 1"), ("a", 5, "4,0.01,0.00,0.02"), ("a", 9, "4,1.0,0.1,3.00"), ("a", 10, "note"), ("a", 12, "2,1.0,0.1,1:00.50")]
    lines += [("b", 3, "0.01user 0.00system 0:00.02elapsed"), ("b", 4, "Command exited with non-zero status 2"), ("b", 80, "1.0user 0.0system 0:02.00elapsed")]
    df = spark.createDataFrame(lines, "log_name string, line_no int, line string")
    found = {(r.log_name, r.workers): (r.runs, r.failed_runs, r.ok_seconds) for r in timing.run_failures(df).collect()}
    assert found == {("a", 4): (2, 1, 3.0), ("a", 2): (1, 0, 60.5), ("b", 0): (1, 0, 0.02), ("b", 1): (1, 1, None)}


def test_classifier_tells_held_out_lines_apart(spark):
    found = variants.pathogenicity_classifier_job(spark, data_dir("sf0.01")).toPandas()
    lines = read_table(spark, data_dir("sf0.01"), "variant_annotations").toPandas()
    labelled = lines[lines.clinvar_clnsig.isin(variants.CLINICAL_LABELS)]
    held = labelled[labelled.pos_1_based.map(lambda p: p.isdigit() and sum(map(int, p)) % 5 == 0)]
    assert len(found) == len(held) and set(found.pos_1_based) == set(held.pos_1_based)
    rank = found.p_pathogenic.rank()
    ones = found.label.sum()
    area = (rank[found.label == 1].sum() - ones * (ones + 1) / 2) / (ones * (len(found) - ones))
    assert area >= 0.85


def test_reloaded_authors_stand_twice(spark):
    folder = data_dir("sf0.01")
    once = Counter(map(tuple, citations.extract_authors_job(spark, folder).collect()))
    assert Counter(map(tuple, citations.append_author_reload_job(spark, folder).collect())) == Counter({k: 2 * n for k, n in once.items()})
