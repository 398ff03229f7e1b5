"""Revision log, release comparison, estimated scores and merged author names against plain versions."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.changes import compare_releases
from quarry.operators.estimates import with_estimates
from quarry.operators.ordering import with_previous
from quarry.plans import author_names, citations, clinical, variants
from quarry.sources.tables import read_table
from tests.conftest import data_dir


def test_previous_row_across_tasks(spark):
    rng = random.Random(5)
    rows = [(rng.choice("aaaaaabc"), k, rng.choice([None, "x", "y", "z"])) for k in range(400)]
    rng.shuffle(rows)
    found = with_previous(spark.createDataFrame(rows, "g string, k int, v string"), ["g"], ["k"], "v")
    want, last = [], {}
    for g, k, v in sorted(rows, key=lambda r: r[:2]):
        want.append((g, k, v, last.get(g)))
        last[g] = v
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == want
    assert with_previous(spark.createDataFrame([], "g string, k int, v string"), ["g"], ["k"], "v").count() == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_revision_log(spark, sf):
    parsed = citations.parse_citations(read_table(spark, data_dir(sf), "citation_xml")).where("reason is null")
    versions = defaultdict(list)
    for r in parsed.collect():
        lists = {"authors": "; ".join(r.author_names), "keywords": "; ".join(r.keywords)}
        plain = {c: r[c] for c in ("title", "journal", "publisher", "article_length")}
        versions[r.pubmed_id].append(((r.file_name, r.record_no), plain | lists | {"year": None if r.year is None else str(r.year)}))
    want = Counter()
    for pmid, records in versions.items():
        records.sort(key=lambda v: v[0])
        for (_, old), (place, new) in pairwise(records):
            want.update((pmid, *place, f, old[f], new[f]) for f in new if old[f] != new[f])
    assert want
    assert Counter(map(tuple, citations.citation_revision_log_job(spark, data_dir(sf)).collect())) == want


def plain_comparison(older, newer, names):
    sides = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(sides, (older, newer), strict=True):
        for r in rows:
            side[r[:2]].add(r[2:])
    old, new = sides
    for key in old.keys() | new.keys():
        a, b = old.get(key, set()), new.get(key, set())
        if a != b:
            columns = sorted(n for i, n in enumerate(names) if {r[i] for r in a} != {r[i] for r in b})
            yield (*key, "changed", columns) if a and b else (*key, "removed" if a else "added", None)


def test_compare_releases(spark):
    rng = random.Random(8)
    cell = lambda: rng.choice([None, "", ".", "a", "A", "a "])
    rows = [(rng.choice(["1", "2", None]), str(rng.randrange(40)), cell(), cell(), rng.choice("pq")) for _ in range(300)]
    older, newer = ([r for r in rows if rng.random() < 0.8] for _ in range(2))
    # The same values in other lines: the lines differ, no column does.
    older += [("9", "9", "a", "b", "p"), ("9", "9", "c", "d", "p")]
    newer += [("9", "9", "a", "d", "p"), ("9", "9", "c", "b", "p")]
    schema = "chr string, `pos.1` string, `b.x` string, a string, k0 string"
    found = compare_releases(*(spark.createDataFrame(x, schema) for x in (older, newer)), ["chr", "pos.1"])
    assert found.columns == ["chr", "pos.1", "change", "changed_columns"]
    order = lambda r: (str(r[0]), r[1])
    want = sorted(plain_comparison(older, newer, ["b.x", "a", "k0"]), key=order)
    assert ("9", "9", "changed", []) in want
    assert sorted(map(tuple, found.collect()), key=order) == want


def test_estimates_follow_related_columns(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(size=(2, 500))
    rows = [(float(x), float(x * 2 + 5), float(y), None, 7.0) for x, y in zip(a, b, strict=True)]
    rows += [(1.0, None, None, None, None), (None, None, None, None, None), (float("inf"), 7.0, None, None, None)]
    df = spark.createDataFrame(rows, "a double, `b.x` double, c double, d double, e double")
    related, nothing, infinite = (r.estimates for r in with_estimates(df, df.columns).collect()[-3:])
    assert related[1] == pytest.approx(7, abs=0.2) and related[3] is None and related[4] == 7
    assert nothing[:3] == pytest.approx([np.mean([*a, 1]), np.mean([*(a * 2 + 5), 7]), b.mean()])
    assert infinite[0] == pytest.approx(1, abs=0.2)
    assert with_estimates(df.limit(0), df.columns).count() == 0


def test_missing_scores_are_estimated_better_than_by_means(spark):
    held = clinical.fill_missing_rankscores_job(spark, data_dir("sf0.01")).toPandas()
    lines = read_table(spark, data_dir("sf0.01"), "variant_annotations").toPandas()
    names = [c for c in lines.columns if c.endswith("_rankscore")]
    cells = lines[names].apply(lambda c: c.map(lambda v: float(v) if v not in (None, ".", "nan", "") else np.nan))
    hidden = lines.pos_1_based.map(lambda p: sum(map(int, p)) % 29 if p and p.isascii() and p.isdecimal() else -1).to_numpy()
    mask = hidden[:, None] == np.arange(29)
    known = mask & cells.notna().to_numpy()
    means = cells.mask(mask).mean().to_numpy()
    base = np.sqrt(((cells.to_numpy() - means)[known] ** 2).mean())
    assert Counter(zip(held.column_name, held.actual, strict=True)) == Counter((names[j], cells.iat[i, j]) for i, j in np.argwhere(known))
    assert held.estimate.between(0, 1).all()
    assert np.sqrt(((held.estimate - held.actual) ** 2).mean()) <= 0.85 * base


def test_filled_table_keeps_known_scores_and_lines(spark):
    df = read_table(spark, data_dir("sf0.001"), "variant_annotations")
    names = variants.rankscore_columns(df)
    unknown = df.withColumn(names[0], F.lit("."))
    filled = clinical.fill_missing_rankscores(unknown)
    assert filled.columns == [*df.columns, "held_out", "estimate"]
    key = lambda r: tuple(str(r[c]) for c in df.columns if c not in names)
    before, after = (defaultdict(list) for _ in range(2))
    for side, rows in ((before, unknown.collect()), (after, filled.collect())):
        for r in rows:
            side[key(r)].append(r)
    assert {k: len(v) for k, v in before.items()} == {k: len(v) for k, v in after.items()}
    known = lambda r, c: r[c] not in (None, ".", "nan", "")
    some = {c for c in names if any(known(r, c) for rows in before.values() for r in rows)}
    assert names[0] not in some
    for k, rows in before.items():
        if len(rows) == 1:
            old, new = rows[0], after[k][0]
            for c in names:
                assert new[c] == float(old[c]) if known(old, c) else 0 <= new[c] <= 1 if c in some else new[c] is None


def test_each_score_is_read_as_a_number_once(spark):
    def searches(scores):
        row = ("1", "12", "A", "C", *["0.5"] * scores)
        df = spark.createDataFrame([row], ["chr", "pos_1_based", "ref", "alt", *(f"s{i}_rankscore" for i in range(scores))])
        plan = clinical.fill_missing_rankscores(df)._jdf.queryExecution().optimizedPlan().toString()
        return plan.upper().count("RLIKE")

    assert searches(3) - searches(2) == 1


def test_spellings_of_one_person(spark):
    # Names made up for this test.
    spelt = [
        ("Müller", "Jörg", 3), ("MULLER", "Jorg", 1), ("Müller", "J.", 1), ("Muller", "Jörg A.", 1),
        ("Berg", "Anna B.", 2), ("Berg", "Anna C.", 1), ("Berg", "Anna", 5), ("Berg", "A", 1),
        ("Holm", "Ida", 1), ("Holm", "Ivar", 1), ("Holm", "I.", 1), ("Holm", None, 4),
        ("O'Neil", "Jean-Luc", 2), ("ONeil", "Jean Luc", 2), ("王", "伟", 1), ("黄", "伟", 1), ("!", None, 1), ("?", None, 1),
    ]
    rows = [(f"{last} {fore or ''}".strip(), last, fore, n) for last, fore, n in spelt]
    people = author_names.same_person(spark.createDataFrame(rows, "name string, last string, fore string, publications long"))
    groups = defaultdict(set)
    for r in people.collect():
        groups[r.person].add(r.name)
    together = {k: v for k, v in groups.items() if len(v) > 1}
    assert together == {
        "Müller Jörg": {"Müller Jörg", "MULLER Jorg", "Müller J.", "Muller Jörg A."},
        "Berg Anna": {"Berg Anna", "Berg A"},
        "O'Neil Jean-Luc": {"O'Neil Jean-Luc", "ONeil Jean Luc"},
    }
    assert sum(map(len, groups.values())) == len(rows)


def test_publications_per_person(spark):
    latest = citations.latest_accepted(citations.parse_citations(read_table(spark, data_dir("odd"), "citation_xml")), ["authors"])
    people = {r.name: r for r in author_names.merge_author_names_job(spark, data_dir("odd")).collect()}
    articles = defaultdict(set)
    for r in latest.collect():
        for a in r.authors:
            name = f"{a.LastName or ''} {a.ForeName or ''}".strip()
            if name:
                articles[name].add(r.pubmed_id)
    shared = defaultdict(set)
    for name, ids in articles.items():
        shared[people[name].person] |= ids
    assert people.keys() == articles.keys()
    for name, r in people.items():
        assert (r.publications, r.person_publications) == (len(articles[name]), len(shared[r.person]))
