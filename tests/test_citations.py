"""Citation jobs against a record-at-a-time reference built on the standard XML parser."""

from collections import Counter

import pytest

from quarry.operators.ordering import assign_ids
from quarry.operators.versions import find_orphans
from quarry.plans import citations as c
from quarry.sources.tables import read_table
from tests import citation_reference as ref
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark):
    folder = data_dir(request.param)
    records = read_table(spark, folder, "citation_xml")
    recs, latest = ref.load(records.toPandas())
    parsed = c.parse_citations(records).cache()
    best = c.latest_accepted(parsed).cache()
    return {"recs": recs, "latest": latest, "parsed": parsed, "best": best}


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_rejects(case):
    expected = Counter((r["file_name"], r["record_no"], r["pmid"], r["reason"]) for r in case["recs"] if r["reason"])
    assert rows(c.citation_rejects(case["parsed"])) == expected


def test_articles(case):
    expected = Counter(
        (r["pubmed_id"], r["title"], r["journal"], r["year"], r["publisher"], r["article_length"], r["month"])
        for r in case["latest"].values()
    )
    assert rows(c.extract_articles(case["best"])) == expected


def test_authors_labels_and_complete_lists(case):
    L = case["latest"].values()
    assert rows(c.extract_authors(case["best"])) == Counter(
        (r["pubmed_id"], i, n) for r in L for i, n in enumerate(r["names"])
    )
    assert rows(c.extract_author_labels(case["best"])) == Counter(
        (r["pubmed_id"], i, f"{p[0] or ''}, {p[1] or ''} ({p[2] or ''})") for r in L for i, p in enumerate(r["parts"])
    )
    assert rows(c.extract_complete_authors(case["best"])) == Counter(
        (r["pubmed_id"], i, *p) for r in L if r["complete"] for i, p in enumerate(r["parts"])
    )


def test_keywords_and_mesh(case):
    L = list(case["latest"].values())
    assert rows(c.extract_keywords(case["best"])) == Counter(
        (r["pubmed_id"], i, k) for r in L for i, k in enumerate(r["keywords"])
    )
    assert rows(c.extract_mesh_descriptors(case["best"])) == Counter(
        (r["pubmed_id"], i, d) for r in L for i, d in enumerate([d for d, _ in r["mesh"] if d])
    )
    assert rows(c.extract_mesh_terms(case["best"])) == Counter(
        (r["pubmed_id"], i, t) for r in L for i, t in enumerate(ref.mesh_terms(r))
    )
    strings = {}
    for r in L:
        terms = sorted({t for t in ref.mesh_terms(r) if t})
        if terms:
            strings[r["pubmed_id"]] = ", ".join(terms)
    assert rows(c.mesh_term_string(case["best"])) == Counter(strings.items())


def test_bibliometrics(case):
    L = list(case["latest"].values())
    authors = c.extract_authors(case["best"])
    articles = c.extract_articles(case["best"])
    per_article = Counter({r["pubmed_id"]: len(r["names"]) for r in L if r["names"]})
    assert rows(c.authors_per_article(authors)) == Counter(per_article.items())
    per_name = Counter(n for r in L for n in r["names"])
    assert rows(c.publications_per_author(authors)) == Counter(per_name.items())
    top = sorted(per_name.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert tuple(c.top_author(authors).first()) == top
    per_year = Counter(r["year"] for r in L)
    assert rows(c.publications_per_year(articles)) == Counter(per_year.items())
    best_year = sorted(per_year.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or 0))[0]
    assert tuple(c.top_year(articles).first()) == best_year
    per_month = Counter(r["month"] for r in L if r["month"] is not None)
    assert tuple(c.top_month(articles).first()) == sorted(per_month.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    longest = sorted(L, key=lambda r: (-len(r["title"]), r["pubmed_id"]))[0]
    assert tuple(c.longest_title(articles).first()) == (longest["pubmed_id"], longest["title"], len(longest["title"]))
    journals = Counter(r["journal"] for r in L)
    assert rows(c.journal_publication_counts(articles)) == Counter(journals.items())
    d = c.describe_authors_per_article(authors).first()
    assert d.n == len(per_article) and d.max == max(per_article.values()) and d.min == min(per_article.values())
    assert c.avg_authors_per_article(authors).first().avg_authors == pytest.approx(
        sum(per_article.values()) / len(per_article)
    )


def test_pairs_years_and_distinct_counts(case):
    L = list(case["latest"].values())
    pairs = Counter()
    for r in L:
        names = sorted(set(r["names"]))
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                pairs[(a, b)] += 1
    expected = Counter((a, b, n) for (a, b), n in pairs.items())
    authors = c.extract_authors(case["best"])
    assert rows(c.coauthor_pairs(authors)) == expected
    # Two names per piece: every article with three or more names is split over several join keys.
    assert rows(c.coauthor_pairs(authors, piece_names=2)) == expected
    assert rows(c.coauthor_pairs_of_lists(case["best"])) == expected
    assert rows(c.coauthor_pairs_of_lists(case["best"], piece_names=2)) == expected
    spans = {}
    for r in L:
        for name in set(r["names"]):
            first, last, n = spans.get(name, (None, None, 0))
            if r["year"] is not None:
                first = r["year"] if first is None else min(first, r["year"])
                last = r["year"] if last is None else max(last, r["year"])
            spans[name] = (first, last, n + 1)
    assert rows(c.author_career_span(case["best"])) == Counter((k, *v) for k, v in spans.items())
    kw = Counter((r["year"], k) for r in L for k in set(r["keywords"]))
    assert rows(c.keyword_counts_per_year(case["best"])) == Counter((y, k, n) for (y, k), n in kw.items())
    exact = {}
    for r in L:
        if r["names"]:
            exact.setdefault(r["year"], set()).update(r["names"])
    got = {r.year: r.distinct_authors for r in c.distinct_authors_approx(case["best"]).collect()}
    assert set(got) == set(exact)
    for y, names in exact.items():
        assert abs(got[y] - len(names)) <= 0.05 * len(names)


def test_nesting_orphans_and_ids(case):
    L = case["latest"]
    best = case["best"]
    nested = {r.pubmed_id: r for r in c.nest_citations(c.extract_articles(best), c.extract_authors(best), c.extract_keywords(best)).collect()}
    assert set(nested) == set(L)
    assert {r.pubmed_id: r for r in c.nest_latest(best).collect()} == nested
    for pid, r in L.items():
        assert nested[pid].authors == r["names"] and nested[pid].keywords == r["keywords"]
    children = c.orphan_author_candidates(case["parsed"])
    orphans = find_orphans(children, c.extract_articles(best), "pubmed_id")
    expected = Counter(
        (r["file_name"], r["record_no"], r["pubmed_id"], i, n)
        for r in case["recs"] if not r["malformed"] and r.get("pubmed_id") is not None and r["pubmed_id"] not in L
        for i, n in enumerate(r["names"])
    )
    assert rows(orphans.select("file_name", "record_no", "pubmed_id", "pos", "name")) == expected
    ids = assign_ids(c.extract_authors(best), ["pubmed_id", "pos"], pieces=5).orderBy("id").collect()
    keys = sorted((r["pubmed_id"], i) for r in L.values() for i in range(len(r["names"])))
    assert [r.id for r in ids] == list(range(1, len(keys) + 1))
    assert [(r.pubmed_id, r.pos) for r in ids] == keys


def test_country_counts_and_reject_report(case):
    L = list(case["latest"].values())
    countries = Counter(r["country"] for r in L)
    assert rows(c.publications_per_country(case["best"])) == Counter((k, n) for k, n in countries.items())
    report = Counter((r["file_name"], r["reason"]) for r in case["recs"] if r["reason"])
    assert rows(c.rejects_per_reason(case["parsed"])) == Counter((f, why, n) for (f, why), n in report.items())
