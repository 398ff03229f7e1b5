"""Exact copies, n-gram groups, vector links and repeated lines against brute force on made-up rows."""

import hashlib
import itertools
import re
import tracemalloc

import numpy as np
import pytest

from quarry.llm.exact_dedup import drop_copies, find_copies
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.ngram_join import LIST, candidates, drop_similar, join_ngrams, reach_least, repeated, split_lists
from quarry.llm.scratch import Scratch, mark_listed
from quarry.llm.vector_dedup import link_vectors

DOCS = "doc_id long, text string, kept string"


def component(n, links):
    reach = list(range(n))
    for _ in range(n):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    return reach


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "a", "x"), (5, "a", "y"), (5, "a", "z"), (2, None, None), (3, "", None), (None, "b", None), (7, "b", None), (8, "A", None), (9, "x" * 300_000, None)]
    found = find_copies(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows)
    by_text = {hashlib.sha256((t or "").encode()).hexdigest(): [r[0] for r in rows if (r[1] or "") == (t or "")] for _, t, _ in rows}
    for r in found:
        group = by_text[r.text_sha256]
        assert r.group_size == len(group) and r.keep_id == max(i for i in group if i is not None)
    assert sum(r.kept for r in found) == len(by_text)
    left = drop_copies(spark.createDataFrame(rows, DOCS))
    assert left.columns == ["doc_id", "text", "kept"] and sorted(r.doc_id for r in left.collect()) == [3, 5, 7, 8, 9]


def test_ngram_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [[f"w{rng.integers(400)}" for _ in range(n)] for n in (60, 120, 120, 400)]
    texts = [None, "", " \n ", "One", "one", "one two", "a b c"]
    for words in base:
        for edits in (0, 0, 1, 2, 3, 6):
            copy = list(words)
            for at in rng.integers(len(copy), size=edits):
                copy[at] = "new"
            texts.append(" ".join(copy).upper() if edits == 1 else "\t".join(copy))
    split = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else ({tuple(w)} if w else set()) for w in split]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    want = component(len(sets), links)
    found = {r.doc_id: r for r in join_ngrams(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)).collect()}
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in enumerate(sets)}
    assert {i: r.component_id for i, r in found.items()} == dict(enumerate(want))


def test_many_short_texts_in_one_partition(spark):
    # Made-up texts; similar ones stand 4096 rows apart, so that whole slices are full.
    texts = [" ".join(f"t{i % 4096}w{k}" for k in range(30)) + " more" * (i // 4096) for i in range(2 * 4096 + 5)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS).coalesce(1)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in join_ngrams(docs).collect()}
    assert found == {i: (28 + min(i // 4096, 2), i % 4096) for i in range(len(texts))}


def test_low_similarities_link_too(spark):
    # Made-up texts in pairs that share a third of their words.
    texts = [" ".join(f"p{i // 2}w{k}" for k in range(40 * (i % 2), 40 * (i % 2) + 80)) for i in range(80)]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)
    found = {r.doc_id: r.component_id for r in join_ngrams(docs, n=1, percent=33).collect()}
    assert found == {i: i // 2 * 2 for i in range(len(texts))}


def test_long_lists_are_not_gathered(spark):
    # Made-up lists: one of many sets, one of many entries but three sets, and a short one.
    rows = [*((1, i) for i in range(5, LIST + 6)), *((2, i % 3) for i in range(LIST + 1)), (3, 7), (3, 8)]
    entries = spark.createDataFrame([(gram, node, 50, bytearray(16)) for gram, node in rows], "gram long, node long, grams long, sketch binary")
    cells = {}
    for r in split_lists(entries, Scratch(spark)).collect():
        cells.setdefault(r.gram, []).append(r.node)
    assert sorted(cells.pop(2)) == [0, 1, 2] and sorted(cells.pop(3)) == [7, 8]
    met = np.zeros((LIST + 6, LIST + 6), bool)
    for nodes in cells.values():
        assert len(nodes) == len(set(nodes)) <= LIST
        met[np.ix_(nodes, nodes)] = True
    assert met[5:, 5:].all() and not met[:5].any()


def test_long_lists_do_not_join_different_texts(spark):
    # Made-up sets with one n-gram in common; the first two have equal sketches, a few others are alike by chance.
    rows = [(1, i, 50, bytearray(16) if i < 2 else bytearray(np.random.default_rng(i).bytes(16))) for i in range(LIST + 100)]
    entries = spark.createDataFrame(rows, "gram long, node long, grams long, sketch binary")
    links = {(r.a, r.b) for r in candidates(entries, 80, Scratch(spark)).collect()}
    assert (1, 0) in links and len(links) < LIST / 20


def test_only_listed_rows_are_sure_to_be_marked(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    marked = mark_listed(rows, rows.where("doc_id % 10 = 3"), "doc_id").where("listed")
    found = {r.doc_id for r in marked.collect()}
    assert set(range(3, 20_000, 10)) <= found and len(found) < 6_000


def test_similar_documents_leave_one_of_each_group(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(4, text, "x"), (2, text + " more", "y"), (2, text + " more", "z"), (9, "something else", None), (5, None, None), (None, None, None)]
    left = drop_similar(spark.createDataFrame(rows, DOCS))
    assert sorted((r.doc_id or 0) for r in left.collect()) == [0, 2, 5, 9]


@pytest.mark.parametrize("spread", [0.01, 0.12])
def test_vector_links_match_brute_force(spark, spread):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal((6, 16))
    x = np.concatenate([c + spread * rng.standard_normal((12, 16)) for c in centre])
    x[3] = x[4]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [], 0), (905, [1.0, None], 0)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(len(x)), 2) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    want = component(len(x), links)
    for i in range(len(x)):
        assert found[i].n_links == sum(i in link for link in links)
        assert (found[i].component_id, found[i].kept) == (want[i], want[i] == i)
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i, *_ in odd)


def test_later_runs_of_lines_go(spark):
    run = "first shared line\nsecond shared line\nthird shared line"
    long = " ".join(f"word{i}" for i in range(25))
    rows = [(1, f"top\n{run}\nend", None), (2, f"other\n{run}\nclose", None), (3, f"first shared line\nalone\n{long}", None), (4, long, None), (5, None, None), (6, "", None)]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i].removed for i in range(1, 7)] == [0, 3, 0, 1, 0, 0]
    assert found[1].text == rows[0][1] and found[2].text == "other\nclose" and found[3].text == rows[2][1]
    assert found[4].text == "" and found[5].text is None


def test_repeated_lines_match_brute_force(spark):
    rng = np.random.default_rng(8)
    # Made-up lines of 1 to 24 words; few different ones, so that runs repeat in changing surroundings.
    pool = ["", "---", *(" ".join([f"l{i}"] * n) for i, n in enumerate([1, 3, 8, 11, 12, 15, 19, 20, 24]))]
    texts = [[pool[i] for i in rng.integers(len(pool), size=rng.integers(1, 9))] for _ in range(60)]
    seen, want = set(), []
    for text in texts:
        cut = set()
        for a, b in itertools.combinations(range(len(text) + 1), 2):
            run = tuple(text[a:b])
            if b - a >= 3 or len(" ".join(run).split()) >= 20:
                if run in seen:
                    cut.update(range(a, b))
                seen.add(run)
        want.append("\n".join(x for i, x in enumerate(text) if i not in cut))
    rows = [(i or None, "\n".join(text), None) for i, text in enumerate(texts)]
    found = {r.doc_id or 0: r.text for r in drop_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i] for i in range(len(texts))] == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for operator in (find_copies, drop_copies, join_ngrams, drop_similar, drop_repeated_lines):
        assert operator(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_counting_repeated_numbers_takes_little_memory():
    parts = [np.random.default_rng(i).integers(0, 1 << 16, 1 << 17).astype(np.uint64) for i in range(8)]
    number, often = np.unique(np.concatenate(parts), return_counts=True)
    size = sum(p.nbytes for p in parts)
    tracemalloc.start()
    try:
        found, times = repeated(parts, 20)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.tolist() == number[often >= 20].tolist() and times.tolist() == often[often >= 20].tolist()
    assert peak < 2 * size  # the numbers themselves once more, and less than that for all else
    assert [len(x) for x in repeated([np.arange(3, dtype=np.uint64)], 4)] == [0, 0]


def test_following_links_takes_less_memory_than_the_links():
    near = np.eye(LIST, dtype=bool)
    near[np.arange(0, LIST, 2), np.arange(1, LIST, 2)] = near[np.arange(1, LIST, 2), np.arange(0, LIST, 2)] = True
    tracemalloc.start()
    try:
        reach = reach_least(near, np.arange(LIST))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert reach.tolist() == [i // 2 * 2 for i in range(LIST)]
    assert peak < near.nbytes
