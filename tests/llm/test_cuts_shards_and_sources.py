"""Fill-in-the-middle, shards and the comparison of sources against brute force on made-up rows."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.fill_in_middle import SkipList, fill_in_middle, mark_starts, restore
from quarry.llm.sharding import OVERHEAD, assign_shards
from quarry.llm.source_audit import audit_sources

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
ODD = [None, "", "a", "é", "<P>", "x <M> y", "Hello, World!\n", "日本 text 😀😀 end", " " * 700, "word" * 3000, "ab é" * 5000, "<S", "M><"]


def test_skip_list_finds_every_rank():
    for text in ["", "ab", "é1a", "one two, 3 日本😀 " * 300, "a" * 5000, "a" * 300 + "é" * 300 + "b"]:
        units = UNIT.findall(text)
        found = SkipList(*mark_starts(np.frombuffer(text.encode() + b"x", np.uint8)[: len(text.encode())]))
        assert found.units == len(units) and found.points == len(text)
        for rank in {*range(min(40, len(units))), len(units) // 2, max(0, len(units) - 1), len(units)}:
            before = "".join(units[:rank])
            assert found.find(rank) == (len(before.encode()), len(before))


def test_middles_move_and_texts_come_back(spark):
    rows = [(i, ODD[i % len(ODD)]) for i in range(40 * len(ODD))] + [(None, "no id"), (3, "é"), (3, "é")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"))
    found = made.select("*", restore(made.output, made.form).alias("restored")).collect()
    assert len(found) == len(rows)
    texts, forms = dict(rows), Counter()
    for r in found:
        text = texts[r.doc_id] or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90
        form = "plain" if plain else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        assert (r.n, r.form, r.output, r.restored) == (len(units), form, output, text)
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if plain else (len(prefix), len(middle)))
        forms[form] += 1
    assert len(forms) == 3


@pytest.mark.parametrize("parts", [1, 7])
def test_shards_are_even_and_gapless(spark, parts):
    rng = np.random.default_rng(4)
    rows = [(i, "x" * int(n)) for i, n in enumerate(rng.integers(0, 900, 3000))]
    rows += [(10_000 + i, "a copy of a third of all rows") for i in range(1500)] + [(None, None), (7, None), (7, None), (8, "é")]
    rows = [(i, t if t is None or i is None or i >= 3000 else f"{t} {i // 2}") for i, t in rows]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(parts), 10).collect()
    want = Counter((i, len((t or "").encode()) + OVERHEAD, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    sizes, slots = Counter(), defaultdict(list)
    for r in found:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(10)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 3000


def brute_audit(rows, min_docs, top):
    """The comparison of sources, document by document."""
    docs, n, groups = defaultdict(set), defaultdict(Counter), defaultdict(set)
    for i, (text, lang, source) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            docs[lang, term].add(i)
            n[lang, source][term] += 1
            n[lang, None][term] += 1
    out = []
    for lang, sources in groups.items():
        kept = [t for (g, t), d in docs.items() if g == lang and len(d) >= min_docs]
        total = {s: sum(n[lang, s][t] for t in kept) for s in [*sources, None]}
        p = {s: {t: 1 + 10**9 * (n[lang, s][t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s in total}
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(p[s][t] - p[None][t], t) for t in kept if n[lang, s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(items[:most], 1)]
    return out


def test_sources_compare_as_by_brute_force(spark):
    rng = np.random.default_rng(6)
    pool = ["Word", "word,", "WORD-word", "Élan", "élan", "don't", "x1y", "日本", "42", "--", *(f"t{'abcdefghij'[i]}" for i in range(10))]
    rows = []
    for i in range(300):
        source, lang = ["web", "book", None, "news"][i % 4], ["en", "de", None][i % 3]
        words = rng.integers(3 * (i % 4), len(pool), size=rng.integers(0, 12))
        rows.append((" ".join(pool[k] for k in words) + "\t", lang, source))
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("rare", "xx", "other"), ("long " * 50_000, "en", "web"), rows[0], rows[0]]
    found = audit_sources(spark.createDataFrame(rows, "text string, lang string, source string"), min_docs=20, top=5).collect()
    assert Counter(map(tuple, found)) == Counter(brute_audit(rows, 20, 5))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for operator in (fill_in_middle, assign_shards, audit_sources):
        assert operator(none).count() == 0
