"""Token files, packing, token counts, mixing, URL rules and toxicity on made-up rows."""

import gc
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.encoding import WordEncoder, encoded, tokenizer_path
from quarry.llm.mixing import mix_documents, mix_sources
from quarry.llm.packing import pack_documents, sum_of_squares
from quarry.llm.scratch import Scratch
from quarry.llm.token_counts import count_tokens, recount
from quarry.llm.token_files import read_shard, read_token_files, write_token_files
from quarry.llm.toxicity import drop_toxic, find_passages, passages, score_toxicity
from quarry.llm.url_filter import judge_urls

TEXTS = ["Hello, World! It's 2024.", None, "", " \n\t ", "ÉCOLE straße naïve... Σίσυφος", "a b c", "(x.) ..., #!? don't", "日本語 текст", "word " * 5000]
DOCS = "doc_id long, text string, source string"


def token_ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def table(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCS)


def test_encoders_go_with_their_task():
    def encoders():
        return sum(type(x) is WordEncoder for x in gc.get_objects())

    with open(tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    before = encoders()
    ids = [ids.tolist() for _, ids, _ in encoded([pa.record_batch({"text": TEXTS})], definition, None)]
    assert sum(ids, []) == sum(token_ids(TEXTS), []) and encoders() == before


def test_token_files_round_trip(spark):
    manifest = write_token_files(table(spark), Scratch(spark).path("files"), tokenizer_path(), end_id=1)
    found, start = {r.doc_id: r for r in read_token_files(manifest).collect()}, 0
    for i, ids in enumerate(token_ids(TEXTS)):
        whole = np.array([*ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)
    shard = read_shard(manifest.first().file)
    assert shard.get(int(shard.doc_id[0])).tolist()[-1] == 1 and shard.get(10**12) is None


def test_token_files_keep_repeated_and_null_ids(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (None, "b", None)], DOCS)
    found = read_token_files(write_token_files(rows, Scratch(spark).path("files"), tokenizer_path())).collect()
    assert Counter(r.doc_id for r in found) == {1: 2, None: 1}


def test_packing_places_every_piece_once(spark):
    found = pack_documents(table(spark), tokenizer_path(), length=512).collect()
    ids = [np.array([*x, 0], "<u4") for x in token_ids(TEXTS)]
    by_sequence, covered = defaultdict(list), Counter()
    for r in found:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        by_sequence[r.sequence_id].append((r.offset, r.length))
        covered[r.doc_id] += r.length
    assert covered == {i: len(x) for i, x in enumerate(ids)}
    for pieces in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 512


def test_sum_of_squares_wastes_little():
    lengths = np.sort(np.random.default_rng(1).integers(1, 101, 3000))[::-1]
    number, offset = sum_of_squares(lengths, 100)
    used = np.bincount(number, weights=lengths)
    assert used.max() <= 100 and len(used) <= 1.03 * lengths.sum() / 100 and offset.min() == 0


def test_counts_after_edits_equal_a_new_count(spark):
    texts = [*TEXTS, "one two three " * 200]
    edits = [(i, k, 37 * k * i, 11 * k, t) for i in range(len(texts)) for k, t in enumerate(["new", None, " x ", "glued"])]
    edits = spark.createDataFrame([*edits, (99, 0, 0, 0, "unknown")], "doc_id long, edit_no int, start int, removed int, inserted string")
    counted = count_tokens(table(spark, texts), tokenizer_path())
    found = recount(counted, edits, tokenizer_path()).collect()
    assert len(found) == len(texts)
    assert [r.n_tokens for r in found] == [len(x) for x in token_ids([r.text for r in found])]
    assert {r.doc_id: r.before for r in found} == {i: len(x) for i, x in enumerate(token_ids(texts))}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 90), source) for i, source in enumerate(["b"] * 200 + ["a"] * 30 + [None] * 40 + [""] * 5)]
    rows += [(900, None, "a"), (901, "  ", None)]
    found = mix_sources(spark.createDataFrame(rows, DOCS), block_words=64).collect()
    names = {i: s for i, _, s in rows}
    total, taken, target = sum(r["size"] for r in found), Counter(), {}
    for r in found:
        assert r.taken <= 2 * r["size"]
        taken[names[r.doc_id]] += r.taken
        target[names[r.doc_id]] = r.target
    assert len(found) == len(rows) and abs(sum(target.values()) - 1.5 * total) < 1e-6 * total
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert {c for c in mix_documents(spark.createDataFrame(rows, DOCS)).columns} == {"doc_id", "text", "source"}
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_longest_url_rule_decides(spark):
    urls = {
        "http://Example.COM/en/1": ("example.com/en/", "block"),
        "https://www.example.com/en/?q": ("www.example.com/en/", "allow"),
        "http://a.b.net/es/x": ("net/es/", "block"),
        "http://net.org/es/": (None, "allow"),
        "http://example.com": (None, "allow"),
        "http://notexample.com/en/": ("com/", "allow"),
        "example.com/en/": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()} == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0


def plain_verdict(url, rules):
    """The longest rule that fits, by comparing the url with every rule."""
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h + p), h + p, a) for h, p, a in rules if ("." + host).endswith("." + h) and path.startswith(p)]
    return max(fits)[1:] if fits else (None, "allow")


def test_url_rules_match_a_plain_comparison(spark):
    rng = random.Random(5)  # made-up hosts and paths of few parts, so that many rules overlap
    hosts = [".".join(rng.choices("abc", k=n)) for n in (1, 2, 3, 4) for _ in range(25)]
    paths = ["/" + "/".join(rng.choices(["x", "y", "xy"], k=n)) for n in (1, 2, 3) for _ in range(10)]
    rules = [(rng.choice(hosts), rng.choice([*paths, "/", ""]), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}?q" for _ in range(1500)]
    urls += [None, "", "a.b/x", "http://", "http://A.b", "http://.a/x", "http://a./x", "http://a..b/x", "http://" + "a." * 20_000 + "b/x"]
    pages = spark.createDataFrame([*enumerate(urls), (0, urls[0])], "page_id long, url string")
    want = {i: plain_verdict(u, rules) for i, u in enumerate(urls)}
    for at_once in (1000, 25):  # in one pass and in three
        found = judge_urls(pages, rules, at_once).collect()
        assert len(found) == len(urls) + 1
        assert {r.page_id: (r.rule, r.verdict) for r in found} == want


def test_passages_are_maximal():
    weights = np.array([-1, 2, -0.5, 2, -5, 1, -1, 0.5])
    assert passages(weights) == [(1, 4, 3.5), (5, 6, 1.0), (7, 8, 0.5)]


def test_every_passage_with_the_same_words_is_found(spark):
    # Made-up text; "vile" and "foul" stand for toxic words. One of them stands alone before both passages.
    text = " ".join(["vile", *["w"] * 200, "vile", "foul", *["w"] * 300, "foul", "vile", *["w"] * 50])
    known = {zlib.crc32(word.encode()): 5.0 for word in ("vile", "foul")}
    keys = np.array(sorted(known))
    row = find_passages(table(spark, [text]), keys, np.array([known[k] for k in keys])).first()
    assert [(p.first, p.after) for p in row.passages] == [(201, 203), (503, 505)]
    assert row.best < 5 and abs(row.total - 2 * 4.95) < 1e-9


def test_toxic_words_are_learnt(spark):
    rng = np.random.default_rng(2)  # made-up texts; "vile" stands for a toxic word
    toxic = rng.random(1500) < 0.2
    texts = [" ".join([f"w{k}" for k in rng.integers(300, size=30)] + ["Vile,"] * int(t)) for t in toxic]
    docs = spark.createDataFrame([*((i, t, None) for i, t in enumerate(texts)), (5000, None, None), (5001, "", None)], DOCS)
    labels = spark.createDataFrame([*((i, int(t)) for i, t in enumerate(toxic)), (None, 1), (3, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    held = [i for i in range(1500) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert all(found[i].held_out for i in held) and len(found) == 1502
    assert np.mean([found[i].predicted == toxic[i] for i in held]) > 0.98
    assert found[5000].predicted == found[5001].predicted == 0
    assert drop_toxic(docs, labels).columns == docs.columns
    assert score_toxicity(docs.limit(0), labels).count() == 0
    assert score_toxicity(docs.limit(5), labels.limit(0)).where("score > 0.01").count() == 0
