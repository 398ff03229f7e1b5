"""The corpus pipeline on made-up documents, against a plain version of its stages."""

import os
import re
from collections import Counter
from urllib.parse import urlparse

import numpy as np

import corpus_pipeline
from quarry.llm.exact_dedup import drop_copies
from quarry.llm.mixing import mix_documents, mix_sources
from quarry.llm.ngram_join import drop_similar
from quarry.llm.toxicity import drop_toxic
from quarry.session import checkpoint_root

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def made_up_corpus():
    """Texts of random words; every fifth has "vile" in it and stands for a toxic one. Then copies and near copies."""
    rng = np.random.default_rng(9)
    rows = []
    for i in range(400):
        words = [f"w{k}" for k in rng.integers(3000, size=60)]
        rows.append([i, " ".join([*words[:30], *["vile"] * (i % 5 == 0), *words[30:]]), "en", ["a", "b", None][i % 3], 0])
    for k in range(1, 60):
        rows.append([1000 + k, rows[k][1], "en", "a", 0])
        rows.append([2000 + k, rows[k + 100][1] + " one more end", "en", "b", 0])
    rows += [[3000, None, None, None, None], [3001, "", "en", "b", 0], [3002, "short text", "en", None, 0]]
    return rows, [(i, int(i % 5 == 0)) for i in range(400)]


def folders(root):
    path = urlparse(root).path
    return {os.path.join(path, a, b) for a in os.listdir(path) if a.startswith("llm-") for b in os.listdir(os.path.join(path, a)) if not b.startswith(".")}


def test_stages_take_effect_and_leave_only_the_result(spark, tmp_path):
    rows, labels = made_up_corpus()
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    root = checkpoint_root(spark)
    before = folders(root)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(folders(root) - before) == 1

    clean = {i: t or "" for i, t, *_ in rows if "vile" not in (t or "")}
    last = {t: i for i, t in sorted(clean.items())}  # the largest id of equal texts stays
    kept = set(last.values()) - {2000 + k for k in range(1, 60)}  # the smallest id of similar texts stays
    found = {r.doc_id for r in packed}
    assert found <= kept and len(found) > 0.6 * len(kept)
    assert Counter(r.piece for r in packed).keys() == {0}


def test_filters_keep_columns_of_any_name(spark, tmp_path):
    rows = [(1, "a b c", 5, "x", 1.0), (1, "a b c", 5, "x", 1.0), (2, None, None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _llm_row int, source string, best double")
    docs = docs.withColumnRenamed("best", "best of all").withColumn("doc", docs.source)
    docs.write.parquet(str(tmp_path / "docs"))
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for table in (docs, spark.read.parquet(str(tmp_path / "docs"))):
        for left in (drop_copies(table), drop_similar(table), drop_toxic(table, labels), mix_documents(table)):
            assert left.schema.names == docs.schema.names
            assert set(map(tuple, left.collect())) <= set(map(tuple, docs.collect()))
        assert drop_copies(table).count() == drop_similar(table).count() == 2 and drop_toxic(table, labels).count() == 3
        for left in (drop_copies, drop_similar, mix_documents):
            assert left(table.limit(0)).count() == 0


def plain_targets(sizes, weights=(3.0, 1.0, 2.0), share=1.5, most=2.0):
    """Deal the total by weight; while a source has too much, cap it and deal the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while True:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        target |= {s: weight[s] * level for s in free - full} | {s: most * sizes[s] for s in full}
        if not full:
            return target
        free, rest = free - full, rest - sum(target[s] for s in full)


def test_mix_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(1, 200)), ["a", "b", "c", None, ""][min(4, i % 7)]) for i in range(500)]
    table = spark.createDataFrame([*rows, (7, None, "a")], "doc_id long, text string, source string")
    first = mix_sources(table.coalesce(1), block_words=64).drop("row").collect()
    again = mix_sources(table.repartition(7), block_words=64).drop("row").collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    sizes, names = Counter(), {i: s for i, _, s in rows}
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text))
    want = plain_targets(sizes)
    assert all(abs(r.target - want[names[r.doc_id]]) < 1e-6 for r in first)
    assert all((r.first_slot is None) == (r.taken == 0) for r in first)


def test_every_stretch_of_the_schedule_is_mixed(spark):
    rows = [(i, f"w{i} " * 64, "ab"[i % 2]) for i in range(600)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), block_words=64, max_repeats=9.0).collect()
    target = {"ab"[r.doc_id % 2]: r.target for r in found}
    share = target["a"] / sum(target.values())
    placed = sorted((r.first_slot, r.doc_id % 2) for r in found if r.first_slot is not None)
    early = [side for slot, side in placed if slot < 200]
    assert abs(early.count(0) / len(early) - share) < 0.1
