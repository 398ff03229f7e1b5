"""Join documents whose sets of word n-grams overlap strongly, by T-occurrence search over inverted lists.

Two sets with a Jaccard similarity of s share at least s times the larger one's size. So they meet in the lists
of their first few n-grams, once n-grams stand in one order for all documents. N-grams that many documents
have, the long lists, come last in that order and are hardly ever merged. The lists name groups of candidates,
and within each group a search over the whole sets decides exactly: it merges the short lists of a document,
keeps what occurs often enough, and probes the long ones by binary search.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.scratch import ROW, Scratch, leave_out, mark_listed, number_rows
from quarry.llm.words import runs, slices, words_of
from quarry.sources.tables import read_table

#: An n-gram is common when this share of documents has it; there are at most (n-grams per document) / share.
COMMON = 0.001
#: N-grams that a task gathers before it counts the common ones among them.
GATHERED = 1 << 22
#: Bytes of text whose n-grams are hashed at once; the arrays for them take about 40 times as much memory.
HASHED = 1 << 19
#: Documents compared with each other at once; a longer list or larger group is compared part by part.
LIST, BLOCK = 2048, 128
#: Half-bytes of 32 in which two sketches must agree at most, and the share of similar pairs that may fail to.
ALIKE, MISSED = 12, 1e-8
BITS = 52
ONE, LOW = np.uint64(1), np.uint64((1 << BITS) - 1)


def scramble(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sets of word n-grams of up to 4096 texts, A-Z in lower case: all 52-bit hashes, ascending within a
    text; where each text's begin; and a 64-bit digest of each set. Fewer than n words make one n-gram."""
    words = words_of(texts, lower=True)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words.distinct), np.uint64, len(words.distinct))[words.code]
    size = np.bincount(words.text, minlength=len(texts))
    at = np.arange(len(hashed)) - np.repeat(np.cumsum(size) - size, size)
    with np.errstate(over="ignore"):
        gram = np.zeros(len(hashed), np.uint64)
        for k in range(n):  # a missing word adds nothing, but the step still tells lengths apart
            word = np.concatenate([hashed, np.zeros(k, np.uint64)])[k:]
            gram = scramble(gram * np.uint64(31) + np.where(at + k < size[words.text], word, np.uint64(k)))
        whole = (at + n <= size[words.text]) | ((at == 0) & (size[words.text] < n))
        key = np.unique((words.text[whole].astype(np.uint64) << np.uint64(BITS)) | (gram[whole] & LOW))
        # The end is no key to search for: after 4096 texts it would have 65 bits.
        begin = np.append(np.searchsorted(key, np.arange(len(texts), dtype=np.uint64) << np.uint64(BITS)), len(key))
        grams = key & LOW
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(scramble(grams + ONE))])
        digest = scramble(sums[begin[1:]] - sums[begin[:-1]] + np.diff(begin).astype(np.uint64))
    return grams, begin, digest.view(np.int64)


def repeated(held: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers that occur at least ``least`` times in all arrays of ``held``, ascending, and how often. Empties ``held``,
    and sorts in place: the numbers are many."""
    every = np.concatenate(held)
    held.clear()
    every.sort()
    first = every[: max(len(every) - least + 1, 0)]
    some = np.unique(first[first == every[least - 1 :]])
    return some, np.searchsorted(every, some, "right") - np.searchsorted(every, some)


def describe(docs: DataFrame, n: int) -> DataFrame:
    """For each row: row, doc_id, grams (the set's size) and node (its digest). Besides, rows with row null:
    grams is how often the n-gram ``node`` occurs among those that a task gathered, if that is common."""
    row_kind, kind = (docs.schema[c].dataType.simpleString() for c in ("row", "doc_id"))

    def described(batches):
        held, texts = [], 0

        def common():
            gram, often = repeated(held, max(4, math.ceil(COMMON * texts)))
            return output(None, None, often, gram.astype(np.int64), len(gram))

        def output(row, doc_id, grams, node, size):
            columns = [row if row is not None else pa.nulls(size, ids[0]), doc_id if doc_id is not None else pa.nulls(size, ids[1])]
            return pa.RecordBatch.from_arrays([*columns, pa.array(grams, pa.int64()), pa.array(node, pa.int64())], names=["row", "doc_id", "grams", "node"])

        ids = []
        for rows in slices(batches, "text", HASHED):
            ids[:] = rows.column("row").type, rows.column("doc_id").type
            grams, begin, digest = ngram_sets(rows.column("text"), n)
            yield output(rows.column("row"), rows.column("doc_id"), np.diff(begin), digest, len(digest))
            held.append(grams)
            texts += rows.num_rows
            if sum(map(len, held)) >= GATHERED:
                yield common()
                texts = 0
        if held:
            yield common()

    return docs.select("row", "doc_id", "text").mapInArrow(described, f"row {row_kind}, doc_id {kind}, grams long, node long")


def sketch(grams: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """32 half-bytes for each set: the end of the smallest hash in each of 32 ranges. Sets with similarity s
    agree in about 32 * s of them, and two sets disagree in no more than the n-grams they don't share."""
    text = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    cell = text * 32 + (grams >> np.uint64(BITS - 5)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else np.zeros(0, int)
    out = np.zeros((len(begin) - 1) * 32, np.uint8)
    out[cell[first]] = (grams[first] & np.uint64(15)).astype(np.uint8)
    out = out.reshape(-1, 32)
    return out[:, ::2] << 4 | out[:, 1::2]


def least_alike(percent: int) -> int:
    """In how many half-bytes the sketches of similar sets agree, but for a share of ``MISSED``. 0 at low
    similarities: there, sketches rule nothing out."""
    s = percent / 100
    fewer = itertools.accumulate(math.comb(32, k) * s**k * (1 - s) ** (32 - k) for k in range(ALIKE))
    return sum(share <= MISSED for share in fewer)


def first_grams(docs: DataFrame, n: int, percent: int, common: np.ndarray) -> DataFrame:
    """Entries of the inverted lists: gram, node, grams, sketch; for each set the n-grams by which any partner
    must find it. ``common`` ascends; these n-grams stand last in the order."""

    def entries(batches):
        for rows in slices(batches, "text", HASHED):
            grams, begin, digest = ngram_sets(rows.column("text"), n)
            size = np.diff(begin)
            _, once = np.unique(digest, return_index=True)
            # A different set is this similar only from a certain size on.
            asked = np.zeros(len(size), bool)
            asked[once] = size[once] * (100 - percent) >= percent
            need = np.where(asked, size - (percent * size + 99) // 100 + 1, 0)
            text = np.repeat(np.arange(len(size)), size)
            last = np.isin(grams, common)
            order = np.argsort(text * 2 + last, kind="stable")
            taken = order[np.arange(len(order)) - begin[text] < need[text]]
            text = text[taken]
            prints = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(size), [None, pa.py_buffer(sketch(grams, begin).tobytes())])
            columns = [pa.array(grams[taken].astype(np.int64)), pa.array(digest[text]), pa.array(size[text]), prints.cast(pa.binary()).take(pa.array(text))]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "node", "grams", "sketch"])

    return docs.select("text").mapInArrow(entries, "gram long, node long, grams long, sketch binary")


def reach_least(near: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The smallest node that each one reaches over the links of a symmetric matrix."""
    reach = nodes
    while True:
        least = [np.where(near[i : i + BLOCK], reach, nodes.max()).min(axis=1) for i in range(0, len(nodes), BLOCK)]
        least = np.minimum(reach, np.concatenate(least))
        if (least == reach).all():
            return reach
        reach = least


def split_lists(entries: DataFrame, scratch: Scratch) -> DataFrame:
    """The entries as lists of about ``LIST`` sets at most. The sets of a longer list are dealt into parts, and every two
    parts make a list of their own, so that all its sets still meet. Lists are measured by aggregates first, so that no
    task gathers a long one."""
    entries = scratch.save(entries, "entries")
    often = scratch.save(entries.groupBy("gram").count().where(F.col("count") > LIST).select("gram"), "frequent-grams")
    # Equal texts may fill a list with entries of few sets.
    frequent = scratch.save(entries.join(often, "gram", "left_semi").dropDuplicates(["gram", "node"]), "frequent")
    parts = F.when(F.col("count") > LIST, F.ceil(2.2 * F.col("count") / LIST)).otherwise(1).cast("int").alias("parts")
    sizes = scratch.save(frequent.groupBy("gram").count().select("gram", parts), "list-sizes")
    dealt = deal(frequent.join(sizes, "gram")).withColumn("gram", F.when(F.col("parts") > 1, F.xxhash64("gram", "p", "q")).otherwise(F.col("gram")))
    return entries.join(often, "gram", "left_anti").unionByName(dealt.select(*entries.columns))


def deal(rows: DataFrame) -> DataFrame:
    """Deal each ``node`` into one of ``parts`` and repeat it for every other part: rows with equal p and q hold two whole
    parts, and every two nodes meet somewhere. A single part is p = q = 0."""
    return (
        rows.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where("parts = 1 or part != other")
        .withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")})
    )


def alike_sets(size: np.ndarray, prints: np.ndarray, percent: int, alike: int) -> np.ndarray:
    """Which sets have sizes and sketches (a half-byte in each column) that allow the similarity, as a symmetric matrix. A
    few rows at a time: the numbers behind them take far more memory than the answers."""
    near = np.empty((len(size), len(size)), bool)
    for i in range(0, len(size), BLOCK):
        s, p = size[i : i + BLOCK, None], prints[i : i + BLOCK]
        same = np.zeros((len(s), len(size)), np.uint8)
        for k in range(32):
            same += p[:, k, None] == prints[:, k]
        near[i : i + BLOCK] = (same >= alike) & (100 * np.minimum(s, size) >= percent * np.maximum(s, size))
    return near


def candidates(entries: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) between sets of one list whose sizes and sketches allow the similarity."""
    alike = least_alike(percent)

    def linked(batches):
        for rows, edges in runs(batches, ["gram"]):
            node, size = rows.column("node").to_numpy(), rows.column("grams").to_numpy()
            prints = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, 16)
            prints = np.concatenate([prints >> 4, prints & 15], axis=1)
            edges = np.array(edges)
            count = np.diff(edges)
            two = edges[:-1][count == 2]
            close = (prints[two] == prints[two + 1]).sum(axis=1) >= alike
            close &= 100 * np.minimum(size[two], size[two + 1]) >= percent * np.maximum(size[two], size[two + 1])
            out = [(node[two][close], node[two + 1][close])]
            for a, b in zip(edges[:-1][count > 2].tolist(), edges[1:][count > 2].tolist(), strict=True):
                nodes, once = np.unique(node[a:b], return_index=True)
                if len(nodes) > 1:
                    near = alike_sets(size[a:b][once], prints[a:b][once], percent, alike)
                    out.append((nodes, reach_least(near, nodes)))
            a, b = (np.concatenate(x) for x in zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(x[a != b], pa.int64()) for x in (a, b)], names=["a", "b"])

    lists = split_lists(entries, scratch).repartition("gram").sortWithinPartitions("gram")
    return lists.mapInArrow(linked, "a long, b long").distinct()


def search(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the sets (ascending hashes) are similar enough, as a symmetric matrix.

    For each set, its longest lists are put aside, as many as a partner could do without. The short lists are
    merged; whoever occurs in enough of them is looked up in the long ones by binary search.
    """
    k = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(k), size)
    gram, code = np.unique(np.concatenate(sets), return_inverse=True)
    entry = np.sort(code * k + owner)  # all lists, one after another
    length = np.bincount(code, minlength=len(gram))
    begin = np.cumsum(length) - length
    near = np.zeros((k, k), bool)
    ends = np.cumsum(size)
    for i in range(k):
        mine = code[ends[i] - size[i] : ends[i]]
        need = -(-percent * size[i] // 100)
        mine = mine[np.argsort(length[mine], kind="stable")]
        short, long = mine[: size[i] - need + 1], mine[size[i] - need + 1 :]
        n = length[short]
        at = np.repeat(begin[short] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        count = np.bincount(entry[at] % k, minlength=k)
        some = np.flatnonzero((count > 0) & (np.arange(k) > i))
        some = some[100 * np.minimum(size[some], size[i]) >= percent * np.maximum(size[some], size[i])]
        if len(some) and len(long):
            probe = long[:, None] * k + some
            found = entry[np.minimum(np.searchsorted(entry, probe), len(entry) - 1)] == probe
            count[some] += found.sum(axis=0)
        shared = count[some]
        near[i, some] = 100 * shared >= percent * (size[i] + size[some] - shared)
    return near | near.T


def verify(members: DataFrame, percent: int) -> DataFrame:
    """Exact links (a, b) within each cell (team, p, q) of ``members`` (node, set)."""

    def verified(batches):
        for rows, edges in runs(batches, ["team", "p", "q"]):
            node, sets = rows.column("node").to_numpy(), rows.column("set")
            for a, b in zip(edges, edges[1:], strict=False):
                nodes, once = np.unique(node[a:b], return_index=True)
                if len(nodes) > 1:
                    reach = reach_least(search([np.frombuffer(sets[a + i].as_buffer(), np.int64) for i in once.tolist()], percent), nodes)
                    some = nodes != reach
                    yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(reach[some])], names=["a", "b"])

    keys = ["team", "p", "q"]
    return members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(verified, "a long, b long")


def whole_sets(docs: DataFrame, n: int) -> DataFrame:
    """node, team, parts and set (all hashes as 8-byte integers) of documents whose set is ``node``."""

    def sets(batches):
        for rows in slices(batches, "text", HASHED):
            grams, begin, digest = ngram_sets(rows.column("text"), n)
            same = np.flatnonzero(digest == rows.column("node").to_numpy())
            raw = [grams[begin[i] : begin[i + 1]].tobytes() for i in same.tolist()]
            names = ["node", "team", "parts"]
            yield pa.RecordBatch.from_arrays([*(rows.column(c).take(pa.array(same)) for c in names), pa.array(raw, pa.binary())], names=[*names, "set"])

    return docs.select("text", "node", "team", "parts").mapInArrow(sets, "node long, team long, parts int, set binary")


def join_ngrams(
    docs: DataFrame, n: int = 3, percent: int = 90, row: str | None = None, scratch: Scratch | None = None
) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose sets of word ``n``-grams are similar.

    Two rows link when the sets' intersection has at least ``percent`` hundredths of their union. Returns one
    row per input row: row, doc_id, n_shingles (the set's size) and component_id (the smallest doc_id that
    links reach, its own included). Rows without words link with nothing. Equal sets are compared once. N-grams
    are told apart by 52-bit hashes, sets by 64-bit ones. The sketches, which only save comparisons, miss a
    similar pair in fewer than one of 10^8 cases. Rows with a null doc_id give no links: they are in no group but their own.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    numbered = docs.select((F.col(row) if row else F.monotonically_increasing_id()).alias("row"), "doc_id", "text")
    described = scratch.save(describe(numbered, n), "sets")
    rows, grams = described.where("row is not null"), described.where("row is null")
    least = COMMON * rows.count()
    common = grams.groupBy("node").agg(F.sum("grams").alias("often")).where(F.col("often") >= least).select("node")
    common = np.sort(common.toPandas()["node"].to_numpy(np.int64)).astype(np.uint64)  # bounded, see COMMON

    entries = first_grams(numbered, n, percent, common)
    search = Scratch(docs.sparkSession)  # for what is done with as soon as a step is
    teams = connected_components(candidates(entries, percent, search), search).withColumnRenamed("component", "team")
    teams = scratch.save(teams, "teams")
    search.keep()
    classes = scratch.save(rows.where("grams > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id")), "classes")
    parts = teams.groupBy("team").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    chosen = scratch.save(classes.join(teams.join(parts, "team"), "node"), "chosen")
    # Few documents have candidates, so most texts need no shuffle.
    texts = mark_listed(numbered.select("doc_id", "text"), chosen, "doc_id").where("listed").drop("listed")
    whole = search.save(whole_sets(texts.join(chosen, "doc_id"), n), "whole-sets")
    dealt = deal(whole).select("team", "p", "q", "node", "set")
    links = scratch.save(verify(dealt, percent), "links")
    search.drop(whole)
    reached = connected_components(links, search)
    found = classes.join(reached, "node")
    firsts = found.groupBy("component").agg(F.min("doc_id").alias("first"))
    linked = classes.join(found.join(firsts, "component").select("node", "first"), "node", "left")
    linked = scratch.save(linked.select("node", F.coalesce("first", "doc_id").alias("component_id")), "components")
    search.keep()
    scratch.drop(teams, classes, chosen, links)
    joined = rows.where("grams > 0").join(linked, "node").select("row", "doc_id", "grams", "component_id")
    alone = rows.where("grams = 0").select("row", "doc_id", "grams", F.col("doc_id").alias("component_id"))
    return joined.union(alone).withColumnRenamed("grams", "n_shingles")


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Return ``docs`` with one row of each group of similar texts, all columns unchanged: the first row with
    the group's smallest doc_id. Rows with a null doc_id or without words all stay."""
    scratch = Scratch(docs.sparkSession)
    numbered = number_rows(docs, scratch)
    found = scratch.save(join_ngrams(numbered.select(ROW, "doc.doc_id", "doc.text"), n, percent, ROW, scratch).where("doc_id is not null and n_shingles > 0"), "found")
    stays = found.where("doc_id = component_id").groupBy("component_id").agg(F.min("row").alias("row"))
    return leave_out(numbered, found.join(stays.select("row"), "row", "left_anti"), scratch)


def join_ngrams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Set sizes and near-duplicate groups of all documents."""
    return join_ngrams(read_table(spark, folder, "documents")).drop("row")
