"""Toxic passages: stretches of text whose words speak for toxicity more than chance explains.

Every word weighs its log-odds between toxic and clean texts, with a Dirichlet prior that follows the word's
frequency in the whole corpus. A linear scan finds all maximal-scoring passages of a text, whatever words
stand elsewhere in it. Extreme-value statistics say how far a passage stands above the best one that a clean
text of that length would show: a sum of log-likelihood ratios exceeds s somewhere in n clean words with a
probability of at most n * exp(-s). A logistic curve turns the scores into the probability of the label. There,
a word counts once in a text, as the weights tell how many texts have it and not how often they repeat it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.scratch import Scratch
from quarry.llm.words import Words, slices, words_of
from quarry.sources.tables import read_table

#: The corpus frequency behind the prior is counted in this many cells, so its size doesn't follow the corpus.
CELLS = 1 << 18
#: Most labelled documents that the model learns from, drawn by a hash of doc_id.
LABELLED = 20_000
#: Weight of the prior in words, and the standard errors by which log-odds are drawn towards zero.
PRIOR_WORDS, ERRORS = 10_000.0, 2.5
#: Cost of each word in a passage: a passage ends where toxic words get too rare.
DRIFT = 0.05
#: Lengths of word beginnings that carry weights of their own.
BEGINNINGS = (4, 5, 6, 7)
ENDS = ".,;:!?\"'()[]|"


def word_keys(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """The words of the texts in lower case, and for each distinct one, without punctuation around it, the
    32-bit keys of the word and of its beginnings: inflected and compound forms share those."""
    words = words_of(texts, lower=True)
    keys = np.empty((len(words.distinct), 1 + len(BEGINNINGS)), np.int64)
    for i, word in enumerate(words.distinct):
        word = word.strip(ENDS)
        whole = zlib.crc32(word.encode())
        keys[i] = [whole, *(zlib.crc32(word[:n].encode(), 1) if len(word) > n else whole for n in BEGINNINGS)]
    return words, keys


def count_words(docs: DataFrame) -> DataFrame:
    """Count the words of ``docs`` (text, toxic): how many toxic (1) and clean (0) texts have ``key``, as a
    word that one text repeats says little about others; and under -1 - cell, occurrences n in all texts."""

    def count(batches):
        corpus = np.zeros(CELLS, np.int64)
        for rows in slices(batches, "text"):
            words, keys = word_keys(rows.column("text"))
            often = np.bincount(words.code, minlength=len(keys))
            corpus += np.bincount(keys.ravel() % CELLS, np.repeat(often, keys.shape[1]), CELLS).astype(np.int64)
            label = rows.column("toxic").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False)[words.text]
            for kind in (1, 0):
                seen = words.text[label == kind, None] << 32 | keys[words.code[label == kind]]
                key, n = np.unique(np.unique(seen) & 0xFFFFFFFF, return_counts=True)
                yield counted(key, n * 0, n * kind, n * (1 - kind))
        cell = np.flatnonzero(corpus)
        yield counted(-1 - cell, corpus[cell], cell * 0, cell * 0)

    def counted(*columns):
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "n", "toxic", "clean"])

    counts = docs.select("text", "toxic").mapInArrow(count, "key long, n long, toxic long, clean long")
    return counts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("n", "toxic", "clean")])


def toxic_words(counts: DataFrame) -> DataFrame:
    """Keys with a positive weight: their log-odds between toxic and clean texts, with the prior, less
    ``ERRORS`` standard errors. All others are neutral."""
    corpus = counts.where("key < 0").select((-1 - F.col("key")).alias("cell"), F.col("n").alias("often"))
    words, toxic, clean = counts.agg(*[F.sum(c) for c in ("n", "toxic", "clean")]).first()
    a, b = F.col("toxic") + F.col("prior"), F.col("clean") + F.col("prior")
    odds = F.log(a / ((toxic or 0) + PRIOR_WORDS)) - F.log(b / ((clean or 0) + PRIOR_WORDS))
    return (
        counts.where("key >= 0 and toxic > 0")
        .withColumn("cell", F.col("key") % CELLS)
        .join(corpus, "cell")
        .withColumn("prior", F.col("often") * F.lit(PRIOR_WORDS / max(1, words or 0)))
        .select("key", (odds - ERRORS * F.sqrt(1 / a + 1 / b)).alias("weight"))
        .where("weight > 0")
    )


def weigh(keys: np.ndarray, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weight of each distinct word: the largest of its keys' (``known`` ascends), less the drift."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1) if len(known) else None
    found = 0.0 if at is None else np.where(known[at] == keys, weights[at], 0.0).max(axis=1, initial=0.0)
    return np.zeros(len(keys)) + found - DRIFT


def passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, word after the last, score) of a text, in linear time.

    A passage starts and ends with words of positive weight, no part of it scores more than the whole, and
    no passage can be extended to a better one.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[list[float]] = []  # first, after, sum before, sum at the end, nearest earlier one with a lower sum before
    for i in np.flatnonzero(weights > 0).tolist():
        new = [i, i + 1, sums[i], sums[i + 1], -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                new[4] = j
                found.append(new)
                break
            new[0], new[2] = found[j][0], found[j][2]
            del found[j:]
    return [(a, b, float(e - s)) for a, b, s, e, _ in found]


def find_passages(docs: DataFrame, known: np.ndarray, weights: np.ndarray, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Scan whole texts. Returns ``keep`` and, per row: passages (first, after, excess: all that stand above
    chance), chance (the logarithm of the number of words), top (the largest weight of a word), and with each
    word counted once in the text, best (the best passage's score) and total (the scores of all passages)."""
    kind = pa.list_(pa.struct([("first", pa.int64()), ("after", pa.int64()), ("excess", pa.float64())]))

    def scan(batches):
        for rows in slices(batches, "text"):
            words, keys = word_keys(rows.column("text"))
            weight = weigh(keys, known, weights)[words.code]
            toxic = np.flatnonzero(weight > 0)
            _, first = np.unique(words.text[toxic] * len(keys) + words.code[toxic], return_index=True)
            once = weight.copy()
            once[np.delete(toxic, first)] = -DRIFT
            repeats = np.bincount(words.text[toxic], minlength=rows.num_rows) > np.bincount(words.text[toxic[first]], minlength=rows.num_rows)
            begin = np.searchsorted(words.text, np.arange(rows.num_rows + 1))
            chance = np.log(np.maximum(1, np.diff(begin)))
            best, total, top = np.zeros((3, rows.num_rows))
            np.maximum.at(top, words.text, weight)
            spans = [[] for _ in range(rows.num_rows)]
            for i in np.unique(words.text[weight > 0]).tolist():
                found = passages(weight[begin[i] : begin[i + 1]])
                spans[i] = [{"first": a, "after": b, "excess": s - chance[i]} for a, b, s in found if s > chance[i]]
                if repeats[i]:
                    found = passages(once[begin[i] : begin[i + 1]])
                best[i], total[i] = max(s for _, _, s in found), sum(s for _, _, s in found)
            yield pa.RecordBatch.from_arrays(
                [*rows.select(list(keep)).columns, *map(pa.array, (best, chance, total, top)), pa.array(spans, kind)],
                names=[*keep, "best", "chance", "total", "top", "passages"],
            )

    spans = "passages array<struct<first:long,after:long,excess:double>>"
    found = T.StructType.fromDDL(f"best double, chance double, total double, top double, {spans}")
    schema = T.StructType([*(docs.schema[c] for c in keep), *found])
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(scan, schema)


def fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method. x: rows of features, a constant included."""
    w, ridge = np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
    return w


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by the CRC-32 of doc_id as text, is kept out of learning."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of toxic words by their keys (ascending), and the curve that turns what a scan finds into a score."""

    keys: np.ndarray
    weights: np.ndarray
    curve: np.ndarray

    def scan(self, docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        """``keep``, passages and score for every whole text of ``docs``, in one pass without a shuffle."""
        found = find_passages(docs, self.keys, self.weights, keep)
        logit = sum((f * F.lit(float(w)) for f, w in zip(features(), self.curve, strict=True)), F.lit(0.0))
        return found.select(*keep, "passages", (1 / (1 + F.exp(-logit))).alias("score"))


def features() -> list[Column]:
    """What the score depends on: how far the best passage stands above chance, the scores of the best one and of all,
    and the largest weight of a word. Length only counts where there are toxic words; all other texts score alike."""
    excess = F.greatest(F.lit(0.0), F.col("best") - F.col("chance"))
    chance = F.when(F.col("top") > 0, F.col("chance")).otherwise(0.0)
    return [F.lit(1.0), F.log1p(excess), F.log1p("best"), F.log1p("total"), F.log1p("top"), chance]


def learn_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn from at most ``labelled`` labels outside the held-out quarter, and from the word counts of all ``docs``.
    Null labels are ignored, contradicting ones count as toxic. Without any labels every score is 0."""
    scratch = Scratch(docs.sparkSession)
    sample = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(labelled)
    )
    sample = scratch.save(sample, "labels")
    known = F.broadcast(sample)  # at most ``labelled`` rows
    texts = docs.select("doc_id", "text")
    counts = scratch.save(count_words(texts.join(known, "doc_id", "left")), "counts")
    weights = toxic_words(counts).orderBy("key").toPandas()  # from at most ``labelled`` texts
    keys, weights = weights["key"].to_numpy(), weights["weight"].to_numpy()
    found = find_passages(texts.join(known, "doc_id"), keys, weights, ("toxic",))
    seen = found.select(*[f.alias(f"x{k}") for k, f in enumerate(features())], "toxic").toPandas()
    scratch.drop(sample, counts)
    curve = fit_curve(seen.iloc[:, :-1].to_numpy(float), seen["toxic"].to_numpy(float)) if len(seen) else np.array([-30.0] + [0.0] * (len(features()) - 1))
    return ToxicityModel(keys, weights, curve)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text) as ``labels`` (doc_id, toxic 0 or 1) marks toxicity.

    Returns one row per input row, repeated ones too: doc_id, held_out, score (0 to 1), predicted (1 from ``threshold``
    on) and passages, the significant toxic ones in words. Texts that are null, empty or without toxic words score low.
    """
    scored = learn_toxicity(docs, labels).scan(docs.select("doc_id", "text"), ("doc_id",))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    scored = learn_toxicity(docs, labels).scan(docs.select("text", others), ("text", "others"))
    return scored.where(F.col("score") < threshold).select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score_toxicity(docs, labels).select("doc_id", "held_out", "score", "predicted")
