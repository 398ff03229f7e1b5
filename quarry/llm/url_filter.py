"""URL rules decided by a Bloom filter cascade.

A blocklist or allowlist names hosts with the start of a path, like ``example.com/en/``. A Bloom filter
over the listed keys also lets some others through. The next filter holds those keys of the corpus that
the first one wrongly lets through, the one after it the listed keys that the second wrongly lets through,
and so on until no error is left. For every key that occurs in the corpus the cascade then answers exactly,
and judging a page needs a few bit tests, no join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch
from quarry.sources.tables import read_table

#: Rules judged in one pass over the pages. Their filters travel with the query, a few bytes for each rule, so
#: this bounds their size to some MB. A longer list takes more passes.
RULES_AT_ONCE = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (host, start of the path, action)
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its 64-bit words as text, its size in bits, its hash functions' seeds."""

    words: str
    bits: int
    seeds: tuple[int, ...]

    def has(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")  # folded to a constant once
        found = F.lit(True)
        for seed in self.seeds:
            at = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(self.bits))
            word = F.get(words, F.shiftright(at, 6).cast("int"))
            found = found & (F.getbit(word, at.bitwiseAND(F.lit(63)).cast("int")) == 1)
        return found


def bloom_level(keys: DataFrame, n: int, wrong: float, seed: int) -> Level:
    """Build a filter over the ``n`` keys of column ``key`` that lets others through at rate ``wrong``."""
    hashes = max(1, round(-math.log2(wrong)))
    bits = 64 * math.ceil(max(1, n) * hashes / math.log(2) / 64)
    seeds = tuple(range(seed * 64, seed * 64 + hashes))
    at = F.explode(F.array(*[F.pmod(F.xxhash64("key", F.lit(s)), F.lit(bits)) for s in seeds]))
    set_words = (
        keys.select(at.alias("at"))
        .groupBy(F.shiftright("at", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("set"))
        .collect()  # at most bits / 64 rows
    )
    words = [0] * (bits // 64)
    for word, value in set_words:
        words[word] = value
    return Level(",".join(map(str, words)), bits, seeds)


def build_cascade(listed: DataFrame, universe: DataFrame, scratch: Scratch, seed: int = 1) -> list[Level]:
    """Return the levels that tell ``listed`` from all other keys of ``universe`` (both: column ``key``).

    Null keys are ignored. The first level's error rate is set so that about as many other keys pass as
    there are listed ones; so the size of every level follows the list, not the corpus.
    """
    inside = scratch.save(listed.where("key is not null").distinct(), "listed")
    n, all_keys = inside.count(), universe.agg(F.approx_count_distinct("key")).first()[0]
    levels: list[Level] = []
    if n:
        levels.append(bloom_level(inside, n, min(0.5, n / (math.sqrt(2) * max(1, all_keys))), seed))
        passed = universe.where(levels[0].has(F.col("key"))).distinct().join(inside, "key", "left_anti")
        outside = scratch.save(passed, "passed")
        while wrong := outside.count():
            levels.append(bloom_level(outside, wrong, 0.5, seed + len(levels)))
            inside, outside = outside, scratch.save(inside.where(levels[-1].has(F.col("key"))), "passed")
    return levels


def in_cascade(key: Column, levels: list[Level]) -> Column:
    """Whether ``key`` is listed; exact for every key of the universe the cascade was built over."""
    answer = F.lit(len(levels) % 2 == 1)
    for k in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[k].has(key), answer).otherwise(F.lit(k % 2 == 1))
    return answer


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty when it is null or has no ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Every key that could list this page. ``shapes`` holds, for each kind of rule, how many labels its host
    and how many characters its path has: only the domain and the start of the path of that length can match."""
    labels = F.size(F.split(host, r"\."))
    keys = [
        F.when((labels >= n) & (F.length(path) >= m), F.concat(F.substring_index(host, ".", -n), F.left(path, F.lit(m))))
        for n, m in shapes
    ]
    return F.array_compact(F.array(*keys))


def fitting_rule(split: DataFrame, rules: list[tuple[str, str, str]], scratch: Scratch) -> Column:
    """The longest of ``rules`` that fits a row of ``split`` (host, path): a struct of length, rule and action, or null."""
    shapes = sorted({(h.count(".") + 1, len(p)) for h, p, _ in rules})
    candidates = rule_keys(F.col("host"), F.col("path"), shapes)
    keys = split.select(F.explode(candidates).alias("key"))
    lists = {
        action: build_cascade(
            split.sparkSession.createDataFrame([(h + p,) for h, p, a in rules if a == action], "key string"), keys, scratch, seed
        )
        for action, seed in (("block", 1), ("allow", 101))
    }
    listed = F.transform(
        candidates,
        lambda k: F.struct(
            F.length(k).alias("length"),
            k.alias("rule"),
            F.when(in_cascade(k, lists["block"]), "block").when(in_cascade(k, lists["allow"]), "allow").alias("action"),
        ),
    )
    return F.array_max(F.filter(listed, lambda x: x["action"].isNotNull()))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, at_once: int = RULES_AT_ONCE) -> DataFrame:
    """Return page_id, host, path, rule and verdict ("allow" or "block") for every row of ``pages``.

    A rule (host, start of the path, action) fits its host and all subdomains; of several, the longest
    decides, and of two equal ones with different actions the blocking one. A page that no rule fits is on no
    list: rule is null and the verdict "allow". Repeated rows are judged each; other columns are left out.
    Lists of more than ``at_once`` rules are applied part by part, with the same result.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    scratch = Scratch(pages.sparkSession)
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    for at in range(0, len(rules), at_once):
        if at:
            judged = scratch.save(judged, "judged")
        fits = fitting_rule(judged, list(rules[at : at + at_once]), scratch)
        if at:
            fits = F.array_max(F.array("fits", fits))
        judged = judged.withColumn("fits", fits)
    return judged.select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.action", F.lit("allow")).alias("verdict")
    )


def judge_urls_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(read_table(spark, folder, "pages"))
