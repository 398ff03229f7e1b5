"""Repeated runs of lines, found by winnowing and cut out of every text but the first.

The shortest runs that count are stretches: some lines in a row, or fewer that hold enough words. Of each stretch,
the line with the smallest hash is its fingerprint, so two copies of a stretch share a fingerprint. Stretches
whose fingerprint stands at one place only are dropped; the others are compared with all lines around their
fingerprint, and go wherever an earlier place has the same ones. Longer runs are chains of stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import ROW, Scratch, mark_listed, number_rows
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that the rows of one frequent line or stretch are dealt over.
PARTS = 64


def _stretches(window: int, long_words: int) -> Column:
    """All stretches of a text, from its arrays hashes, checks and words (one entry per line)."""

    def of_size(size: int) -> Column:
        def words(i: Column) -> Column:
            return F.slice("words", i + 1, size)

        def counts(i: Column) -> Column:
            enough = F.lit(True) if size == window else F.aggregate(words(i), F.lit(0), lambda a, b: a + b) >= long_words
            # Lines that are all long go one by one.
            return enough if size == 1 else enough & (F.array_min(words(i)) < long_words)

        def stretch(i: Column) -> Column:
            lines = F.slice("hashes", i + 1, size)
            least = F.array_min(lines)
            return F.struct(
                i.alias("at"),
                F.lit(size).alias("size"),
                least.alias("print"),
                (i + F.array_position(lines, least).cast("int") - 1).alias("print_at"),
                F.xxhash64(F.slice("checks", i + 1, size)).alias("check"),
            )

        starts = F.when(F.size("hashes") >= size, F.sequence(F.lit(0), F.size("hashes") - size))
        return F.transform(F.filter(F.coalesce(starts, F.array().cast("array<int>")), counts), stretch)

    return F.concat(*[of_size(size) for size in range(1, window + 1)])


def _repeated(rows: DataFrame, keys: list[str], at: str) -> DataFrame:
    """The rows whose ``keys`` stand at more than one place, with the ``first`` of these places.

    Every key is dealt over ``PARTS`` groups on the way to its first place and back, so that no task gets all
    rows of a frequent one.
    """
    place = F.struct("doc_id", "row", F.col(at).alias("at"))
    parts = rows.groupBy(*keys, "part").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    wholes = parts.groupBy(*keys).agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first != last")
    return rows.join(parts.select(*keys, "part").join(wholes.drop("last"), keys), [*keys, "part"])


def _edges(cut: Column) -> tuple[Column, Column]:
    """The runs in an ascending list of line numbers: ``begins`` (the first line of each, then one beyond any text) and
    ``ends`` (0, then the line after each)."""
    begins = F.filter(cut, lambda x, i: F.coalesce(F.get(cut, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(cut, lambda x, i: F.coalesce(F.get(cut, i + 1) != x + 1, F.lit(True)))
    last = F.array(F.lit(2**31 - 1))
    return F.concat(begins, last).alias("begins"), F.concat(F.array(F.lit(0)), F.transform(ends, lambda x: x + 1)).alias("ends")


def drop_repeated_lines(docs: DataFrame, window: int = 3, long_words: int = 20) -> DataFrame:
    """Cut repeated runs of lines out of ``docs`` (doc_id, text).

    A line goes when it lies in a run of ``window`` lines, or of ``long_words`` words, that an earlier place has
    too. Earlier means a smaller doc_id, or the same text further up; null ids come first. One copy of every line
    stays. Returns one row per input row: doc_id, lines, removed (numbers of lines) and text without them. Lines
    end at a line feed. A null text stays null and has no lines; repeated rows lose all their runs but one copy.
    Lines count as equal when two 64-bit hashes are.
    """
    scratch = Scratch(docs.sparkSession)
    numbered = number_rows(docs, scratch)
    lines = F.split("text", "\n")
    stretches = scratch.save(
        numbered.select(F.col(ROW).alias("row"), "doc.doc_id", "doc.text")
        .where("text is not null")
        .select(
            "row",
            "doc_id",
            F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"),
            F.transform(lines, lambda x: F.xxhash64(F.lit(1), x)).alias("checks"),
            F.transform(lines, lambda x: F.regexp_count(x, F.lit(WORD))).alias("words"),
        )
        .select("row", "doc_id", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int").alias("part"), F.inline(_stretches(window, long_words))),
        "stretches",
    )
    matched = scratch.save(_repeated(stretches, ["print"], "print_at").drop("first", "print_at"), "matched")
    repeated = (
        _repeated(matched, ["print", "size", "check"], "at")
        .where("row != first.row or at != first.at")
        .select("row", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at"))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("at")).alias("cut"))
        .select(F.col("row").alias(ROW), F.size("cut").alias("removed"), *_edges(F.col("cut")))
    )
    cuts = scratch.save(repeated, "cuts")
    scratch.keep(cuts, numbered)
    # What stays lies between the end of one run and the beginning of the next.
    gap = F.transform("ends", lambda end, i: F.slice(lines, end + 1, F.get("begins", i) - end))
    # Texts that lose nothing need no shuffle.
    marked = mark_listed(numbered.select(ROW, "doc.doc_id", "doc.text"), cuts, ROW)
    cut = marked.where("listed").join(cuts, ROW, "left")
    return cut.unionByName(marked.where("not listed"), allowMissingColumns=True).select(
        "doc_id",
        F.coalesce(F.when(F.col("text").isNotNull(), F.size(lines)), F.lit(0)).alias("lines"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(F.flatten(gap), "\n")).alias("text"),
    )


def drop_repeated_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the runs of lines that an earlier one has."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))
