"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

The targets of all sources lie end to end on one axis, which is cut into blocks of equal length. The
van der Corput sequence visits the blocks: any stretch of the schedule holds each source in nearly its
share. The slots of a source, ranked in schedule order, take the next blocks of that source's shuffled
documents, starting over when they run out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import ROW, Scratch, number_rows
from quarry.llm.totals import running_total
from quarry.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks that one task lists when a source's share of the schedule is spelled out.
SLOTS_PER_CHUNK = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, scratch: Scratch, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, dealt by ``weight``, at most ``max_repeats`` times a
    source's ``source_size``; what a capped source can't take is dealt again among the others.

    All uncapped sources end at the same level of words per unit of weight. Each step computes that level
    from two sums; it only rises, and it is final once no further source is capped.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        n, used, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if n == capped or not weight:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        level, capped = (share * total - used) / weight, n


def mix_schedule(
    rows: DataFrame, sources: DataFrame, scratch: Scratch, block_words: int = 1024
) -> DataFrame:
    """Return the mix as (slot, source_no, pass, row, first_word, words): in ``slot`` order, which words of
    which document the mix takes, and in which pass over the source.

    ``rows`` has (row, source_no, size, draw: decides the order in which documents are taken), ``sources`` (source_no, source_size, target), with no nulls.
    Documents without words and sources with a target under one word take no part.
    """
    width = F.lit(int(block_words))
    planned = sources.select("source_no", "source_size", F.floor("target").alias("quota")).where("quota > 0")
    placed = scratch.save(running_total(planned, scratch, "quota", ["source_no"], "begin"), "quotas")
    last = placed.agg(F.max(F.col("begin") + F.col("quota"))).first()[0] or 0
    bits = max(1, ((last + block_words - 1) // block_words - 1).bit_length())

    cells = (
        placed.withColumn("end", F.col("begin") + F.col("quota"))
        .withColumn("first_cell", F.expr(f"begin div {block_words}"))
        .withColumn("last_cell", F.expr(f"(end - 1) div {block_words}"))
        .withColumn("chunk", F.explode(F.expr(f"sequence(first_cell div {SLOTS_PER_CHUNK}, last_cell div {SLOTS_PER_CHUNK})")))
        .repartition("source_no", "chunk")
        .withColumn(
            "cell",
            F.explode(
                F.sequence(
                    F.greatest("first_cell", F.col("chunk") * SLOTS_PER_CHUNK),
                    F.least("last_cell", (F.col("chunk") + 1) * SLOTS_PER_CHUNK - 1),
                )
            ),
        )
    )
    # The van der Corput sequence in base 2 reaches cell c at the step whose bits are those of c reversed.
    slot = F.conv(F.reverse(F.lpad(F.bin("cell"), bits, "0")), 2, 10).cast("long")
    slots = cells.select(
        "source_no",
        "source_size",
        slot.alias("slot"),
        (F.least("end", (F.col("cell") + 1) * width) - F.greatest("begin", F.col("cell") * width)).alias("slot_words"),
    )
    taken = (
        running_total(scratch.save(slots, "slots"), scratch, "slot_words", ["slot"], "from", ["source_no"])
        .withColumn("to", F.col("from") + F.col("slot_words"))
        .withColumn("pass", F.explode(F.expr("sequence(`from` div source_size, (`to` - 1) div source_size)")))
        .withColumn("lo", F.greatest("from", F.col("pass") * F.col("source_size")) - F.col("pass") * F.col("source_size"))
        .withColumn("hi", F.least("to", (F.col("pass") + 1) * F.col("source_size")) - F.col("pass") * F.col("source_size"))
        .withColumn("block", F.explode(F.expr(f"sequence(lo div {block_words}, (hi - 1) div {block_words})")))
        .select("source_no", "block", "slot", "pass", "lo", "hi")
    )
    shuffled = rows.where("size > 0").select("row", "source_no", "size", "draw")
    documents = (
        running_total(shuffled, scratch, "size", ["draw", "row"], "doc_lo", ["source_no"])
        .withColumn("doc_hi", F.col("doc_lo") + F.col("size"))
        .withColumn("block", F.explode(F.expr(f"sequence(doc_lo div {block_words}, (doc_hi - 1) div {block_words})")))
        .select("source_no", "block", "row", "doc_lo", "doc_hi")
    )
    first = F.greatest("lo", "doc_lo", F.col("block") * width)
    after = F.least("hi", "doc_hi", (F.col("block") + 1) * width)
    return (
        taken.join(documents, ["source_no", "block"])
        .select("slot", "source_no", "pass", "row", (first - F.col("doc_lo")).alias("first_word"), (after - first).alias("words"))
        .where("words > 0")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3.0, 1.0, 2.0),
    share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 1024,
    seed: int = 7,
    row: str | None = None,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Say how much of each document a weighted mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Sources in code point order, null last, get
    ``weights`` in turn. Returns one row per input row: row (a number of its own), doc_id, size,
    source_size, target (its source's) and taken, all in words, and first_slot, the place in the schedule from which on
    the document is used. Documents are drawn by a hash of doc_id and text, so the mix doesn't depend on how the table
    is partitioned; repeated rows count each on their own. Documents without words get taken 0 and no slot, and an
    empty table gives an empty result. ``row`` names a column that already tells rows apart.
    """
    scratch = scratch or Scratch(docs.sparkSession)
    sized = scratch.save(
        docs.select(
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            "doc_id",
            F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed), "text").alias("draw"),
            F.col("source").isNull().alias("no_source"),
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            word_count(F.col("text")).alias("size"),
        ),
        "sizes",
    )
    named = sized.groupBy("no_source", "source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    numbered = running_total(named, scratch, "one", ["no_source", "source"], "source_no")
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    sources = scratch.save(numbered.withColumn("weight", weight), "sources")
    sources = scratch.save(source_targets(sources, scratch, share, max_repeats), "targets")
    rows = sized.join(sources, ["no_source", "source"]).select(
        "row", "doc_id", "source_no", "size", "source_size", "target", "draw"
    )
    rows = scratch.save(rows, "rows")
    mix = mix_schedule(rows, sources, scratch, block_words)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return rows.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """Return the documents of the mix with the columns of ``docs``: each as often as the mix takes it,
    rounded to whole documents, so that no text is cut.
    """
    scratch = Scratch(docs.sparkSession)
    numbered = number_rows(docs, scratch)
    taken = mix_sources(numbered.select(ROW, "doc.doc_id", "doc.text", "doc.source"), row=ROW, scratch=scratch, **options)
    repeats = taken.where("taken > 0").select(
        F.col("row").alias(ROW), F.round(F.col("taken") / F.col("size")).cast("int").alias("times")
    )
    repeats = scratch.save(repeats.where("times > 0"), "repeats")
    scratch.keep(repeats, numbered)
    return (
        numbered.join(repeats, ROW)
        .select("doc", F.explode(F.sequence(F.lit(1), F.col("times"))))
        .select("doc.*")
    )


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(read_table(spark, folder, "documents")).drop("row")
