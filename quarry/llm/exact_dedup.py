"""Exact duplicates by a tree merge of sorted digest runs.

Every document hangs under one of ``FAN_IN ** LEVELS`` leaves. A run holds one entry per digest: the
document that stays so far and the number of copies. In each round, ``FAN_IN`` neighbouring runs exchange
their entries by digest and merge, until one run is left. The outcome then goes down the same tree.
Both ways, a text with a third of all rows is dealt over all nodes of a level instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import ROW, Scratch, leave_out, number_rows
from quarry.sources.tables import read_table

FAN_IN, LEVELS = 16, 3


def find_copies(docs: DataFrame, keep: str = "largest", row: str | None = None, scratch: Scratch | None = None) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal without any change.

    Returns one row per input row: row (a number of its own), doc_id, keep_id, group_size, kept and
    text_sha256. Of equal texts the row with the ``keep`` ("largest" or "smallest") doc_id stays; among
    rows that share that doc_id just one does. A null text counts as empty, and a null doc_id gives way to
    any other. Texts are equal when their SHA-256 digests and their lengths in bytes are. ``row`` names a
    column that already numbers the rows.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be largest or smallest, not {keep!r}")
    scratch = scratch or Scratch(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = scratch.save(
        docs.select(
            (F.col(row) if row else F.monotonically_increasing_id()).alias("row"),
            "doc_id",
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("bytes"),
        ).withColumn("node", F.pmod(F.xxhash64("row"), F.lit(FAN_IN**LEVELS)).cast("int")),
        "digests",
    )
    best, last = (F.max, F.col("doc_id").isNotNull()) if keep == "largest" else (F.min, F.col("doc_id").isNull())
    key = ["digest", "bytes", "node"]
    runs = [
        scratch.save(
            rows.withColumn("stays", F.struct(last.alias("rank"), "doc_id", "row"))
            .groupBy(key)
            .agg(best("stays").alias("stays"), F.count(F.lit(1)).alias("copies")),
            "run",
        )
    ]
    up = F.expr(f"node div {FAN_IN}").cast("int")
    for _ in range(LEVELS):
        merged = (
            runs[-1].withColumn("node", up).groupBy(key).agg(best("stays").alias("stays"), F.sum("copies").alias("copies"))
        )
        runs.append(scratch.save(merged, "run"))
    outcome = runs.pop()
    while runs:
        below = runs.pop().select("digest", "bytes", "node", up.alias("parent"))
        above = outcome.withColumnRenamed("node", "parent")
        outcome = below.join(above, ["digest", "bytes", "parent"]).drop("parent")
    return rows.join(outcome, key).select(
        "row",
        "doc_id",
        F.col("stays.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Return ``docs`` with one row of each group of equal texts, all columns unchanged."""
    scratch = Scratch(docs.sparkSession)
    numbered = number_rows(docs, scratch)
    found = find_copies(numbered.select(ROW, "doc.doc_id", "doc.text"), keep, ROW, scratch)
    return leave_out(numbered, found.where("not kept"), scratch)


def find_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return find_copies(read_table(spark, folder, "documents")).drop("row")
