"""Deal documents into shards of nearly equal size.

Documents stand in one global order, which is cut where the running sum of bytes reaches equal targets. No task sees
more than a range of that order: each range sums its own rows, and the totals of the earlier ranges say where it
starts. The order follows a hash of the text, so that every shard is a random sample of the corpus, copies of a text
stand next to each other, and the shards don't depend on how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch
from quarry.sources.tables import read_table

#: Bytes that a document takes besides its text.
OVERHEAD = 16
#: Copies of a text stay together up to this part of a shard.
TOGETHER = 100


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``shards`` contiguous shards.

    Returns one row per input row: doc_id, size (UTF-8 bytes of the text and ``OVERHEAD``), text_crc32, shard (from 0)
    and slot, its place in the shard. A null text has no bytes and the CRC-32 of the empty one. Sizes of shards differ
    by about a document; only a document larger than a shard leaves others short. Copies of a text share a shard,
    unless they take more than a hundredth of one or stand where two ranges meet. Repeated rows are placed each on
    their own.
    """
    if shards < 1:
        raise ValueError(f"shards must be positive, not {shards}")
    scratch = Scratch(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = scratch.save(
        docs.select(
            F.xxhash64(text).alias("place"),
            "doc_id",
            (F.octet_length(text) + F.lit(OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    order = ["place", "text_crc32", "doc_id", "row"]
    ranged = scratch.save(sized.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    scratch.drop(sized)

    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    starts = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).select(
        "range",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
    )
    total = ranged.agg(F.sum("size")).first()[0] or 1
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    copies = Window.partitionBy("range", "place", "text_crc32")
    placed = (
        ranged.withColumn("after", F.sum("size").over(within))
        .withColumn("nth", F.row_number().over(within))
        .withColumn("copies", F.sum("size").over(copies))
        .withColumn("copies_after", F.max("after").over(copies))
        .join(F.broadcast(starts), "range")
    )
    # A document, or a small group of copies, goes where its middle lies.
    together = F.col("copies") * (shards * TOGETHER) <= F.lit(total)
    twice = F.when(together, 2 * F.col("copies_after") - F.col("copies")).otherwise(2 * F.col("after") - F.col("size"))
    middle = (2 * F.col("bytes_before") + twice).cast("decimal(38,0)")
    placed = scratch.save(
        placed.withColumn("middle", middle).select(
            "doc_id",
            "size",
            "text_crc32",
            F.expr(f"middle * {shards} div {2 * total}").cast("int").alias("shard"),
            (F.col("rows_before") + F.col("nth") - 1).alias("nth"),
        ),
        "placed",
    )
    scratch.drop(ranged)
    firsts = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - F.col("first")).alias("slot")
    )


def assign_shards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and place of every document; shards hold nearly equal numbers of bytes."""
    placed = assign_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
