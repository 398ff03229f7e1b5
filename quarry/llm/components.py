"""Connected components of a graph that is far larger than one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Return (node, component) for every node of ``links`` (a, b: integers), component being the smallest
    node that links reach.

    Two steps take turns until nothing changes: each node hands its larger neighbours, then its smaller
    ones, over to the smallest it knows. The links never become more, and every round roughly halves the
    length of paths. Each round is written to the shared scratch folder.
    """
    larger = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = scratch.save(larger, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        handed = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("least"))
        pairs = handed.join(least, "a").select(F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("e"))
        after = pairs.select("e.a", F.col("e.least").alias("b")).where("a > b").distinct()
        old, before, edges = edges, state, scratch.save(after, "edges")
        scratch.drop(old)
