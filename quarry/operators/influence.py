"""Influence of the nodes of a large weighted network, by repeated rounds over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import assign_ids
from quarry.session import checkpoint_root

#: Links of one node that a task handles together; a node with more has them dealt over several tasks.
LINKS_PER_PIECE = 100_000


def influence(pairs: DataFrame, damping: float = 0.85, tolerance: float = 5e-4, max_rounds: int = 200) -> DataFrame:
    """Influence of every node of ``pairs`` (a, b, weight: each undirected link once, a != b, weight > 0).

    A node passes ``damping`` of its influence on over its links, in proportion to their weights, and all nodes share
    the rest equally: r = (1 - damping) / N + damping * (what r's neighbours pass on). Returns node, links and
    influence; the influences sum to 1, and each is within ``tolerance`` (relative) of the one exact solution.

    Links go both ways, so the eigenvalues of a round are real and lie within ±damping. Chebyshev's weights for the
    last two rounds therefore apply, which need about a third of the rounds of plain repetition. A change that a round
    still makes, measured against each node's share of all weight, bounds the remaining error by 1 / (1 - damping)
    times itself; that ends the rounds. Each one is checkpointed, so a lost executor costs a reread.
    """
    spark = pairs.sparkSession
    checkpoint_root(spark)
    both = pairs.select("a", "b", "weight").union(pairs.select("b", "a", "weight")).checkpoint()
    sums = both.groupBy(F.col("b").alias("node")).agg(F.count(F.lit(1)).alias("links"), F.sum("weight").cast("double").alias("weight"))
    nodes = assign_ids(sums, ["node"]).withColumn("pieces", F.ceil(F.col("links") / LINKS_PER_PIECE).cast("int")).checkpoint()
    n, total = nodes.agg(F.count(F.lit(1)), F.sum("weight")).first()
    if not n:
        return nodes.select("node", "links", F.lit(0.0).alias("influence"))
    giver = nodes.select(F.col("node").alias("b"), F.col("id").alias("giver"), F.col("weight").alias("all"), "pieces")
    taker = nodes.select(F.col("node").alias("a"), F.col("id").alias("taker"))
    links = both.join(giver, "b").join(taker, "a").select(
        "giver", "taker", F.pmod("taker", "pieces").cast("int").alias("piece"), (F.col("weight") / F.col("all")).alias("part")
    )
    links = links.checkpoint()

    share = F.col("weight") / F.lit(total)
    # Alone, the links would leave each node with its share of all weight: a good start.
    state = nodes.select("id", "pieces", share.alias("share"), share.alias("now"), F.lit(0.0).alias("before"))
    omega = 1.0
    for k in range(max_rounds):
        given = (
            state.select(F.col("id").alias("giver"), "now", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece"))
            .join(links, ["giver", "piece"])
            .groupBy(F.col("taker").alias("id"))
            .agg(F.sum(F.col("now") * F.col("part")).alias("given"))
        )
        passed = F.lit((1 - damping) / n) + damping * F.col("given")
        stepped = state.join(given, "id").withColumn("next", passed).checkpoint()
        change, least = stepped.agg(F.max(F.abs(F.col("next") - F.col("now")) / F.col("share")), F.min(F.col("next") / F.col("share"))).first()
        if least > 0 and change / (1 - damping) <= tolerance * least:
            break
        omega = 1.0 if k == 0 else 1 / (1 - damping**2 / 2) if k == 1 else 1 / (1 - damping**2 * omega / 4)
        mixed = F.lit(omega) * (F.col("next") - F.col("before")) + F.col("before")
        state = stepped.select("id", "pieces", "share", mixed.alias("mixed"), "now").select(
            "id", "pieces", "share", F.col("mixed").alias("now"), F.col("now").alias("before")
        )
    else:
        raise RuntimeError(f"influences did not settle within {max_rounds} rounds")
    return nodes.join(stepped.select("id", "next"), "id").select("node", "links", F.col("next").alias("influence"))
