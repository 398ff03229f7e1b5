"""Latest version per key, cascading deletes and foreign-key checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that is greatest by ``order_by``; exact copies collapse.

    Implemented as an aggregate (``max_by`` of the whole row), so each task pre-reduces its
    rows before the shuffle and a key with very many versions never lands in one task whole.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_by])
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_row"))
    return agg.select(*keys, *[F.col("_row")[c].alias(c) for c in payload])


def delete_cascade(parent: DataFrame, children: dict[str, DataFrame], doomed: DataFrame, key: str):
    """Remove the ``doomed`` parent keys from the parent and from every child table."""
    gone = doomed.select(key).where(F.col(key).isNotNull()).distinct()
    return (
        parent.join(gone, key, "left_anti"),
        {name: child.join(gone, key, "left_anti") for name, child in children.items()},
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row has (a foreign-key check)."""
    return child.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti")
