"""Parent and child tables: exploding lists into child rows and nesting them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_children(records: DataFrame, key: str, array_col: str, value_name: str) -> DataFrame:
    """One child row per list element: (key, pos from 0, value); repeats kept."""
    return records.select(key, F.posexplode(array_col).alias("pos", value_name))


def nest_children(
    parent: DataFrame, children: DataFrame, key: str, pos_col: str, value_col: str, out: str
) -> DataFrame:
    """Add ``out``: each parent's child values ordered by ``pos_col`` ([] when it has none).

    Children are collapsed to one list per key before the join, so a parent row is never
    multiplied by its child count.
    """
    lists = children.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("p"), F.col(value_col).alias("v")))).alias("_kids")
    )
    empty = F.array().cast(f"array<{children.schema[value_col].dataType.simpleString()}>")
    return parent.join(lists, key, "left").select(
        *[F.col(c) for c in parent.columns],
        F.coalesce(F.transform("_kids", lambda k: k["v"]), empty).alias(out),
    )
