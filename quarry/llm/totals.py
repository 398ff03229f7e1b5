"""Running totals over ordered rows without putting a group, or the table, into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch


def running_total(
    df: DataFrame, scratch: Scratch, value: str, order: Sequence[str], out: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all earlier rows of the same group, 0 for the first.

    Rows are range-partitioned on group and order together, so a large group covers many ranges. Each
    range sums its own rows; the totals of the earlier ranges (one row per range and group) are added.
    ``order`` must tell rows apart, and group columns must not be null.
    """
    keys = [*group, *order]
    ranged = scratch.save(df.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "ranged")
    within = Window.partitionBy("_range", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranged.groupBy("_range", *group)
        .agg(F.sum(value).alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
        .drop("_sum")
    )
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(totals, ["_range", *group])
        .withColumn(out, (F.col("_before") + F.col("_within")).cast("long"))
        .drop("_range", "_before", "_within")
    )
