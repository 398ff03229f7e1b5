"""Positions and generated keys without a single global window.

A window with no partition key runs in one task.  These operators instead number rows inside
bounded pieces (a file split, a range partition) and add the count of all earlier pieces,
which is a small table with one row per piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_file_order(
    df: DataFrame,
    file_col: str = "file_path",
    split_col: str = "split_start",
    order_col: str = "chunk_id",
    out: str = "pos",
) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its file, in file order.

    ``split_col`` is the byte offset of the input split a row was read from and ``order_col``
    increases with the row's position inside that split (``monotonically_increasing_id`` at
    the scan).  Rows are numbered within each split, and each split is offset by the rows of
    the earlier splits of the same file, so no task ever holds a whole large file.
    """
    piece = Window.partitionBy(file_col, split_col).orderBy(order_col)
    local = df.withColumn("_local_pos", F.row_number().over(piece))
    sizes = local.groupBy(file_col, split_col).agg(F.count(F.lit(1)).alias("_piece_rows"))
    earlier = Window.partitionBy(file_col).orderBy(split_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        file_col, split_col, F.coalesce(F.sum("_piece_rows").over(earlier), F.lit(0)).alias("_offset")
    )
    return (
        local.join(offsets, [file_col, split_col])
        .withColumn(out, (F.col("_offset") + F.col("_local_pos")).cast("int"))
        .drop("_offset", "_local_pos")
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[str],
    out: str = "id",
    start: int = 1,
    pieces: int | None = None,
) -> DataFrame:
    """Add ``out``: consecutive integers from ``start`` in ascending ``order_by`` order.

    Rows are range-partitioned on the ordering columns, numbered inside each range, and
    offset by the row counts of the earlier ranges.  The ranged frame is checkpointed so both
    passes see the same rows, and a hot key cannot pile up in one task because the range
    bounds include every ordering column.
    """
    order_by = list(order_by)
    spark = df.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_by)
        .withColumn("_piece", F.spark_partition_id())
    )
    from quarry.session import checkpoint_root

    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_piece").orderBy(*order_by))
    )
    sizes = ranged.groupBy("_piece").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition: a bounded table, safe to send to every task.
    offsets = sizes.select("_piece", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(F.broadcast(offsets), "_piece")
        .withColumn(out, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
        .drop("_piece", "_local", "_offset")
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    out: str = "total",
    pieces: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over a row and all before it in its ``group_by`` group, in ascending
    ``order_by`` order, without putting a whole group into one task.

    Rows are range-partitioned on group and order columns together, so one very large group
    is spread over several tasks; totals run inside each (task, group) piece, and the
    per-piece sums (a table of at most pieces + groups rows) give each piece its offset.
    """
    group_by, order_by = list(group_by), list(order_by)
    spark = df.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from quarry.session import checkpoint_root

    checkpoint_root(spark)
    value = F.col(value) if isinstance(value, str) else value
    ranged = df.repartitionByRange(n, *group_by, *order_by).withColumn("_piece", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    so_far = Window.partitionBy(*group_by, "_piece").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(so_far))
    sums = ranged.groupBy(*group_by, "_piece").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*group_by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group_by, "_piece", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, [*group_by, "_piece"])
        .withColumn(out, F.col("_offset") + F.col("_local"))
        .drop("_piece", "_local", "_offset")
    )


def number_within(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    out: str = "rank",
    start: int = 1,
    pieces: int | None = None,
) -> DataFrame:
    """Add ``out``: each row's position (from ``start``) within its ``group_by`` group, in
    ascending ``order_by`` order, without putting a whole group into one task."""
    placed = running_total(df, group_by, order_by, F.lit(1), out, pieces)
    return placed.withColumn(out, (F.col(out) + F.lit(start - 1)).cast("bigint"))


def with_previous(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], value: str, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row just before, within the ``group_by`` group in ascending ``order_by`` order.

    It is null for a group's first row. Rows are range-partitioned on group and order columns together, so a very
    large group is spread over several tasks. Only the first row of a task can have its predecessor elsewhere: it is
    the last row of the task before, and those are one row per task, small enough to send to all. Groups with a null
    key are not continued from one task to the next.
    """
    from quarry.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    keys, spark = [*group_by, *order_by], df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    wrapped = F.struct(F.col(value).alias("value"))  # a null value still counts as a row
    within = ranged.withColumn("_near", F.lag(wrapped).over(Window.partitionBy(*group_by, "_piece").orderBy(*order_by)))
    last = ranged.groupBy("_piece").agg(F.max_by(F.struct(*group_by, wrapped.alias("_far")), F.struct(*keys)).alias("_last"))
    before = last.select("_piece", F.lag("_last").over(Window.orderBy("_piece")).alias("_last")).select("_piece", "_last.*")
    joined = within.join(F.broadcast(before), [*group_by, "_piece"], "left")
    return joined.select(*df.columns, F.coalesce("_near", "_far")["value"].alias(out))
