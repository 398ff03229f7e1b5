"""Column profiles computed in one pass over a table.

The profiled columns are unpivoted into (column, cell) rows and aggregated per column.  The
few expressions per column then compile to one small aggregate that every task combines
map-side, so each task ships one row per column to the shuffle and the result is as long as
the table is wide, never as long as the table.  (One aggregate with a few expressions for
every column gives the same answer, but its generated code grows with the width and takes
longer to compile than a small table takes to scan.)
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import col_ref


def _cells(position: int, name: str, cell: Column) -> Column:
    return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"), cell.alias("cell"))


def _per_column(
    df: DataFrame,
    cols: Sequence[str],
    value: Callable[[Column], Column],
    stats: dict[str, Callable[[Column], Column]],
) -> DataFrame:
    """One row per column of ``cols`` (in their order): ``column_name`` and each of ``stats``
    applied to ``value(cell)`` over the column's cells.  The columns are unpivoted into one
    ``cell`` column, so they must share a type (or one that Spark can widen them to)."""
    cols = list(cols)
    long = df.select(F.inline(F.array(*[_cells(i, c, col_ref(c)) for i, c in enumerate(cols)])))
    # One NULL cell per column, so that every column gets its row even when the table is empty;
    # a NULL cell changes none of the statistics.
    cell_type = long.schema["cell"].dataType
    empty = df.sparkSession.range(1).select(
        F.inline(F.array(*[_cells(i, c, F.lit(None).cast(cell_type)) for i, c in enumerate(cols)]))
    )
    values = long.unionByName(empty).select("position", "column_name", value(F.col("cell")).alias("_v"))
    return (
        values.groupBy("position", "column_name")
        .agg(*[fn(F.col("_v")).alias(name) for name, fn in stats.items()])
        .orderBy("position")
        .drop("position")
    )


def describe_columns(df: DataFrame, cols: Sequence[str], value: Callable[[Column], Column]) -> DataFrame:
    """Per column: n, mean, sample stddev (NULL if n < 2), min and max of ``value(cell)``."""
    return _per_column(
        df,
        cols,
        value,
        {"n": F.count, "mean": F.avg, "stddev": F.stddev_samp, "min": F.min, "max": F.max},
    )


def count_matching(df: DataFrame, cols: Sequence[str], predicate: Callable[[Column], Column], out: str) -> DataFrame:
    """Per column: the number of cells for which ``predicate(cell)`` is true (zeros kept)."""
    return _per_column(df, cols, lambda c: F.coalesce(predicate(c), F.lit(False)), {out: F.count_if})


def profile_texts(df: DataFrame, cols: Sequence[str], is_missing: Callable[[Column], Column], number: Callable[[Column], Column]) -> DataFrame:
    """Per text column: missing cells; how many present ones are a ``number``, and their range; and about how many
    different texts the present ones hold (HyperLogLog++, standard error 1%). Columns of an empty table count 0."""
    cols = list(cols)
    cells = df.select(F.inline(F.array(*[_cells(i, c, col_ref(c)) for i, c in enumerate(cols)])))
    missing = F.coalesce(is_missing(F.col("cell")), F.lit(True))
    stats = (
        cells.select("position", missing.alias("gone"), F.when(~missing, F.col("cell")).alias("text"))
        .select("position", "gone", "text", number(F.col("text")).alias("value"))
        .groupBy("position")
        .agg(
            F.count_if("gone").alias("missing"),
            F.count("value").alias("numbers"),
            F.min("value").alias("min_number"),
            F.max("value").alias("max_number"),
            F.approx_count_distinct("text", 0.01).alias("distinct_values"),
        )
    )
    named = df.sparkSession.createDataFrame(list(enumerate(cols)), "position int, column_name string")
    return named.join(stats, "position", "left").drop("position").na.fill(0, ["missing", "numbers", "distinct_values"])


def missing_counts(df: DataFrame, cols: Sequence[str], sentinel: str = ".") -> DataFrame:
    """Per column: cells exactly equal to the sentinel (NULL and '.;.' do not count)."""
    return count_matching(df, cols, lambda c: c == sentinel, "missing_count")


def silent_columns(df: DataFrame, cols: Sequence[str], holds_value: Callable[[Column], Column]) -> DataFrame:
    """Columns in which no cell holds a value according to ``holds_value``."""
    counts = count_matching(df, cols, holds_value, "_values")
    return counts.where(F.col("_values") == 0).select("column_name")
