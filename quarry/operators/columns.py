"""Column selection, renaming, filtering, previews and reject splitting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import col_ref


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep the named columns, in the given order (names such as ``#chr`` are quoted)."""
    return df.select(*[col_ref(c) for c in cols])


def select_by_suffix(df: DataFrame, suffix: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus every column whose name ends in ``suffix``."""
    return select_columns(df, list(keep) + [c for c in df.columns if c.endswith(suffix) and c not in keep])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. CSV headers with spaces to plain names."""
    return df.withColumnsRenamed(dict(mapping))


def filter_value(df: DataFrame, col: str, value, negate: bool = False) -> DataFrame:
    """Rows where ``col`` equals (or, with ``negate``, differs from) ``value``; NULL passes neither."""
    cond = col_ref(col) == F.lit(value)
    return df.where(~cond if negate else cond)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order_by`` for a repeatable answer (planned as a top-k)."""
    return (df.orderBy(*[col_ref(c) for c in order_by]) if order_by else df).limit(n)


def split_rejects(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (good, rejected) by ordered ``(reason, failing condition)`` rules.

    A rejected row carries ``reason``: the first rule it fails.  Every input row lands in
    exactly one of the two outputs; a NULL condition counts as passing.
    """
    reason = F.lit(None).cast("string")
    for name, failing in reversed(list(rules)):
        reason = F.when(F.coalesce(failing, F.lit(False)), F.lit(name)).otherwise(reason)
    tagged = df.withColumn("reason", reason)
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())
