"""Correlations of all pairs of many columns in one pass."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import col_ref

#: Moments of a pair (i, j) over the rows where both hold a number: how many, the sums of i's values and of its squared
#: deviations, the sum of the products of both deviations, and i's smallest and largest value.
_NAMES = ("n", "mean", "square", "product", "least", "most")


def _moments(x: np.ndarray) -> np.ndarray:
    """The moments of every pair of columns of ``x`` (rows by columns, NaN where missing): 6 matrices."""
    has = np.isfinite(x)
    count = has.sum(axis=0)
    centre = np.where(has, x, 0).sum(axis=0) / np.maximum(1, count)
    d, m = np.where(has, x - centre, 0), has.astype(float)  # deviations are small, whatever the columns' level
    n, s = m.T @ m, d.T @ m
    shift = s / np.maximum(1, n)
    square, product = (d * d).T @ m - s * shift, d.T @ d - s * shift.T
    least, most = (np.empty_like(n) for _ in range(2))
    for j in range(x.shape[1]):
        both = has[:, [j]] & has
        least[:, j], most[:, j] = np.where(both, x, np.inf).min(axis=0), np.where(both, x, -np.inf).max(axis=0)
    return np.stack([n, centre[:, None] + shift, square, product, least, most])


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Moments of two sets of rows together, by the differences of their means."""
    n = a[0] + b[0]
    step, weight = b[1] - a[1], a[0] * b[0] / np.maximum(1, n)
    mean = a[1] + step * b[0] / np.maximum(1, n)
    return np.stack([n, mean, a[2] + b[2] + step**2 * weight, a[3] + b[3] + step * step.T * weight, np.minimum(a[4], b[4]), np.maximum(a[5], b[5])])


def correlations(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson's coefficient of each pair of the numeric columns ``cols``.

    Returns column_a, column_b (in code point order), n (rows where both hold finite numbers) and correlation, null
    where n is below 2 or one column is constant. A task keeps the moments of the pairs and sends them once, so the
    shuffle has a row per task and pair; moments are merged by their means, which is exact for columns at any level.
    """
    cols = sorted(cols)
    pairs = list(itertools.combinations(range(len(cols)), 2))
    if not pairs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, n long, correlation double")
    a, b = np.array(pairs).T
    fields = [f"{side}_{name}" for side in "ab" for name in _NAMES]

    def summed(batches):
        whole = None
        for batch in batches:
            if batch.num_rows:
                x = np.column_stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in batch.columns])
                new = _moments(x)
                whole = new if whole is None else _merge(whole, new)
        if whole is not None:
            columns = [pa.array(np.arange(len(pairs)), pa.int64()), *map(pa.array, (*whole[:, a, b], *whole[:, b, a]))]
            yield pa.RecordBatch.from_arrays(columns, names=["pair", *fields])

    numbers = df.select(*[col_ref(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    parts = numbers.mapInArrow(summed, ", ".join(["pair long", *(f"{f} double" for f in fields)])).where("a_n > 0")
    from quarry.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    parts = parts.checkpoint()
    means = parts.groupBy("pair").agg(*[(F.sum(F.col("a_n") * F.col(f"{s}_mean")) / F.sum("a_n")).alias(f"{s}_all") for s in "ab"])
    da, db = (F.col(f"{s}_mean") - F.col(f"{s}_all") for s in "ab")
    joined = parts.join(F.broadcast(means), "pair")  # one row per pair of columns
    total = joined.groupBy("pair").agg(
        F.sum("a_n").cast("long").alias("n"),
        F.sum(F.col("a_square") + F.col("a_n") * da * da).alias("aa"),
        F.sum(F.col("b_square") + F.col("a_n") * db * db).alias("bb"),
        F.sum(F.col("a_product") + F.col("a_n") * da * db).alias("ab"),
        ((F.min("a_least") < F.max("a_most")) & (F.min("b_least") < F.max("b_most"))).alias("varies"),
    )
    named = df.sparkSession.createDataFrame([(k, cols[i], cols[j]) for k, (i, j) in enumerate(pairs)], "pair long, column_a string, column_b string")
    value = F.col("ab") / F.sqrt("aa") / F.sqrt("bb")
    return named.join(total, "pair", "left").select(
        "column_a",
        "column_b",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when(F.col("varies") & (F.col("aa") > 0) & (F.col("bb") > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))).alias("correlation"),
    )
