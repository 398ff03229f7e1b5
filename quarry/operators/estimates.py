"""Estimate missing numbers from the other numbers of the same row."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import col_ref
from quarry.operators.correlation import correlations

#: Smallest eigenvalue allowed in the matrix of correlations: pairs known on different rows can contradict each other.
FLOOR = 0.05


def consistent(matrix: np.ndarray) -> np.ndarray:
    """The closest usable matrix of correlations: eigenvalues of at least ``FLOOR``, ones on the diagonal."""
    values, vectors = np.linalg.eigh(matrix)
    matrix = (vectors * np.maximum(values, FLOOR)) @ vectors.T
    scale = np.sqrt(np.diag(matrix))
    return matrix / scale / scale[:, None]


def expected(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """For rows ``x`` (NaN where unknown), what each number should be, given the row's known ones."""
    known = np.isfinite(x) & (deviation > 0)
    z = np.where(known, (x - mean) / np.where(deviation > 0, deviation, 1), 0)
    both = known[:, :, None] & known[:, None, :]
    # Unknown numbers get an equation of their own, with the solution 0.
    system = np.where(both, matrix, 0) + np.eye(len(mean)) * ~known[:, :, None]
    return mean + deviation * (np.linalg.solve(system, z[:, :, None])[:, :, 0] @ matrix)


def with_estimates(df: DataFrame, cols: Sequence[str], hidden: Column | None = None, out: str = "estimates") -> DataFrame:
    """Add ``out``: for each of the numeric columns ``cols`` in turn, its expected value given the row's other numbers.

    The expectation is that of a joint normal distribution with the table's means, deviations and correlations, so
    strongly related columns count most and columns that say the same count once. Estimates stay between the
    column's smallest and largest known value; a column without any known value has null. ``hidden`` is the position in
    ``cols`` of a number that this row's estimates and the statistics must not use, or null. Infinite numbers count as
    unknown. The statistics are a few numbers per pair of columns, whatever the table's size.
    """
    cols = list(cols)
    hidden = F.lit(None).cast("int") if hidden is None else hidden
    seen = [F.when((F.abs(col_ref(c)) < float("inf")) & ~hidden.eqNullSafe(F.lit(i)), col_ref(c)).alias(f"c{i:04d}") for i, c in enumerate(cols)]
    numbers, names = df.select(*seen), [f"c{i:04d}" for i in range(len(cols))]
    facts = numbers.agg(*[F.array(F.avg(c), F.stddev_pop(c), F.min(c), F.max(c)).alias(c) for c in names]).first()
    mean, deviation, least, most = np.array([[np.nan if v is None else v for v in facts[c]] for c in names], float).reshape(-1, 4).T
    matrix = np.eye(len(cols))
    for pair in correlations(numbers, names).collect():  # one row per pair of columns
        i, j = int(pair.column_a[1:]), int(pair.column_b[1:])
        matrix[i, j] = matrix[j, i] = pair.correlation or 0
    matrix = consistent(matrix)
    some = np.isfinite(mean)
    mean, deviation = np.where(some, mean, 0), np.where(some, deviation, 0)

    @F.pandas_udf("array<double>")
    def estimate(rows: pd.Series) -> pd.Series:
        if rows.empty:
            return rows
        x = np.clip(expected(np.stack(rows.to_list()).astype(float), mean, deviation, matrix), least, most)
        return pd.Series([[v if k else None for v, k in zip(row, some, strict=True)] for row in x.tolist()])

    return df.withColumn(out, estimate(F.array(*seen)))
