"""Trapezoid integration as table work.

Each job row (a, b, n) asks for the trapezoid value

    h * (f(a)/2 + sum_{i=1}^{n-1} f(a + i*h) + f(b)/2),   h = (b - a) / n

with exactly n steps.  Interior points are cut into chunks of at most ``chunk`` points; the
chunks are spread over tasks (a job with 10^8 steps becomes about 1,500 chunks),
each chunk's points are generated and summed inside generated code, and the partial sums are
combined per job.  The integrand is any ``Column -> Column`` function, cosine by default.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

Integrand = Callable[[Column], Column]

DEFAULT_STEPS = 256
CHUNK = 1 << 16
# Step counts of the convergence sweep.
SWEEP_STEPS = [10, 100, 1000, 10_000, 100_000, 1_000_000]
# Adaptive doubling: first step count, relative tolerance and the step-count ceiling.
ADAPTIVE_START = 256
ADAPTIVE_TOLERANCE = 1e-10
ADAPTIVE_CEILING = 1 << 24


def _interior_sums(
    tasks: DataFrame, key: list[str], f: Integrand, first: str, last: str, x: Callable[[Column], Column], chunk: int
) -> DataFrame:
    """Sum f(x(i)) for i = first..last (inclusive) per ``key`` row of ``tasks``, in chunks.

    Returns every column of ``tasks`` plus ``interior`` (0.0 when the range is empty).  The
    aggregate over the points keeps nothing but the running sum per key; the other columns
    are joined back afterwards, one row per key on each side.
    """
    count = F.greatest(F.col(last) - F.col(first) + 1, F.lit(0))
    n_chunks = F.greatest(F.ceil(count / F.lit(chunk)).cast("bigint"), F.lit(1).cast("bigint"))
    chunks = tasks.select(*tasks.columns, F.explode(F.sequence(F.lit(0).cast("bigint"), n_chunks - 1)).alias("_chunk"))
    # Spread chunks over tasks before generating points, so one long job is many tasks.
    parts = int(tasks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(parts, *key, "_chunk")
    lo = F.col(first) + F.col("_chunk") * chunk
    hi = F.least(lo + chunk - 1, F.col(last))
    ids = F.when(hi >= lo, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))
    points = chunks.select(*tasks.columns, F.explode_outer(ids).alias("_i"))
    sums = points.groupBy(*key).agg(F.coalesce(F.sum(f(x(F.col("_i")))), F.lit(0.0)).alias("interior"))
    return tasks.join(sums, key)


def trapezoid(
    jobs: DataFrame,
    key: str | list[str] = "job_id",
    a: str = "a",
    b: str = "b",
    n: str = "n_used",
    f: Integrand = F.cos,
    chunk: int = CHUNK,
) -> DataFrame:
    """Add ``integral`` to each row: the trapezoid value with exactly ``n`` steps.

    NULL when a, b or n is NULL or n < 1; a = b gives 0; a > b gives the negative value.
    """
    key = [key] if isinstance(key, str) else list(key)
    cols = jobs.columns
    valid = F.col(a).isNotNull() & F.col(b).isNotNull() & F.col(n).isNotNull() & (F.col(n) >= 1)
    tasks = jobs.where(valid).select(
        *cols,
        ((F.col(b) - F.col(a)) / F.col(n)).alias("_h"),
        F.lit(1).cast("bigint").alias("_first"),
        (F.col(n).cast("bigint") - 1).alias("_last"),
    )
    sums = _interior_sums(tasks, key, f, "_first", "_last", lambda i: F.col(a) + i * F.col("_h"), chunk)
    value = sums.select(
        *cols, (F.col("_h") * (f(F.col(a)) / 2 + F.col("interior") + f(F.col(b)) / 2)).alias("integral")
    )
    rest = jobs.where(~valid).select(*cols, F.lit(None).cast("double").alias("integral"))
    return value.unionByName(rest)


def integrate(jobs: DataFrame, f: Integrand = F.cos, chunk: int = CHUNK) -> DataFrame:
    """job_id, n_used (NULL n means 256) and the trapezoid integral of each job."""
    with_n = jobs.select("job_id", "a", "b", F.coalesce(F.col("n"), F.lit(DEFAULT_STEPS)).cast("bigint").alias("n_used"))
    return trapezoid(with_n, f=f, chunk=chunk).select("job_id", "n_used", "integral")


def integration_error(jobs: DataFrame, f: Integrand = F.cos, antiderivative: Integrand = F.sin) -> DataFrame:
    """Absolute error against the exact integral F(b) - F(a), for jobs with a value."""
    with_n = jobs.select("job_id", "a", "b", F.coalesce(F.col("n"), F.lit(DEFAULT_STEPS)).cast("bigint").alias("n_used"))
    res = trapezoid(with_n, f=f).where(F.col("integral").isNotNull())
    exact = antiderivative(F.col("b")) - antiderivative(F.col("a"))
    return res.select("job_id", "integral", exact.alias("exact")).withColumn(
        "abs_error", F.abs(F.col("integral") - F.col("exact"))
    )


def convergence_sweep(jobs: DataFrame, steps: list[int] | None = None, f: Integrand = F.cos, antiderivative: Integrand = F.sin) -> DataFrame:
    """(job_id, steps, integral, abs_error) for every job and every step count, in one job."""
    steps = steps or SWEEP_STEPS
    grid = jobs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "job_id", "a", "b", F.explode(F.array(*[F.lit(s).cast("bigint") for s in steps])).alias("steps")
    )
    res = trapezoid(grid, key=["job_id", "steps"], n="steps", f=f)
    exact = antiderivative(F.col("b")) - antiderivative(F.col("a"))
    return res.select("job_id", "steps", "integral", F.abs(F.col("integral") - exact).alias("abs_error"))


def adaptive_integration(
    jobs: DataFrame,
    f: Integrand = F.cos,
    start: int = ADAPTIVE_START,
    tolerance: float = ADAPTIVE_TOLERANCE,
    ceiling: int = ADAPTIVE_CEILING,
    chunk: int = CHUNK,
) -> DataFrame:
    """Double each job's step count from ``start`` until |T(2m) - T(m)| <= tol * max(1, |T(2m)|)
    (converged) or 2m reaches ``ceiling`` (not converged).

    Each doubling only evaluates the new midpoints: T(2m) = T(m)/2 + h' * sum f(a + i h') over
    odd i, h' = (b - a)/(2m).  Only unfinished jobs take part in the next round, and each
    round's state is checkpointed so the lineage stays short.
    """
    spark = jobs.sparkSession
    checkpoint_root(spark)
    base = jobs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        "job_id", "a", "b", F.lit(start).cast("bigint").alias("m")
    )
    state = trapezoid(base, n="m", f=f, chunk=chunk).withColumnRenamed("integral", "t_m").checkpoint(eager=True)
    done: DataFrame | None = None
    m = start
    while True:
        # New points of the doubled grid: x = a + i * h2, i odd in 1..2m-1, i.e. i = 2j + 1.
        h2 = (F.col("b") - F.col("a")) / F.lit(2 * m)
        tasks = state.withColumn("_first", F.lit(0).cast("bigint")).withColumn("_last", F.lit(m - 1).cast("bigint"))
        step = _interior_sums(
            tasks.select("job_id", "a", "b", "t_m", "_first", "_last"),
            ["job_id"],
            f,
            "_first",
            "_last",
            lambda j: F.col("a") + (j * 2 + 1) * ((F.col("b") - F.col("a")) / F.lit(2 * m)),
            chunk,
        )
        step = step.withColumn("t_2m", F.col("t_m") / 2 + h2 * F.col("interior")).drop("interior")
        close = F.abs(F.col("t_2m") - F.col("t_m")) <= F.lit(tolerance) * F.greatest(F.lit(1.0), F.abs(F.col("t_2m")))
        last_round = 2 * m >= ceiling
        step = step.withColumn("_close", close).checkpoint(eager=True)
        finished = step.where(F.col("_close") | F.lit(last_round)).select(
            "job_id", F.lit(2 * m).cast("bigint").alias("steps"), F.col("t_2m").alias("integral"), F.col("_close").alias("converged")
        )
        done = finished if done is None else done.unionByName(finished)
        if last_round:
            break
        state = step.where(~F.col("_close")).select("job_id", "a", "b", F.col("t_2m").alias("t_m"))
        if state.isEmpty():
            break
        m *= 2
    return done


def area_under_series(points: DataFrame, key: str = "series_id", x: str = "x", y: str = "y", pieces: int | None = None) -> DataFrame:
    """Trapezoid area under each measured series, with its number of distinct x values.

    Points with NULL or NaN y are dropped and points sharing an x are averaged (combined
    map-side).  The points are then range-partitioned on (series, x), so a very long series
    is spread over several tasks: each task sums the pairs it holds, and the pairs that
    straddle two tasks are added from a small table of each piece's first and last point.
    """
    spark = points.sparkSession
    n = pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = (
        points.where(F.col(y).isNotNull() & ~F.isnan(F.col(y)))
        .groupBy(key, x)
        .agg(F.avg(y).alias("_y"))
    )
    ranged = clean.repartitionByRange(n, key, x).withColumn("_piece", F.spark_partition_id())
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    w = Window.partitionBy(key, "_piece").orderBy(x)
    px, py = F.lag(x).over(w), F.lag("_y").over(w)
    pairs = ranged.withColumn("_seg", (F.col(x) - px) * (F.col("_y") + py) / 2)
    per_piece = pairs.groupBy(key, "_piece").agg(
        F.count(F.lit(1)).alias("_points"),
        F.coalesce(F.sum("_seg"), F.lit(0.0)).alias("_inner"),
        F.min_by(F.struct(F.col(x).alias("x"), F.col("_y").alias("y")), x).alias("_first"),
        F.max_by(F.struct(F.col(x).alias("x"), F.col("_y").alias("y")), x).alias("_last"),
    )
    order = Window.partitionBy(key).orderBy("_piece")
    prev = F.lag("_last").over(order)
    joined = per_piece.withColumn(
        "_edge",
        F.when(prev.isNotNull(), (F.col("_first.x") - prev["x"]) * (F.col("_first.y") + prev["y"]) / 2).otherwise(0.0),
    )
    return joined.groupBy(key).agg(
        F.sum("_points").cast("bigint").alias("points"),
        (F.sum("_inner") + F.sum("_edge")).alias("area"),
    )


# Jobs over a folder of input tables ------------------------------------------------------------


def _jobs(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return read_table(spark, folder, "integration_jobs")


def integrate_job(spark, folder: str) -> DataFrame:
    return integrate(_jobs(spark, folder))


def integration_error_job(spark, folder: str) -> DataFrame:
    return integration_error(_jobs(spark, folder))


def convergence_sweep_job(spark, folder: str) -> DataFrame:
    return convergence_sweep(_jobs(spark, folder))


def adaptive_integration_job(spark, folder: str) -> DataFrame:
    return adaptive_integration(_jobs(spark, folder))


def area_under_series_job(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return area_under_series(read_table(spark, folder, "series_points"))
