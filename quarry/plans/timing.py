"""Timing logs: extract (workers, seconds) from noisy scaling-run logs and build the scaling
series (mean run time, speed-up and efficiency per worker count)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timing import elapsed_seconds
from quarry.operators.ordering import number_within

# A tagged timing line: workers,user,system,elapsed (elapsed as SS.cc, M:SS.cc, ...).
TAGGED_TIMING = r"([0-9]+),([0-9]+\.[0-9]+),([0-9]+\.[0-9]+),([0-9:]+\.[0-9]+)"
# GNU time output: <user>user <system>system M:SS.ccelapsed ...
GNU_TIMING = r"([0-9]+(?:\.[0-9]+)?)user\s+([0-9]+(?:\.[0-9]+)?)system\s+([0-9]+):([0-9]+\.[0-9]+)"

SERIES_SCHEMA = (
    "log_name string, workers int, runs bigint, mean_seconds double, speedup double, efficiency double"
)


# A launcher message that marks the next timing line as a failed run.
FAILED_RUN = "Command exited with non-zero status"


def parse_timing_log(lines: DataFrame, drop_failed: bool = False) -> DataFrame:
    """Tagged timing lines anywhere in a line: (log_name, line_no, workers, seconds).

    The first match in a line counts; elapsed text with more than one colon, and lines
    without a match, are skipped.  Failed runs are kept unless ``drop_failed`` is set.
    """
    parsed = (
        lines.where(F.col("line").rlike(TAGGED_TIMING))
        .select(
            "log_name",
            "line_no",
            F.regexp_extract("line", TAGGED_TIMING, 1).try_cast("int").alias("workers"),
            elapsed_seconds(F.regexp_extract("line", TAGGED_TIMING, 4)).alias("seconds"),
        )
        .where(F.col("seconds").isNotNull() & F.col("workers").isNotNull())
    )
    return parsed.join(after_failures(lines), ["log_name", "line_no"], "left_anti") if drop_failed else parsed


def after_failures(lines: DataFrame) -> DataFrame:
    """Places (log_name, line_no) of the lines that come right after a non-zero exit message in their log.

    Line numbers may have gaps, so lines are numbered anew within their log. Only their places are sorted for that,
    and a long log covers many tasks.
    """
    places = lines.groupBy("log_name", "line_no").agg(F.max(F.col("line").contains(FAILED_RUN)).alias("reports_failure"))
    placed = number_within(places, ["log_name"], ["line_no"], out="place")
    failures = placed.where("reports_failure").select("log_name", (F.col("place") + 1).alias("place"))
    return placed.join(failures, ["log_name", "place"]).select("log_name", "line_no")


def gnu_timing_lines(lines: DataFrame) -> DataFrame:
    """GNU time lines as (log_name, line_no, seconds)."""
    return lines.where(F.col("line").rlike(GNU_TIMING)).select(
        "log_name",
        "line_no",
        (
            F.regexp_extract("line", GNU_TIMING, 3).try_cast("double") * 60
            + F.regexp_extract("line", GNU_TIMING, 4).try_cast("double")
        ).alias("seconds"),
    )


def parse_gnu_time_log(lines: DataFrame, start: int = 0) -> DataFrame:
    """GNU time lines: (log_name, workers, seconds); workers is the match's order in its log
    from ``start``, by line_no."""
    return number_gnu_runs(gnu_timing_lines(lines), start)


def number_gnu_runs(timed: DataFrame, start: int = 0, keep: tuple[str, ...] = ()) -> DataFrame:
    """Number GNU timing lines (log_name, line_no, seconds) by line order within each log."""
    ranked = number_within(timed, ["log_name"], ["line_no"], out="workers", start=start)
    return ranked.select("log_name", *keep, F.col("workers").cast("int").alias("workers"), "seconds")


def scaling_series(timings: DataFrame) -> DataFrame:
    """Per (log_name, workers): runs, mean_seconds, speedup against the log's smallest worker
    count (NULL when the mean is 0) and efficiency = speedup / workers (NULL for 0 workers).

    ``timings`` has (log_name, workers, seconds).  The aggregate is combined map-side; the
    window afterwards only sees one row per (log, worker count).
    """
    series = timings.groupBy("log_name", "workers").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("mean_seconds")
    )
    per_log = Window.partitionBy("log_name")
    base = F.min_by("mean_seconds", "workers").over(per_log)
    speedup = F.when(F.col("mean_seconds") != 0, base / F.col("mean_seconds"))
    return series.withColumn("speedup", speedup).withColumn(
        "efficiency", F.when(F.col("workers") != 0, F.col("speedup") / F.col("workers"))
    ).select("log_name", "workers", "runs", "mean_seconds", "speedup", "efficiency")


def all_timings(lines: DataFrame) -> DataFrame:
    """Tagged and GNU timings of every log together: (log_name, workers, seconds)."""
    tagged = parse_timing_log(lines).select("log_name", "workers", "seconds")
    gnu = parse_gnu_time_log(lines)
    return tagged.unionByName(gnu)


def run_failures(lines: DataFrame) -> DataFrame:
    """Failed runs per log and worker count: runs, failed_runs and ok_seconds, the mean time of the others.

    A run failed if the line before its timing line reports a non-zero exit.
    """
    tagged = parse_timing_log(lines).select("log_name", "line_no", "workers", "seconds")
    runs = tagged.unionByName(number_gnu_runs(gnu_timing_lines(lines), keep=("line_no",)))
    judged = runs.join(after_failures(lines).withColumn("failed", F.lit(True)), ["log_name", "line_no"], "left").withColumn("failed", F.coalesce("failed", F.lit(False)))
    return judged.groupBy("log_name", "workers").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failed_runs"),
        F.avg(F.when(~F.col("failed"), F.col("seconds"))).alias("ok_seconds"),
    )


def scaling_law(lines: DataFrame) -> DataFrame:
    """Per log, the part of the run time that more workers can't shorten.

    Least squares fit of seconds = serial_seconds + parallel_seconds / workers over all runs that
    didn't fail; error_seconds is the root mean square of what the fit leaves. All three are NULL when a log has
    only one worker count. The fit is one aggregate; a second pass measures what it leaves, since taking
    that from the same sums would lose its digits when the fit is close.
    """
    runs = parse_timing_log(lines, drop_failed=True).where(F.col("workers") > 0)
    share = 1 / F.col("workers")
    fits = runs.groupBy("log_name").agg(
        F.when(F.min("workers") < F.max("workers"), F.regr_slope("seconds", share)).alias("parallel_seconds"),
        F.avg("seconds").alias("mean_seconds"),
        F.avg(share).alias("mean_share"),
    )
    fits = fits.withColumn("serial_seconds", F.col("mean_seconds") - F.col("parallel_seconds") * F.col("mean_share"))
    left = F.col("seconds") - F.col("serial_seconds") - F.col("parallel_seconds") * share
    return runs.join(fits, "log_name").groupBy("log_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max("serial_seconds").alias("serial_seconds"),
        F.max("parallel_seconds").alias("parallel_seconds"),
        F.sqrt(F.avg(left * left)).alias("error_seconds"),
    )


def write_series(series: DataFrame, path: str) -> DataFrame:
    """Store the series table and return it as stored."""
    series.write.mode("overwrite").parquet(path)
    return series.sparkSession.read.schema(SERIES_SCHEMA).parquet(path)


def best_worker_count(series: DataFrame) -> DataFrame:
    """Per log, the worker count with the lowest mean time (ties to fewer workers)."""
    best = series.groupBy("log_name").agg(
        F.min_by(
            F.struct("workers", "mean_seconds", "speedup"), F.struct("mean_seconds", "workers")
        ).alias("b")
    )
    return best.select("log_name", "b.workers", "b.mean_seconds", "b.speedup")


# Jobs over a folder of input tables ------------------------------------------------------------


def _log_lines(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return read_table(spark, folder, "timing_log_lines")


def parse_timing_log_job(spark, folder: str) -> DataFrame:
    return parse_timing_log(_log_lines(spark, folder))


def parse_gnu_time_log_job(spark, folder: str) -> DataFrame:
    return parse_gnu_time_log(_log_lines(spark, folder))


def scaling_series_job(spark, folder: str) -> DataFrame:
    from quarry.session import job_root

    path = job_root(spark, "scaling_series", folder) + "/series"
    return write_series(scaling_series(all_timings(_log_lines(spark, folder))), path)


def run_failures_job(spark, folder: str) -> DataFrame:
    return run_failures(_log_lines(spark, folder))


def scaling_law_job(spark, folder: str) -> DataFrame:
    return scaling_law(_log_lines(spark, folder))


def best_worker_count_job(spark, folder: str) -> DataFrame:
    return best_worker_count(scaling_series(all_timings(_log_lines(spark, folder))))
