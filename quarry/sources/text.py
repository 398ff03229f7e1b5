"""Plain text files read as numbered lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import number_in_file_order


def scan_text_files(spark: SparkSession, paths: str | Sequence[str], name_col: str = "file_name") -> DataFrame:
    """One row per line: (``name_col`` = file base name, line_no from 1 in file order, line).

    Files are split across tasks as usual; line numbers come from per-split counts, so a
    large file is never read by one task.  Empty lines are kept as ''.
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias(name_col),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("chunk_id"),
    )
    numbered = number_in_file_order(raw, out="line_no")
    return numbered.select(name_col, "line_no", "line")
