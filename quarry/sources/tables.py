"""Read the input tables that the jobs start from."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; column pruning and filters reach the parquet scan."""
    return spark.read.parquet(posixpath.join(folder, f"{name}.parquet"))


def read_heavy_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table whose rows take much work each (XML records, wide lines).

    The tasks follow the input files.  For an input in a few files that do not split, set
    ``spark.quarry.inputPartitions``: its rows are then dealt to that many tasks first, at the
    price of one shuffle.
    """
    partitions = spark.conf.get("spark.quarry.inputPartitions", None)
    df = read_table(spark, folder, name)
    return df.repartition(int(partitions)) if partitions else df
