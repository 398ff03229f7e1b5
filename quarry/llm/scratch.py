"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import os
import posixpath
import tempfile
import uuid
import zipfile
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import quarry

from quarry.session import checkpoint_root

#: Column that numbers the rows of a table while an operator needs to tell them apart.
ROW = "_llm_row"

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Send this library to the executors once per application, as ``--py-files`` would, so that Python
    functions find it there. A library that already comes from an archive is left alone."""
    home, app = os.path.dirname(quarry.__file__), spark.sparkContext.applicationId
    if app in _sent or not os.path.isdir(home):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-"), "quarry-package.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for folder, _, names in os.walk(home):
            for name in sorted(names):
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, os.path.dirname(home)))
    spark.sparkContext.addPyFile(archive)
    _sent.add(app)


class Scratch:
    """Writes tables under ``spark.checkpoint.dir`` and reads them back.

    A written table cuts the lineage: a lost executor costs a reread, never a recomputation, and
    values that depend on partitioning (row numbers, partition numbers) stay as they were written.
    Every object has a folder of its own. A returned DataFrame reads from it, so the last tables stay
    until the application's checkpoint folder is cleared; ``drop`` removes one that is done with, and ``write_through``
    removes all that a step has left.
    """

    unfinished: list[Scratch] = []

    def __init__(self, spark: SparkSession):
        send_package(spark)
        self.spark = spark
        self.root = posixpath.join(checkpoint_root(spark), f"llm-{uuid.uuid4().hex}")
        self._made: set[str] = set()
        self._count = 0
        self.unfinished.append(self)

    def path(self, name: str) -> str:
        self._count += 1
        path = posixpath.join(self.root, f"{self._count:03d}-{name}")
        self._made.add(path)
        return path

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = self.path(name)
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out._scratch_path = path
        return out

    def write_through(self, step: Callable[[], DataFrame], name: str) -> DataFrame:
        """Save what ``step`` returns, then remove every table that it made on the way."""
        before = len(self.unfinished)
        out = self.save(step(), name)
        for scratch in self.unfinished[before:]:
            scratch.keep()
        del self.unfinished[before:]
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``save`` of this object returned."""
        self._remove({getattr(table, "_scratch_path", None) for table in tables})

    def keep(self, *tables: DataFrame) -> None:
        """Remove all tables of this object but these."""
        self._remove(self._made - {getattr(table, "_scratch_path", None) for table in tables})

    def _remove(self, paths: set[str]) -> None:
        for path in paths & self._made:
            target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(target, True)
            self._made.discard(path)


def number_rows(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of ``docs`` in one column, doc, with ``ROW``, which tells them apart and stays the same whenever they
    are read.

    Rows of a Parquet table are known by their file and their place in it, however it is split. Anything else is
    written first.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    if docs._jdf.queryExecution().analyzed().children().isEmpty():  # a table, not the outcome of a query
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
        try:
            return docs.select(doc, place.alias(ROW))
        except AnalysisException:  # no table of files with numbered rows
            pass
    return scratch.save(docs.select(doc, F.monotonically_increasing_id().alias(ROW)), "numbered")


def mark_listed(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Add ``listed``: false for rows whose ``key`` is certainly not in the written table ``listed``, true for those in it
    and about one in ten others.

    The table's keys become a bit map with about 8 to 16 bits for each, up to 8 MB, which is sent to all tasks. So a join
    has to shuffle only the rows that are likely to match. Beyond 8 million keys, more of the others are marked.
    """
    bits = 1 << min(max(8 * listed.count(), 64).bit_length(), 26)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    word, bit = F.shiftright(place, 6), (place % 64).cast("int")
    words = listed.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    words = words.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    found = rows.join(F.broadcast(words), word == F.col("_word"), "left")
    return found.withColumn("listed", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits")


def leave_out(numbered: DataFrame, gone: DataFrame, scratch: Scratch) -> DataFrame:
    """The rows of a table from ``number_rows`` except those whose ``ROW`` is among ``gone`` (row).

    The list of what goes is narrow and written first. Only rows that may be on it are looked up there, so the texts of
    all others need no shuffle.
    """
    listed = scratch.save(gone.select(F.col("row").alias(ROW)), "gone")
    scratch.keep(listed, numbered)
    marked = mark_listed(numbered, listed, ROW)
    stays = marked.where("not listed").select("doc.*")
    return stays.union(marked.where("listed").join(listed, ROW, "left_anti").select("doc.*"))
