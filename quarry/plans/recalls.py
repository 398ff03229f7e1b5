"""Product recalls: parse recall CSV lines, clean weights and keep a table keyed by recall
number in which later lines update earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numeric import parse_thousands
from quarry.functions.text import truncate_text
from quarry.operators import store
from quarry.operators.versions import latest_per_key
from quarry.sources.delimited import parse_csv_lines, scan_csv_preamble

# Header of a recall file, in order, and the column name each field is stored under.
RECALL_FIELDS = [
    ("Recall Date", "Recall_Date"),
    ("Recall Number", "Recall_Number"),
    ("Recall Class", "Recall_Class"),
    ("Product", "Product"),
    ("Reason for Recall", "Reason_for_Recall"),
    ("Pounds Recalled", "Pounds_Recalled"),
]
TEXT_WIDTH = 255
RECALL_COLUMNS = ["Recall_Number", "Recall_Date", "Recall_Class", "Product", "Reason_for_Recall", "Pounds_Recalled"]
RECALL_SCHEMA = (
    "Recall_Number string, Recall_Date string, Recall_Class string, Product string, "
    "Reason_for_Recall string, Pounds_Recalled double"
)
# Rows are stored with the place of their line, which decides between several for one number.
STORED_SCHEMA = RECALL_SCHEMA + ", file_name string, line_no int"
# Lines 1 and 2 of every file are a title and the header.
PREAMBLE_LINES = 2


def parse_recall_lines(lines: DataFrame) -> DataFrame:
    """Recall rows from (file_name, line_no, line): preamble and blank lines skipped, RFC 4180
    quoting, missing trailing fields NULL, weights parsed, long texts cut to 255."""
    return parse_csv_lines(lines, [name for _, name in RECALL_FIELDS], PREAMBLE_LINES).select(
        "file_name",
        "line_no",
        "Recall_Number",
        "Recall_Date",
        "Recall_Class",
        truncate_text(F.col("Product"), TEXT_WIDTH).alias("Product"),
        truncate_text(F.col("Reason_for_Recall"), TEXT_WIDTH).alias("Reason_for_Recall"),
        parse_thousands(F.col("Pounds_Recalled")).alias("Pounds_Recalled"),
    ).where(F.col("Recall_Number").isNotNull())


def scan_recall_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Recall CSV files as published, with a title line above the header: file_name and the six fields as text."""
    columns = [name for _, name in RECALL_FIELDS]
    return scan_csv_preamble(spark, path, columns, PREAMBLE_LINES - 1).select("file_name", *columns)


def latest_recalls(lines: DataFrame) -> DataFrame:
    """One row per recall number: the values of its last line by (file_name, line_no)."""
    rows = parse_recall_lines(lines)
    return latest_per_key(rows, ["Recall_Number"], ["file_name", "line_no"]).select(*RECALL_COLUMNS)


def _newest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["Recall_Number"], ["file_name", "line_no", "version"])


def append_recalls(spark: SparkSession, lines: DataFrame, root: str, tag: str) -> None:
    """Upsert the recall lines into the table under ``root`` by appending their rows: whatever
    the order of arrival, the last line by (file_name, line_no) counts."""
    rows = latest_per_key(parse_recall_lines(lines), ["Recall_Number"], ["file_name", "line_no"])
    store.append(spark, root, {"recalls": rows}, tag)


def read_recalls(spark: SparkSession, root: str) -> DataFrame:
    """The recall table under ``root``, one row per recall number."""
    return _newest(store.read_rows(spark, root, "recalls", STORED_SCHEMA, store.committed_versions(spark, root))).select(
        *RECALL_COLUMNS
    )


def load_recalls(spark: SparkSession, lines: DataFrame, root: str, tag: str = "load") -> DataFrame:
    """Merge the recall lines with the table under ``root`` (created if absent) and store the
    whole result, which also compacts what ``append_recalls`` left.

    Reloading the same lines leaves the table unchanged.  Returns the table as stored.
    """
    versions = store.committed_versions(spark, root)
    stored = store.read_rows(spark, root, "recalls", STORED_SCHEMA, versions)
    new = parse_recall_lines(lines).withColumn("version", F.lit(versions.stop).cast("bigint"))
    merged = _newest(stored.unionByName(new)).drop("version")
    written = store.append(spark, root, {"recalls": merged}, tag, complete=True)
    return store.read_rows(spark, root, "recalls", STORED_SCHEMA, written).select(*RECALL_COLUMNS)


def max_recall_weight(recalls: DataFrame) -> DataFrame:
    return recalls.agg(F.max("Pounds_Recalled").alias("max_pounds_recalled"))


def recall_weight_by_class_year(recalls: DataFrame) -> DataFrame:
    """Per recall class and year of the recall date: number of recalls, total and largest
    weight recalled.  The year is the four digits that end the date text ('Aug 8, 2000');
    a date without them gives a NULL year, which is a group of its own."""
    digits = F.regexp_extract(F.col("Recall_Date"), r"([0-9]{4})\s*$", 1)
    year = F.when(digits != "", digits.cast("int"))
    return recalls.groupBy(F.col("Recall_Class"), year.alias("year")).agg(
        F.count(F.lit(1)).alias("recalls"),
        F.sum("Pounds_Recalled").alias("total_pounds"),
        F.max("Pounds_Recalled").alias("max_pounds"),
    )


# Jobs over a folder of input tables ------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources.tables import read_table

    return read_table(spark, folder, "recall_csv_lines")


def load_recalls_job(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.session import job_root

    return load_recalls(spark, _lines(spark, folder), job_root(spark, "load_recalls", folder))


def max_recall_weight_job(spark: SparkSession, folder: str) -> DataFrame:
    return max_recall_weight(latest_recalls(_lines(spark, folder)))


def recall_weight_by_class_year_job(spark: SparkSession, folder: str) -> DataFrame:
    return recall_weight_by_class_year(latest_recalls(_lines(spark, folder)))
