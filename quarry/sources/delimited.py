"""Delimited text sources and sinks: CSV with a header, wide TSV, headerless catalogues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.text import scan_text_files


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def header_columns(spark: SparkSession, path: str, sep: str = ",") -> list[str]:
    """Column names from a delimited file's header line (one short read of the first line)."""
    first = spark.read.option("sep", sep).option("header", "false").csv(path).limit(1).collect()
    return [str(v) for v in first[0]] if first else []


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header and RFC 4180 quoting.  Without a schema every column is text, named
    by the header; an empty cell reads as NULL and other cells keep their spaces."""
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"').option("multiLine", "false")
    if schema is None:
        schema = string_schema(header_columns(spark, path))
    return reader.schema(schema).csv(path)


def scan_tsv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Wide tab-separated file with a header, cells as they are (no quote handling).

    Every column is text unless a schema is given, which also saves the extra pass that
    schema inference would cost on a wide file.
    """
    if schema is None:
        schema = string_schema(header_columns(spark, path, sep="\t"))
    return spark.read.option("header", "true").option("sep", "\t").option("quote", "").schema(schema).csv(path)


def scan_headerless(spark: SparkSession, path: str, sep: str = "\t", width: int = 3) -> DataFrame:
    """Headerless delimited file as positional text columns ``_c0 ... _c{width-1}``; empty
    fields read as NULL."""
    schema = string_schema([f"_c{i}" for i in range(width)])
    return spark.read.option("header", "false").option("sep", sep).option("quote", "").schema(schema).csv(path)


def write_csv(
    df: DataFrame, path: str, sep: str = ",", header: bool = True, quote: str = '"', compression: str = "none"
) -> None:
    """Write delimited text exactly: cells keep their spaces, NULL and '' become empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("sep", sep)
        .option("quote", quote)
        .option("compression", compression)
        .option("escape", quote if quote else "\\")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def convert_tsv_to_csv(spark: SparkSession, src: str, dst: str) -> None:
    """Rewrite a tab-separated file with a header as CSV with a header."""
    write_csv(scan_tsv(spark, src), dst)


def scan_tsv_gzip(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Gzip-compressed tab-separated files (the ``.gz`` suffix picks the codec).

    Gzip does not split, so each file is one task; a table in many files is read by as many tasks. For few large files,
    ``repartition`` the columns that are needed afterwards.
    """
    return scan_tsv(spark, path, schema)


def parse_csv_lines(lines: DataFrame, columns: Sequence[str], skip: int = 0) -> DataFrame:
    """Records from numbered lines (file_name, line_no, line): the first ``skip`` lines of each file and blank ones
    give none. Fields are text by position (RFC 4180 quoting, within one line), otherwise unchanged; absent and empty
    ones are NULL, and those after the last column are left out."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    body = lines.where((F.col("line_no") > skip) & F.col("line").rlike(r"(?U)\S"))
    record = F.from_csv("line", schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    parsed = body.select("file_name", "line_no", record.alias("r"))
    return parsed.select("file_name", "line_no", *[F.nullif(F.col("r")[c], F.lit("")).alias(c) for c in columns])


def scan_csv_preamble(spark: SparkSession, path: str, columns: Sequence[str], skip: int = 1) -> DataFrame:
    """CSV files that start with ``skip`` title lines before the header line, as text ``columns`` by position, with
    file_name and line_no. Lines are numbered within their file however it is split for reading."""
    return parse_csv_lines(scan_text_files(spark, path), columns, skip + 1)
