"""XML record sources.

Large XML files are read with Spark's text reader, using the record's closing tag as the line
separator, so that a file splits across many tasks; each chunk is then cut to its record and
parsed with ``from_xml`` against a declared schema.  This assumes the closing tag never
occurs inside a comment or CDATA section.  Gzip files do not split by any route.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Options for parsing records: keep text exactly as written and keep broken records.
XML_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def parse_xml(xml: Column, schema: str, options: dict | None = None) -> Column:
    """Parse one record's XML text into a struct; a broken record yields ``_corrupt_record``."""
    return F.from_xml(xml, schema, {**XML_PARSE_OPTIONS, **(options or {})})


def with_parsed_xml(df: DataFrame, xml: Column, schema: str, out: str, options: dict | None = None) -> DataFrame:
    """Add ``out``: ``xml`` parsed once per row into a struct of ``schema``.

    Filters on fields of the parsed record would otherwise be pushed below the parse, with
    the parse expression copied into every field reference, so each record would be parsed
    many times.  Emitting the row through a one-element generator keeps the parse in one
    place; the rows are unchanged.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns], parse_xml(xml, schema, options).alias(out))
    return df.select(F.inline(F.array(row)))


def scan_xml_records(spark: SparkSession, paths: str | Sequence[str], row_tag: str) -> DataFrame:
    """Split XML files into one row per ``row_tag`` element, as raw text, in parallel.

    Columns: ``xml`` (the element from its opening to its closing tag), ``file_path``,
    ``file_name`` (base name), ``split_start`` and ``chunk_id``; the last two order the
    records of a file however it was split (see ``operators.ordering.number_in_file_order``).
    Text before the first record and after the last one (declaration, root tags) is dropped.
    """
    closing = f"</{row_tag}>"
    raw = spark.read.option("lineSep", closing).text(paths if isinstance(paths, str) else list(paths))
    # The opening tag must be followed by white space, '>' or '/', so that a longer element
    # name such as <PubmedArticleSet> is not taken for a record.
    opening = rf"<{row_tag}[\s>/]"
    body = F.regexp_extract(F.col("value"), rf"(?s)({opening}.*)$", 1)
    return raw.select(
        F.concat(body, F.lit(closing)).alias("xml"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("chunk_id"),
    ).where(body != "")
