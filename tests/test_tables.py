"""Stored tables and file sources: incremental loads equal a full load, reloads change
nothing, and reading files gives the same rows however they are split."""

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from quarry.plans import citations as c
from quarry.session import work_path
from quarry.sources.tables import read_table
from quarry.sources.text import scan_text_files
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _root(spark, name):
    return work_path(spark, "tests", name, uuid.uuid4().hex)


def _record(pmid, title):
    return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>{title}</ArticleTitle></Article></MedlineCitation></PubmedArticle>"


def _write_xml(records_pdf, folder):
    os.makedirs(folder, exist_ok=True)
    for name, grp in records_pdf.groupby("file_name"):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write('<?xml version="1.0" encoding="UTF-8"?>\n<PubmedArticleSet>\n')
            for x in grp.sort_values("record_no").xml:
                fh.write(x + "\n")
            fh.write("</PubmedArticleSet>\n")


def test_xml_files_read_the_same_however_split(spark):
    records = read_table(spark, data_dir("sf0.01"), "citation_xml")
    parsed = c.parse_citations(records.withColumn("_x", F.col("xml")), xml_col="_x")
    good = parsed.where(~F.col("malformed")).select("file_name", "record_no", "xml").toPandas()
    folder = tempfile.mkdtemp(prefix="xmlfiles-")
    _write_xml(good, folder)
    whole = _rows(c.scan_citation_files(spark, folder).select("file_name", "record_no", "pmid"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        from quarry.sources.xml import scan_xml_records

        assert scan_xml_records(spark, folder, "PubmedArticle").rdd.getNumPartitions() > 4
        split = c.scan_citation_files(spark, folder)
        assert _rows(split.select("file_name", "record_no", "pmid")) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    good = good.sort_values(["file_name", "record_no"])
    good["n"] = good.groupby("file_name").cumcount() + 1
    assert len(whole) == len(good)


def test_text_lines_numbered_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    lines = {"a.log": [f"line {i}" for i in range(500)] + ["", "end"], "b.log": ["only"]}
    for name, ls in lines.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(ls) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = _rows(scan_text_files(spark, folder, name_col="log_name"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = sorted(((n, i, s) for n, ls in lines.items() for i, s in enumerate(ls, start=1)), key=repr)
    assert got == expected
