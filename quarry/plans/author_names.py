"""Author names that are written differently but mean the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws
from quarry.plans.citations import latest_accepted, parse_citations
from quarry.sources.tables import read_heavy_table

#: Compares letters without regard to case and accents.
ALIKE = "UNICODE_CI_AI"


def _letters(c: Column, between: str) -> Column:
    """The words of a name, with ``between`` in place of white space and punctuation."""
    return F.trim(F.regexp_replace(F.coalesce(c, F.lit("")), r"[^\p{L}\p{M}]+", between))


def same_person(names: DataFrame) -> DataFrame:
    """Add ``person`` to ``names`` (name, last, fore, publications: one row per spelling): the person's usual spelling.

    Spellings mean the same person when they differ only in case, accents, punctuation and white space. A shorter form
    belongs to a fuller one ('J. Smith' to 'John Smith', 'John Smith' to 'John A. Smith') if only one such fuller
    form occurs; where several do, it could be any of them and stays a person of its own. Names without a fore name or
    without letters are never merged with fuller ones. The usual spelling is the one with the most publications, of
    equal ones the smallest.
    """
    words = F.split(_letters(F.col("fore"), " "), " ")
    middle = F.array_join(F.transform(F.slice(words, 2, 1000), lambda w: F.substring(w, 1, 1)), "")
    last = F.when(_letters(F.col("last"), "") != "", _letters(F.col("last"), "")).otherwise(F.col("name"))
    parts = names.select(*names.columns, *[F.collate(c, ALIKE).alias(n) for n, c in (("_last", last), ("_first", words[0]), ("_middle", middle))])
    # Whether exactly one fuller form occurs shows in its smallest and largest value being equal.
    initial = F.substring("_first", 1, 1)
    written_out = F.when(F.length("_first") > 1, F.col("_first"))
    group = Window.partitionBy("_last", "_initial")
    full = parts.withColumn("_initial", initial).withColumn("_least", F.min(written_out).over(group)).withColumn("_most", F.max(written_out).over(group))
    only = (F.length("_first") == 1) & (F.col("_least") == F.col("_most"))
    full = full.withColumn("_first", F.when(only, F.col("_least")).otherwise(F.col("_first")))
    given = F.when((F.col("_middle") != "") & (F.col("_first") != ""), F.col("_middle"))
    group = Window.partitionBy("_last", "_first")
    full = full.withColumn("_least", F.min(given).over(group)).withColumn("_most", F.max(given).over(group))
    only = (F.col("_middle") == "") & (F.col("_least") == F.col("_most"))
    full = full.withColumn("_middle", F.when(only, F.col("_least")).otherwise(F.col("_middle")))
    usual = F.min_by("name", F.struct(-F.col("publications"), F.col("name"))).over(Window.partitionBy("_last", "_first", "_middle"))
    return full.select(*names.columns, usual.alias("person"))


def merge_author_names(latest: DataFrame) -> DataFrame:
    """Every spelling of an author name with its person, and the articles of both: name, person, publications,
    person_publications. An article that lists a person twice counts once."""
    author = F.explode("authors").alias("a")
    listed = latest.select("pubmed_id", author).select(
        "pubmed_id",
        strip_ws(F.concat(F.coalesce("a.LastName", F.lit("")), F.lit(" "), F.coalesce("a.ForeName", F.lit("")))).alias("name"),
        F.struct(F.col("a.LastName").alias("last"), F.col("a.ForeName").alias("fore")).alias("parts"),
    )
    once = listed.where("name != ''").groupBy("pubmed_id", "name").agg(F.min("parts").alias("parts"))
    names = once.groupBy("name").agg(F.min("parts").alias("parts"), F.count(F.lit(1)).alias("publications"))
    people = same_person(names.select("name", "parts.last", "parts.fore", "publications")).select("name", "person", "publications")
    # Only spellings that share a person can share its articles.
    articles = once.select("pubmed_id", "name").join(people.select("name", "person"), "name").select("pubmed_id", "person").distinct()
    totals = articles.groupBy("person").agg(F.count(F.lit(1)).alias("person_publications"))
    return people.join(totals, "person").select("name", "person", "publications", "person_publications")


def merge_author_names_job(spark: SparkSession, folder: str) -> DataFrame:
    records = read_heavy_table(spark, folder, "citation_xml")
    return merge_author_names(latest_accepted(parse_citations(records), ["authors"]))
