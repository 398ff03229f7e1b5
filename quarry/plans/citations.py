"""Citation records: parse PubMed-style XML, quarantine bad records, normalise into article,
author and keyword tables, and answer bibliometric questions over them.

The pipeline is one projection over the records:

1. ``parse_citations`` parses each record's XML once with ``from_xml`` against a narrow
   declared schema and works out a reject reason (malformed, bad key, over-long value).
2. ``latest_accepted`` keeps, per PMID, the last accepted record by (file name, record
   number).  It is an aggregate, so a PMID with many versions is pre-reduced map-side.
3. Articles, authors and keywords are projections of that one record per PMID, so a PMID's
   children always come from the same record as its article and nesting needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import is_ascii_digits, month_number, strip_inline_tags_in, strip_ws
from quarry.operators.influence import influence
from quarry.operators.ordering import with_previous
from quarry.operators.versions import latest_per_key
from quarry.sources.xml import with_parsed_xml

# Only the paths the jobs read; everything else in a record is skipped by the parser.
CITATION_SCHEMA = """
MedlineCitation struct<
  PMID: string,
  Article: struct<
    Journal: struct<
      Title: string,
      JournalIssue: struct<PubDate: struct<Year: string, Month: string, MedlineDate: string>>
    >,
    ArticleTitle: string,
    Pagination: struct<MedlinePgn: string>,
    AuthorList: struct<
      _CompleteYN: string,
      Author: array<struct<LastName: string, ForeName: string, Initials: string, CollectiveName: string>>
    >
  >,
  MedlineJournalInfo: struct<MedlineTA: string, Country: string>,
  MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: string, QualifierName: array<string>>>>,
  KeywordList: array<struct<Keyword: array<string>>>
>,
_corrupt_record string
"""

# Longest value each stored column accepts, in characters (code points).
LENGTH_LIMITS = {
    "title": 1000,
    "journal": 400,
    "publisher": 100,
    "article_length": 100,
    "author_name": 100,
    "keyword": 100,
}

ARTICLE_COLUMNS = ["pubmed_id", "title", "journal", "year", "publisher", "article_length"]


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda t: t.isNotNull() & (t != ""))


def parse_citations(records: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Parse every record and decide whether the load accepts it.

    Keeps all input columns except the XML text and adds: ``pmid`` (raw PMID text; for a
    malformed record whatever a PMID element holds, else NULL), ``pubmed_id`` (INT key or
    NULL), the article fields, ``authors`` (name parts per Author element),
    ``author_names`` (kept 'Last Fore' names), ``keywords``, ``mesh`` and ``reason``
    ('malformed', 'bad_key', 'too_long' or NULL when accepted).
    """
    others = [c for c in records.columns if c != xml_col]
    r = with_parsed_xml(
        records.select(*others, F.col(xml_col).alias("_raw")),
        strip_inline_tags_in(F.col("_raw"), "ArticleTitle"),
        CITATION_SCHEMA,
        "_r",
    )

    mc = F.col("_r.MedlineCitation")
    art = mc["Article"]
    pub_date = art["Journal"]["JournalIssue"]["PubDate"]
    malformed = F.col("_r._corrupt_record").isNotNull()
    raw = F.col("_raw")
    pmid_pattern = r"<PMID(?:\s[^>]*)?>([^<]*)</PMID>"
    pmid = F.when(
        malformed,
        F.when(raw.rlike(pmid_pattern), F.regexp_extract(raw, pmid_pattern, 1)),
    ).otherwise(mc["PMID"])
    key_text = strip_ws(pmid)
    pubmed_id = F.when(~malformed & is_ascii_digits(key_text), key_text.try_cast("int"))

    authors = F.coalesce(art["AuthorList"]["Author"], F.array())
    all_names = F.transform(
        authors,
        lambda a: strip_ws(F.concat(F.coalesce(a["LastName"], F.lit("")), F.lit(" "), F.coalesce(a["ForeName"], F.lit("")))),
    )
    mesh = F.coalesce(mc["MeshHeadingList"]["MeshHeading"], F.array())
    keyword_lists = mc["KeywordList"]
    keywords = F.when(
        keyword_lists.isNotNull(),
        _non_empty(F.flatten(F.transform(keyword_lists, lambda kl: F.coalesce(kl["Keyword"], F.array())))),
    ).otherwise(_non_empty(F.transform(mesh, lambda m: m["DescriptorName"])))

    year_text = pub_date["Year"]
    out = r.select(
        *others,
        pmid.alias("pmid"),
        pubmed_id.alias("pubmed_id"),
        malformed.alias("malformed"),
        F.coalesce(art["ArticleTitle"], F.lit("")).alias("title"),
        art["ArticleTitle"].alias("title_or_null"),
        F.coalesce(art["Journal"]["Title"], F.lit("")).alias("journal"),
        F.when(is_ascii_digits(year_text), year_text.try_cast("int")).alias("year"),
        pub_date["Month"].alias("month_text"),
        pub_date["MedlineDate"].alias("medline_date"),
        F.coalesce(mc["MedlineJournalInfo"]["MedlineTA"], F.lit("")).alias("publisher"),
        mc["MedlineJournalInfo"]["Country"].alias("country"),
        F.coalesce(art["Pagination"]["MedlinePgn"], F.lit("")).alias("article_length"),
        art["AuthorList"]["_CompleteYN"].alias("complete_yn"),
        authors.alias("authors"),
        all_names.alias("_all_names"),
        keywords.alias("keywords"),
        mesh.alias("mesh"),
        keyword_lists.isNotNull().alias("has_keyword_list"),
    )
    lim = LENGTH_LIMITS
    too_long = (
        (F.length("title") > lim["title"])
        | (F.length("journal") > lim["journal"])
        | (F.length("publisher") > lim["publisher"])
        | (F.length("article_length") > lim["article_length"])
        | F.exists("_all_names", lambda n: F.length(n) > lim["author_name"])
        | F.exists("keywords", lambda k: F.length(k) > lim["keyword"])
    )
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("pubmed_id").isNull(), F.lit("bad_key"))
        .when(too_long, F.lit("too_long"))
    )
    month = F.when(
        F.col("year").isNotNull() & F.col("medline_date").isNull(), month_number(F.col("month_text"))
    )
    return (
        out.withColumn("reason", reason)
        .withColumn("month", month)
        .withColumn("author_names", _non_empty(F.col("_all_names")))
        .drop("_all_names")
    )


def citation_rejects(parsed: DataFrame) -> DataFrame:
    """One row per refused input record: file_name, record_no, raw pmid, first failing reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "record_no", "pmid", "reason")


LATEST_COLUMNS = [
    "pubmed_id", "file_name", "record_no", "title", "journal", "year", "month", "publisher",
    "country", "article_length", "complete_yn", "authors", "author_names", "keywords", "mesh",
]


def latest_accepted(parsed: DataFrame, columns: list[str] | None = None, within: Sequence[str] = ()) -> DataFrame:
    """Per PMID, its last accepted record by (file_name, record_no); with ``within``, one for each value of these columns.

    ``columns`` limits the carried fields to what the caller needs: the optimiser cannot
    prune fields inside the aggregated row, so a narrow payload means a smaller shuffle.
    """
    keep = LATEST_COLUMNS if columns is None else ["pubmed_id", "file_name", "record_no"] + [
        c for c in LATEST_COLUMNS if c in columns and c not in ("pubmed_id", "file_name", "record_no")
    ]
    accepted = parsed.where(F.col("reason").isNull()).select(*within, *keep)
    return latest_per_key(accepted, [*within, "pubmed_id"], ["file_name", "record_no"])


# Projections of the latest record per PMID ------------------------------------------------


def extract_articles(latest: DataFrame, with_month: bool = True, publisher: str = "MedlineTA") -> DataFrame:
    """Article fields: pubmed_id, title, journal, year, publisher, article_length[, month].

    ``publisher`` is the journal's abbreviation (``'MedlineTA'``) or, with ``'Country'``,
    the journal's country ('' when absent).
    """
    cols = [F.col(c) for c in ARTICLE_COLUMNS]
    if publisher == "Country":
        cols[ARTICLE_COLUMNS.index("publisher")] = F.coalesce(F.col("country"), F.lit("")).alias("publisher")
    return latest.select(*cols, *([F.col("month")] if with_month else []))


def extract_authors(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per named author, 'Last Fore' trimmed, pos counting kept authors from 0."""
    return latest.select(*within, "pubmed_id", F.posexplode("author_names").alias("pos", "name"))


def extract_author_labels(latest: DataFrame) -> DataFrame:
    """Every Author element as 'Last, Fore (Initials)', absent parts empty, none dropped."""
    e = latest.select("pubmed_id", F.posexplode("authors").alias("pos", "a"))

    def part(field: str) -> Column:
        return F.coalesce(F.col("a")[field], F.lit(""))

    label = F.concat(part("LastName"), F.lit(", "), part("ForeName"), F.lit(" ("), part("Initials"), F.lit(")"))
    return e.select("pubmed_id", "pos", label.alias("label"))


def extract_complete_authors(latest: DataFrame) -> DataFrame:
    """Name parts of authors from lists marked CompleteYN='Y'; absent parts are NULL."""
    e = latest.where(F.col("complete_yn") == "Y").select("pubmed_id", F.posexplode("authors").alias("pos", "a"))
    return e.select(
        "pubmed_id",
        "pos",
        F.col("a.LastName").alias("last_name"),
        F.col("a.ForeName").alias("fore_name"),
        F.col("a.Initials").alias("initials"),
    )


def extract_keywords(latest: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keywords of all keyword lists, or MeSH descriptors when the record has no list."""
    return latest.select(*within, "pubmed_id", F.posexplode("keywords").alias("pos", "keyword"))


def extract_mesh_descriptors(latest: DataFrame) -> DataFrame:
    """Non-empty MeSH descriptor names in document order."""
    names = _non_empty(F.transform("mesh", lambda m: m["DescriptorName"]))
    return latest.select("pubmed_id", F.posexplode(names).alias("pos", "descriptor"))


def _mesh_terms(mesh: Column) -> Column:
    return F.flatten(
        F.transform(
            mesh,
            lambda m: F.concat(
                F.when(m["DescriptorName"].isNotNull(), F.array(m["DescriptorName"])).otherwise(F.array().cast("array<string>")),
                F.coalesce(m["QualifierName"], F.array().cast("array<string>")),
            ),
        )
    )


def extract_mesh_terms(latest: DataFrame) -> DataFrame:
    """Each descriptor followed by its qualifiers; repeats and empty texts kept."""
    return latest.select("pubmed_id", F.posexplode(_mesh_terms(F.col("mesh"))).alias("pos", "term"))


def mesh_term_string(latest: DataFrame) -> DataFrame:
    """Distinct non-empty descriptors and qualifiers, sorted by code point, joined by ', '."""
    terms = F.array_sort(F.array_distinct(_non_empty(_mesh_terms(F.col("mesh")))))
    return (
        latest.select("pubmed_id", terms.alias("_t"))
        .where(F.size("_t") > 0)
        .select("pubmed_id", F.array_join("_t", ", ").alias("terms"))
    )


def nest_citations(articles: DataFrame, authors: DataFrame, keywords: DataFrame) -> DataFrame:
    """Each article with its ordered author and keyword lists (empty lists when none)."""
    from quarry.operators.children import nest_children

    nested = nest_children(articles.select("pubmed_id", "title", "year"), authors, "pubmed_id", "pos", "name", "authors")
    return nest_children(nested, keywords, "pubmed_id", "pos", "keyword", "keywords")


def nest_latest(latest: DataFrame) -> DataFrame:
    """The same from parsed records, which still hold their lists: no exploding, no joins."""
    return latest.select("pubmed_id", "title", "year", F.col("author_names").alias("authors"), "keywords")


# Bibliometrics ---------------------------------------------------------------------------


def authors_per_article(authors: DataFrame) -> DataFrame:
    """author_count per pubmed_id with at least one author row."""
    return authors.groupBy("pubmed_id").agg(F.count("name").alias("author_count"))


def avg_authors_per_article(authors: DataFrame) -> DataFrame:
    """Mean author_count over articles that have authors; NULL when there are none."""
    return authors_per_article(authors).agg(F.avg("author_count").alias("avg_authors"))


def describe_authors_per_article(authors: DataFrame) -> DataFrame:
    """n, mean, sample stddev, min and max of author_count, as typed numbers."""
    c = F.col("author_count")
    return authors_per_article(authors).agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def publications_per_author(authors: DataFrame) -> DataFrame:
    """Author rows per exact name (a name listed twice on one article counts twice)."""
    return authors.groupBy("name").agg(F.count(F.lit(1)).alias("publication_count"))


def publications_per_year(articles: DataFrame) -> DataFrame:
    """Articles per year; the unknown year is one group."""
    return articles.groupBy("year").agg(F.count(F.lit(1)).alias("publication_count"))


def top_author(authors: DataFrame, k: int = 1) -> DataFrame:
    """The k names with the most publications; ties to the smaller name."""
    return publications_per_author(authors).orderBy(F.desc("publication_count"), F.asc("name")).limit(k)


def top_year(articles: DataFrame, k: int = 1) -> DataFrame:
    """The k years with the most articles; ties to the smaller year, unknown year last."""
    return publications_per_year(articles).orderBy(F.desc("publication_count"), F.asc_nulls_last("year")).limit(k)


def top_month(articles: DataFrame, k: int = 1) -> DataFrame:
    """The k calendar months with the most articles; unknown months left out."""
    return (
        articles.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("publication_count"))
        .orderBy(F.desc("publication_count"), F.asc("month"))
        .limit(k)
    )


def longest_title(articles: DataFrame, k: int = 1) -> DataFrame:
    """The k articles with the longest titles (code points); ties to the smaller pubmed_id."""
    return (
        articles.select("pubmed_id", "title", F.length("title").alias("title_length"))
        .orderBy(F.desc("title_length"), F.asc("pubmed_id"))
        .limit(k)
    )


def journal_publication_counts(articles: DataFrame) -> DataFrame:
    """Articles per journal title; '' (absent title) is a group."""
    return articles.groupBy("journal").agg(F.count(F.lit(1)).alias("publication_count"))


def publications_per_country(latest: DataFrame) -> DataFrame:
    """Articles per country of the journal (MedlineJournalInfo/Country); unknown is a group."""
    return latest.groupBy("country").agg(F.count(F.lit(1)).alias("publication_count"))


def rejects_per_reason(parsed: DataFrame) -> DataFrame:
    """The load's quarantine report: refused records per input file and reason."""
    return citation_rejects(parsed).groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("records"))


def keyword_counts_per_year(latest: DataFrame) -> DataFrame:
    """Distinct articles per (year, keyword); map-side combine absorbs very common keywords."""
    return (
        latest.select("year", F.explode(F.array_distinct("keywords")).alias("keyword"))
        .groupBy("year", "keyword")
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def distinct_authors_approx(latest: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct author names per year (relative s.d. ``rsd``)."""
    return (
        latest.select("year", F.explode("author_names").alias("name"))
        .groupBy("year")
        .agg(F.approx_count_distinct("name", rsd).cast("double").alias("distinct_authors"))
    )


# Names per piece when one article's pairs are cut into several join tasks.
PAIR_PIECE_NAMES = 2048


def _count_pairs(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join (pubmed_id, _piece, author_a) with (pubmed_id, _piece, author_b) and count the
    articles of every pair with author_a < author_b."""
    return (
        a.join(b, ["pubmed_id", "_piece"])
        .where(F.col("author_a") < F.col("author_b"))
        .groupBy("author_a", "author_b")
        .agg(F.count(F.lit(1)).alias("shared_articles"))
    )


def _pairs_of_pieces(names: DataFrame) -> DataFrame:
    """Pair counts from (pubmed_id, _names, _pieces) rows: distinct names of one article and
    the number of pieces its pairs are cut into."""
    a = names.select(
        "pubmed_id", "_pieces", F.explode("_names").alias("author_a")
    ).select("pubmed_id", F.pmod(F.xxhash64("author_a"), F.col("_pieces")).cast("int").alias("_piece"), "author_a")
    b = names.select(
        "pubmed_id", "_names", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece")
    ).select("pubmed_id", "_piece", F.explode("_names").alias("author_b"))
    return _count_pairs(a, b)


def coauthor_pairs_of_lists(latest: DataFrame, piece_names: int = PAIR_PIECE_NAMES) -> DataFrame:
    """``coauthor_pairs`` from one row per article with its ``author_names`` list.

    The distinct names and the number of pieces come from the row itself, so the only
    shuffles are the pair join and the pair count.
    """
    names = latest.select("pubmed_id", F.array_distinct("author_names").alias("_names"))
    return _pairs_of_pieces(
        names.select(
            "pubmed_id", "_names", F.greatest(F.ceil(F.size("_names") / F.lit(piece_names)), F.lit(1)).cast("int").alias("_pieces")
        )
    )


def coauthor_pairs(authors: DataFrame, piece_names: int = PAIR_PIECE_NAMES) -> DataFrame:
    """Articles shared by each unordered pair of different names (author_a < author_b).

    Distinct names per article are self-joined on the article key, which is the only way to
    list the pairs the answer consists of; the pair counts are then combined map-side.

    An article with n names yields n^2/2 pairs from one join key.  So that such an article
    is not one task, its names on the left side are dealt into ceil(n / piece_names) pieces by
    a hash of the name, and the right side is repeated once per piece; the join key is
    (article, piece).  Ordinary articles have one piece and are joined as they are; a large
    one is repeated n / piece_names times, which is small next to the n^2/2 pairs it yields.
    """
    names = authors.select("pubmed_id", "name").distinct()
    sizes = names.groupBy("pubmed_id").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(piece_names)).cast("int").alias("_pieces")
    )
    sized = names.join(sizes, "pubmed_id")
    a = sized.select(
        "pubmed_id", F.pmod(F.xxhash64("name"), F.col("_pieces")).cast("int").alias("_piece"), F.col("name").alias("author_a")
    )
    b = sized.select(
        "pubmed_id", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"), F.col("name").alias("author_b")
    )
    return _count_pairs(a, b)


def author_influence(pairs: DataFrame) -> DataFrame:
    """Standing of each author in the co-author network: name, coauthors and influence.

    ``pairs`` are ``coauthor_pairs``. An author has influence through influential co-authors, the more so the more
    articles they share. Authors who never share an article are not in the network.
    """
    links = pairs.select(F.col("author_a").alias("a"), F.col("author_b").alias("b"), F.col("shared_articles").alias("weight"))
    return influence(links).select(F.col("node").alias("name"), F.col("links").alias("coauthors"), "influence")


def author_career_span(latest: DataFrame) -> DataFrame:
    """Per author name: ``first_year`` and ``last_year`` of publication and ``articles``, the
    number of distinct articles listing the name.

    Each article's names are made distinct inside its row, so no separate distinct pass is
    needed, and the counts and extremes are combined map-side: a very common name is one
    partial row per task.  Unknown years do not move the span (NULL when none is known).
    """
    names = latest.select("year", F.explode(F.array_distinct("author_names")).alias("name"))
    return names.groupBy("name").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("articles"),
    )


def orphan_author_candidates(parsed: DataFrame) -> DataFrame:
    """Author rows of every well-formed record with an all-digit PMID, every version, before
    length checks, with the record's file_name and record_no."""
    return parsed.where(~F.col("malformed") & F.col("pubmed_id").isNotNull()).select(
        "file_name", "record_no", "pubmed_id", F.posexplode("author_names").alias("pos", "name")
    )


def revision_log(parsed: DataFrame) -> DataFrame:
    """What each accepted version of a record changed against the version before it, one row per field that differs.

    Versions of a PMID follow each other by (file_name, record_no). Lists of names and keywords are compared as
    they stand, joined with '; '.
    """
    fields = {c: F.col(c).cast("string") for c in ARTICLE_COLUMNS[1:]}
    fields |= {"authors": F.array_join("author_names", "; "), "keywords": F.array_join("keywords", "; ")}
    versions = parsed.where(F.col("reason").isNull()).select(
        "pubmed_id", "file_name", "record_no", F.struct(*[c.alias(name) for name, c in fields.items()]).alias("now")
    )
    pairs = with_previous(versions, ["pubmed_id"], ["file_name", "record_no"], "now", "before").where("before is not null")
    compared = [
        F.struct(F.lit(name).alias("field"), F.col("before")[name].alias("old_value"), F.col("now")[name].alias("new_value")) for name in fields
    ]
    rows = pairs.select("pubmed_id", "file_name", "record_no", F.inline(F.array(*compared)))
    return rows.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# Jobs over a folder of input tables -------------------------------------------------------


def _records(spark, folder: str) -> DataFrame:
    from quarry.sources.tables import read_heavy_table

    return read_heavy_table(spark, folder, "citation_xml")


def _latest(spark, folder: str, columns: list[str] | None = None) -> DataFrame:
    return latest_accepted(parse_citations(_records(spark, folder)), columns)


ARTICLE_FIELDS = ["title", "journal", "year", "month", "publisher", "article_length"]


def extract_articles_job(spark, folder: str) -> DataFrame:
    return extract_articles(_latest(spark, folder, ARTICLE_FIELDS))


def extract_authors_job(spark, folder: str) -> DataFrame:
    return extract_authors(_latest(spark, folder, ["author_names"]))


def extract_author_labels_job(spark, folder: str) -> DataFrame:
    return extract_author_labels(_latest(spark, folder, ["authors"]))


def extract_complete_authors_job(spark, folder: str) -> DataFrame:
    return extract_complete_authors(_latest(spark, folder, ["authors", "complete_yn"]))


def extract_keywords_job(spark, folder: str) -> DataFrame:
    return extract_keywords(_latest(spark, folder, ["keywords"]))


def extract_mesh_descriptors_job(spark, folder: str) -> DataFrame:
    return extract_mesh_descriptors(_latest(spark, folder, ["mesh"]))


def extract_mesh_terms_job(spark, folder: str) -> DataFrame:
    return extract_mesh_terms(_latest(spark, folder, ["mesh"]))


def mesh_term_string_job(spark, folder: str) -> DataFrame:
    return mesh_term_string(_latest(spark, folder, ["mesh"]))


def citation_rejects_job(spark, folder: str) -> DataFrame:
    """Write the refused records to a table of their own and return it as stored."""
    from quarry.session import job_root

    path = job_root(spark, "citation_rejects", folder) + "/rejects"
    citation_rejects(parse_citations(_records(spark, folder))).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def citation_revision_log_job(spark, folder: str) -> DataFrame:
    """Write the revision log and return it as stored."""
    from quarry.session import job_root

    path = job_root(spark, "citation_revision_log", folder) + "/changes"
    changes = revision_log(parse_citations(_records(spark, folder)))
    changes.write.mode("overwrite").parquet(path)
    return spark.read.schema(changes.schema).parquet(path)


def nest_citations_job(spark, folder: str) -> DataFrame:
    return nest_latest(_latest(spark, folder, ["title", "year", "author_names", "keywords"]))


def authors_per_article_job(spark, folder: str) -> DataFrame:
    return authors_per_article(extract_authors(_latest(spark, folder, ["author_names"])))


def avg_authors_per_article_job(spark, folder: str) -> DataFrame:
    return avg_authors_per_article(extract_authors(_latest(spark, folder, ["author_names"])))


def describe_authors_per_article_job(spark, folder: str) -> DataFrame:
    return describe_authors_per_article(extract_authors(_latest(spark, folder, ["author_names"])))


def publications_per_author_job(spark, folder: str) -> DataFrame:
    return publications_per_author(extract_authors(_latest(spark, folder, ["author_names"])))


def top_author_job(spark, folder: str) -> DataFrame:
    return top_author(extract_authors(_latest(spark, folder, ["author_names"])))


def top_authors_job(spark, folder: str) -> DataFrame:
    """Who has published most: the ten names with the most author rows."""
    return top_author(extract_authors(_latest(spark, folder, ["author_names"])), k=10)


def publications_per_year_job(spark, folder: str) -> DataFrame:
    return publications_per_year(_latest(spark, folder, ["year"]))


def top_year_job(spark, folder: str) -> DataFrame:
    return top_year(_latest(spark, folder, ["year"]))


def top_month_job(spark, folder: str) -> DataFrame:
    return top_month(_latest(spark, folder, ["month"]))


def longest_title_job(spark, folder: str) -> DataFrame:
    return longest_title(_latest(spark, folder, ["title"]))


def journal_publication_counts_job(spark, folder: str) -> DataFrame:
    return journal_publication_counts(_latest(spark, folder, ["journal"]))


def publications_per_country_job(spark, folder: str) -> DataFrame:
    return publications_per_country(_latest(spark, folder, ["country"]))


def rejects_per_reason_job(spark, folder: str) -> DataFrame:
    return rejects_per_reason(parse_citations(_records(spark, folder)))


def keyword_counts_per_year_job(spark, folder: str) -> DataFrame:
    return keyword_counts_per_year(_latest(spark, folder, ["year", "keywords"]))


def distinct_authors_approx_job(spark, folder: str) -> DataFrame:
    return distinct_authors_approx(_latest(spark, folder, ["year", "author_names"]))


def coauthor_pairs_job(spark, folder: str) -> DataFrame:
    return coauthor_pairs_of_lists(_latest(spark, folder, ["author_names"]))


def author_influence_job(spark, folder: str) -> DataFrame:
    return author_influence(coauthor_pairs_job(spark, folder))


def author_career_span_job(spark, folder: str) -> DataFrame:
    return author_career_span(_latest(spark, folder, ["author_names", "year"]))


def assign_author_ids_job(spark, folder: str) -> DataFrame:
    from quarry.operators.ordering import assign_ids

    return assign_ids(extract_authors(_latest(spark, folder, ["author_names"])), ["pubmed_id", "pos"]).select(
        "id", "pubmed_id", "pos", "name"
    )


def find_orphan_authors_job(spark, folder: str) -> DataFrame:
    from quarry.operators.versions import find_orphans
    from quarry.session import job_root

    # Both sides of the check read the parsed fields, so they are written once.
    path = job_root(spark, "find_orphan_authors", folder) + "/parsed"
    fields = ["file_name", "record_no", "pubmed_id", "malformed", "reason", "author_names"]
    parse_citations(_records(spark, folder)).select(*fields).write.mode("overwrite").parquet(path)
    parsed = spark.read.parquet(path)
    articles = parsed.where(F.col("reason").isNull()).select("pubmed_id").distinct()
    return find_orphans(orphan_author_candidates(parsed), articles, "pubmed_id").select(
        "file_name", "record_no", "pubmed_id", "pos", "name"
    )


def append_author_reload_job(spark, folder: str) -> DataFrame:
    """Load the authors twice with append-only child writes: every row appears twice."""
    from quarry.session import job_root

    path = job_root(spark, "append_author_reload", folder) + "/authors"
    authors = extract_authors(_latest(spark, folder, ["author_names"]))
    authors.write.mode("overwrite").parquet(path)
    authors.write.mode("append").parquet(path)
    return spark.read.schema("pubmed_id int, pos int, name string").parquet(path)


def load_citations_job(spark, folder: str) -> DataFrame:
    from quarry.plans import citation_tables
    from quarry.session import job_root

    return citation_tables.load_citations(spark, _records(spark, folder), job_root(spark, "load_citations", folder))


def citation_incremental_load_job(spark, folder: str) -> DataFrame:
    """Apply the citation files one at a time to tables that start empty."""
    import uuid

    from quarry.plans import citation_tables
    from quarry.session import work_path

    root = work_path(spark, "citation_incremental_load", uuid.uuid4().hex)
    return citation_tables.load_citations_incrementally(spark, _records(spark, folder), root)


def delete_articles_cascade_job(spark, folder: str) -> DataFrame:
    """Load the tables, then delete every article with an unknown year, with its children."""
    from quarry.plans import citation_tables
    from quarry.session import job_root

    root = job_root(spark, "delete_articles_cascade", folder)
    citation_tables.load_citations(spark, _records(spark, folder), root)
    articles = citation_tables.read_tables(spark, root)["articles"]
    return citation_tables.delete_articles_cascade(spark, root, articles.where(F.col("year").isNull()))


# Citation XML files ----------------------------------------------------------------------------

FILE_SCAN_SCHEMA = """
MedlineCitation struct<
  PMID: string,
  Article: struct<
    ArticleTitle: string,
    Journal: struct<JournalIssue: struct<PubDate: struct<Year: string>>>,
    AuthorList: struct<Author: array<struct<LastName: string>>>
  >,
  MeshHeadingList: struct<MeshHeading: array<struct<DescriptorName: string>>>,
  KeywordList: array<struct<Keyword: array<string>>>
>,
_corrupt_record string
"""


def _count(arr: Column) -> Column:
    """Number of elements, 0 for an absent list (whatever the session's size-of-NULL rule)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def scan_citation_files(spark, paths) -> DataFrame:
    """Read citation XML files (one or many) in one parallel job, one row per PubmedArticle.

    Columns: file_name (base name), record_no (1-based within its file, however the files
    were split), pmid (as written), title (inline markup removed, entities decoded, NULL if
    absent), n_authors, year (PubDate/Year text), n_mesh and has_keyword_list.
    """
    from quarry.operators.ordering import number_in_file_order
    from quarry.sources.xml import scan_xml_records

    r = with_parsed_xml(
        scan_xml_records(spark, paths, "PubmedArticle"), strip_inline_tags_in(F.col("xml"), "ArticleTitle"), FILE_SCAN_SCHEMA, "r"
    )
    mc = F.col("r.MedlineCitation")
    fields = r.select(
        "file_name",
        "file_path",
        "split_start",
        "chunk_id",
        mc["PMID"].alias("pmid"),
        mc["Article"]["ArticleTitle"].alias("title"),
        _count(mc["Article"]["AuthorList"]["Author"]).alias("n_authors"),
        mc["Article"]["Journal"]["JournalIssue"]["PubDate"]["Year"].alias("year"),
        _count(mc["MeshHeadingList"]["MeshHeading"]).alias("n_mesh"),
        mc["KeywordList"].isNotNull().alias("has_keyword_list"),
    )
    # Records are numbered after parsing, so that only the fields above are sorted and not the XML.
    numbered = number_in_file_order(fields, out="record_no")
    return numbered.select("file_name", "record_no", "pmid", "title", "n_authors", "year", "n_mesh", "has_keyword_list")
