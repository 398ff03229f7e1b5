"""Which words tell the sources of a corpus apart.

Texts are factored into chunks between white space, without the marks around them. Each task counts the documents that have a chunk; over the whole
corpus, each distinct chunk is then cut into terms just once. Most chunks are so rare that no term of theirs can be in
enough documents. The others' terms are joined back to exact counts of their occurrences in each source, and of distinct
documents where several chunks share a term. From these follow the smoothed frequencies of each source, their distances,
and the terms that a source has more of than its language.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.scratch import Scratch
from quarry.llm.words import Words, slices, words_of
from quarry.sources.tables import read_table

#: ASCII letters and everything beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters that no term has.
MARKS = string.punctuation + string.digits
#: Bytes of text whose chunks are counted together.
BLOCK_BYTES = 12 << 20
#: Bits of the filter that keeps most chunks of no interest out of the second count, whatever the size of the corpus.
FILTER_BITS = 1 << 25
#: What every count is raised by, and the value of a frequency of 1.
SMOOTHING, SCALE = 5, 1_000_000_000


def chunks_of(texts: pa.Array) -> Words:
    """The chunks of the texts, A-Z in lower case: "Word," and "word" are the same one."""
    words = words_of(texts, lower=True)
    bare = pc.ascii_trim(pa.array(words.distinct, pa.string()), characters=MARKS).dictionary_encode()
    return Words(words.text, bare.indices.to_numpy()[words.code], bare.dictionary.to_pylist())


def tally(by: np.ndarray, code: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ``by`` and ``code`` (below ``width``), and how often each occurs."""
    key, n = np.unique(by.astype(np.int64) * width + code, return_counts=True)
    return *np.divmod(key, max(1, width)), n


def count_documents(docs: DataFrame) -> DataFrame:
    """lang, chunk and docs, the number of documents that have the chunk."""

    def counted(batches):
        for rows in slices(batches, "text", BLOCK_BYTES):
            words, lang = chunks_of(rows.column("text")), rows.column("lang").dictionary_encode()
            text, code, _ = tally(words.text, words.code, len(words.distinct))
            own, code, n = tally(lang.indices.to_numpy()[text], code, len(words.distinct))
            columns = [lang.dictionary.take(pa.array(own)), pa.array(words.distinct, pa.string()).take(pa.array(code)), pa.array(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "chunk", "docs"])

    counts = docs.select("text", "lang").mapInArrow(counted, "lang string, chunk string, docs long")
    return counts.groupBy("lang", "chunk").agg(F.sum("docs").alias("docs"))


def chunk_filter(chunks: DataFrame) -> np.ndarray:
    """A bit for each place among ``FILTER_BITS`` that the hash of a chunk names."""
    place = F.pmod(F.xxhash64("chunk"), F.lit(FILTER_BITS)) + 1
    parts = chunks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.collect():  # FILTER_BITS in all
        out[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def count_occurrences(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """Occurrences of ``chunks`` (chunk, shared), and of a few others that the filter lets through: lang, source, chunk,
    doc and n. A chunk that is ``shared`` has a row for each document, with the document's number in doc, else null."""
    wanted, shared = chunk_filter(chunks), chunk_filter(chunks.where("shared"))

    def counted(batches):
        for rows in slices(batches, "text", BLOCK_BYTES):
            words = chunks_of(rows.column("text"))
            width, distinct = len(words.distinct), pa.array(words.distinct, pa.string())
            place = np.fromiter((xxhash.xxh64_intdigest(w, 42) % FILTER_BITS for w in words.distinct), np.int64, width)  # as Spark hashes
            passes, single = ((bits[place >> 3] >> (place & 7) & 1).astype(bool)[words.code] for bits in (wanted, shared))
            lang, source = (rows.column(c).dictionary_encode() for c in ("lang", "source"))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            for by_doc, some in ((False, passes & ~single), (True, passes & single)):
                text = words.text[some]
                own, code, n = tally(text if by_doc else group[text], words.code[some], width)
                doc = rows.column("doc").take(pa.array(own)) if by_doc else pa.nulls(len(n), pa.int64())
                a, b = np.divmod(group[own] if by_doc else own, len(source.dictionary))
                columns = [lang.dictionary.take(pa.array(a)), source.dictionary.take(pa.array(b)), distinct.take(pa.array(code)), doc, pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "chunk", "doc", "n"])

    numbered = docs.select("text", "lang", "source", F.monotonically_increasing_id().alias("doc"))
    counts = numbered.mapInArrow(counted, "lang string, source string, chunk string, doc long, n long")
    return counts.groupBy("lang", "source", "chunk", "doc").agg(F.sum("n").alias("n"))


def count_terms(docs: DataFrame, min_docs: int, scratch: Scratch) -> DataFrame:
    """Occurrences n by lang, source and term. A language has the terms of at least ``min_docs`` of its documents.
    ``docs``: text, lang and source without nulls."""
    chunks = scratch.save(count_documents(docs), "chunks")
    cut = chunks.select("chunk").distinct().select("chunk", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term"))
    terms = scratch.save(chunks.join(cut, "chunk"), "terms")
    # A term is in as many documents as its most frequent chunk at least, and as all of its chunks at most.
    possible = terms.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most")).where(F.col("most") >= min_docs)
    possible = possible.select("lang", "term", (F.col("least") < min_docs).alias("shared"))
    live = scratch.save(terms.drop("docs").join(possible, ["lang", "term"]), "possible-terms")
    scratch.drop(chunks, terms)

    found = scratch.save(count_occurrences(docs, live.select("chunk", "shared")), "occurrences")
    known = found.join(live, ["lang", "chunk"])
    rare = known.where("shared").select("lang", "term", "doc").distinct().groupBy("lang", "term").count().where(F.col("count") < min_docs)
    counts = known.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")).join(rare, ["lang", "term"], "left_anti")
    counts = scratch.save(counts, "counts")
    scratch.drop(live, found)
    return counts


def frequency(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed frequency in whole parts of ``SCALE``, from 1 on."""
    part = F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), (total + SMOOTHING * terms).cast("decimal(20,0)"))
    return part + 1


def distances(values: DataFrame) -> DataFrame:
    """Sums of the differences between all sources: lang, a, b (a < b: numbers of sources) and value. ``values`` has a
    row for each term: lang and values, the frequencies in all sources of the language."""

    def summed(batches):
        for batch in batches:
            lang = batch.column("lang").dictionary_encode()
            for k, name in enumerate(lang.dictionary.to_pylist()):
                rows = np.flatnonzero(lang.indices.to_numpy() == k)
                each = np.stack(batch.column("values").take(pa.array(rows)).to_numpy(zero_copy_only=False))
                a, b = np.triu_indices(each.shape[1], 1)
                value = np.concatenate([np.abs(each[:, [i]] - each[:, i + 1 :]).sum(axis=0) for i in range(each.shape[1])])
                columns = [pa.array([name] * len(a), pa.string()), *(pa.array(x, pa.int64()) for x in (a, b, value))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "value"])

    sums = values.mapInArrow(summed, "lang string, a long, b long, value long")
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language in ``docs`` (text, lang, source) by the frequencies of their terms.

    Returns lang, source, part, item, value and rank. Part "pair": item is another source of the language, value the
    sum of the differences of all frequencies. Part "term": item is one of the ``top`` terms that the source has most
    in excess of its language, value the excess. Nulls count as empty texts; a source without terms is compared like
    any other. The result has a row for each pair of a language's sources, so these should be thousands at most.
    """
    scratch = Scratch(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = count_terms(docs, min_docs, scratch)
    whole = scratch.save(counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")), "terms")
    langs = whole.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = scratch.save(groups.na.fill(0, ["total", "lang_total", "terms"]), "groups")

    own, all_of_lang = frequency(F.col("n"), F.col("total"), F.col("terms")), frequency(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    excess = (
        counts.join(groups, ["lang", "source"])
        .join(whole.drop("by_source"), ["lang", "term"])
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (own - all_of_lang).alias("value"))
        .where("value > 0")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= top)
    )

    side = groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "total", "terms"))).alias("sides"))
    values = F.transform("sides", lambda s: frequency(F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0)), s["total"], s["terms"]))
    apart = distances(whole.join(side, "lang").select("lang", values.alias("values")))
    apart = apart.select("lang", F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("x")).select("lang", "x.*")
    numbered = scratch.save(side.select("lang", F.posexplode("sides").alias("a", "s")).select("lang", "a", "s.source"), "numbered")
    pairs = (
        numbered.join(numbered.select("lang", F.col("a").alias("b"), F.col("source").alias("item")), "lang")
        .where("a != b")
        .join(apart, ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
    )
    return pairs.unionByName(excess)


def audit_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far apart the sources of each language are, and by which terms."""
    return audit_sources(read_table(spark, folder, "documents"))
