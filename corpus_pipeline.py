"""From raw documents to packed training sequences.

Toxic documents go, then exact copies, then near copies; the sources of what is left are mixed to their target
weights, and the result is packed. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quarry.llm.encoding import tokenizer_path
from quarry.llm.exact_dedup import drop_copies
from quarry.llm.mixing import mix_documents
from quarry.llm.ngram_join import drop_similar
from quarry.llm.packing import pack_documents
from quarry.llm.scratch import Scratch
from quarry.llm.toxicity import drop_toxic
from quarry.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; the model learns from the folder's labels."""
    return drop_toxic(docs, read_table(spark, folder, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of texts that share four fifths of their five-word shingles."""
    return drop_similar(docs, n=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in a training sequence."""
    return pack_documents(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return where each piece was packed."""
    scratch, docs = Scratch(spark), read_table(spark, folder, "documents")
    for name, stage in STAGES:
        before, docs = docs, scratch.write_through(partial(stage, spark, docs, folder), name.replace(" ", "-"))
        scratch.drop(before)
    return docs
