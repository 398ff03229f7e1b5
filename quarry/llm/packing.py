"""Pack documents into token sequences of fixed length by the sum-of-squares rule.

Documents are cut only where they are longer than a sequence. The pieces are dealt into bins. A task keeps,
for each gap, the number of open bins with that much room, and puts the next piece where the sum of the
squares of these counts becomes smallest. Bins so close up evenly instead of piling up with one useless gap.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import encoded, tokenizer_path
from quarry.llm.scratch import Scratch
from quarry.sources.tables import read_table

#: Pieces that one task packs together; about a thousandth of the room is lost for each thousand bins.
PIECES_PER_GROUP = 4000


def cut_pieces(docs: DataFrame, definition: str, length: int, end_id: int) -> DataFrame:
    """Encode whole texts and cut them: doc_id, row, piece, start, length, ids_crc32 (ids as little-endian
    unsigned 32-bit integers). A null text is empty: one piece with the end id."""

    def pieces(batches):
        for rows, ids, begin in encoded(batches, definition, end_id):
            ids = ids.astype("<u4")
            size = np.diff(begin)
            count = -(-size // length)
            doc = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            n = np.minimum(length, size[doc] - start)
            crc = [zlib.crc32(ids[a : a + k]) for a, k in zip((begin[doc] + start).tolist(), n.tolist(), strict=True)]
            keys = rows.select(["row", "doc_id"]).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(piece, pa.int32()), pa.array(start), pa.array(n), pa.array(crc, pa.int64())],
                names=["row", "doc_id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(pieces, f"row long, doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def sum_of_squares(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset for each length (1 to ``room``), placed in the given order.

    Putting a piece of length s into a bin with gap g turns one bin of gap g into one of gap g - s, which
    changes the sum of squares by 2 * (count[g - s] - count[g]) + 2; a full bin counts as closed. Of equal
    choices the tightest gap wins, and an open bin wins over a new one.
    """
    count = np.zeros(room + 1, np.int64)
    bins: list[list[int]] = [[] for _ in range(room + 1)]
    number, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    far = np.iinfo(np.int64).max
    for i, s in enumerate(lengths.tolist()):
        had = count[s:room]
        change = np.where(had > 0, 2 * (count[: room - s] - had) + 2, far)
        if len(change) and had[0]:
            change[0] = 1 - 2 * had[0]
        k = int(change.argmin()) if len(change) else 0
        if len(change) and change[k] < far and change[k] <= 2 * count[room - s] + 1:
            gap = s + k
            b = bins[gap].pop()
            count[gap] -= 1
        else:
            gap, b = room, made
            made += 1
        number[i], offset[i] = b, room - gap
        if gap > s:
            bins[gap - s].append(b)
            count[gap - s] += 1
    return number, offset


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, pieces_per_group: int = PIECES_PER_GROUP
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    ``end_id`` closes every document. Returns one row per piece: row (numbers the input rows), doc_id, piece,
    start, length, ids_crc32, sequence_id and offset; the pieces of a sequence follow each other without a
    gap. Repeated rows are packed each on their own; an empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    pieces = scratch.save(cut_pieces(rows, definition, length, end_id), "pieces")
    full = F.col("length") == length
    groups = -(-pieces.where(~full).count() // pieces_per_group)

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        # Long pieces first: short ones then fill what is left. The order is total, so reruns agree.
        group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True], ignore_index=True)
        number, group["offset"] = sum_of_squares(group["length"].to_numpy(), length)
        group["sequence_id"] = number * max(1, groups) + key[0]
        return group.drop(columns="pack_group")

    columns = [*pieces.columns, "sequence_id", "offset"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    packed = (
        pieces.where(~full)
        .withColumn("pack_group", F.pmod(F.xxhash64("row", "piece"), F.lit(max(1, groups))))
        .groupBy("pack_group")
        .applyInPandas(pack, f"{schema}, offset long, sequence_id long")
    )
    # Full pieces are sequences of their own, numbered below zero by where they stand.
    alone = scratch.save(pieces.where(full).withColumn("sequence_id", -1 - F.monotonically_increasing_id()), "alone")
    return packed.select(columns).union(alone.withColumn("offset", F.lit(0).cast("long")).select(columns))


def pack_documents_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path(tokenizer_dir)).drop("row")
