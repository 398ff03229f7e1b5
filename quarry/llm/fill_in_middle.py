"""Fill-in-the-middle: move the middle of a text behind its end, so that a model learns to write what is missing.

A text is cut at two ranks, counted in units (words of Latin letters, or single other characters). An indexable skip
list finds the cuts: its lowest lane links short stretches of the text, each express lane above it links several
nodes of the lane below, and every link carries its width in units and in code points. The search goes down the
lanes, adding up the widths of the links it follows, and reads only the one stretch that holds the cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.scratch import send_package
from quarry.llm.words import slices
from quarry.sources.tables import read_table

#: Bytes under a link of the lowest lane, and how many links one link of the next lane spans.
STRETCH, SPAN = 256, 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def mark_starts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of UTF-8 text: whether a unit starts there, and whether a code point does."""
    letter, point = _LETTER[raw], (raw & 0xC0) != 0x80
    unit = point.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return unit, point


class SkipList:
    """The units of one text by rank. Lanes stand from the lowest up; row 0 of a lane has the links' widths in units,
    row 1 in code points."""

    def __init__(self, unit: np.ndarray, point: np.ndarray):
        self.unit, self.point = unit, point
        begin = np.arange(0, len(unit), STRETCH)
        self.lanes = [np.stack([np.add.reduceat(x, begin, dtype=np.int64) for x in (unit, point)])] if len(unit) else []
        while self.lanes and self.lanes[-1].shape[1] > SPAN:
            lane = self.lanes[-1]
            self.lanes.append(np.add.reduceat(lane, np.arange(0, lane.shape[1], SPAN), axis=1))
        self.units, self.points = self.lanes[-1].sum(axis=1).tolist() if self.lanes else (0, 0)

    def find(self, rank: int) -> tuple[int, int]:
        """Byte and code point at which the unit after ``rank`` others starts; the text's end if there is none."""
        if rank >= self.units:
            return len(self.unit), self.points
        node = units = points = 0
        for lane in reversed(self.lanes):
            node *= SPAN
            while units + lane[0, node] <= rank:
                units, points, node = units + int(lane[0, node]), points + int(lane[1, node]), node + 1
        begin = node * STRETCH
        byte = begin + int(np.flatnonzero(self.unit[begin : begin + STRETCH])[rank - units])
        return byte, points + int(np.count_nonzero(self.point[begin:byte]))


def rearrange(text: bytes, cuts: tuple[int, int], form: str) -> bytes:
    """The text with its middle last: prefix, suffix, middle ("psm") or suffix, prefix, middle ("spm")."""
    prefix, middle, suffix = text[: cuts[0]], text[cuts[0] : cuts[1]], text[cuts[1] :]
    first = (PREFIX, prefix, SUFFIX, suffix) if form == "psm" else (SUFFIX, suffix, PREFIX, prefix)
    return b"".join((*first, MIDDLE, middle))


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1) -> DataFrame:
    """Rearrange every whole text of ``docs`` (doc_id, text) for fill-in-the-middle training.

    Returns one row per input row: doc_id, n (units), form ("plain", "psm" or "spm"), prefix_chars and middle_chars
    (code points; null if plain) and output, the new text. Cuts and form follow from a hash of doc_id, so repeated
    ids are cut at the same draws; a null id draws as the empty text. ``plain_percent`` of the texts stay as they are,
    and so do those that are null (read as empty), empty or hold one of the marks; ``spm_percent`` of the others
    start with the suffix.
    """
    send_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def rows_of(batches):
        for rows in slices(batches, "text"):
            texts = rows.column("text").cast(pa.binary()).fill_null(b"")
            begin = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            draw = [rows.column(f"draw{k}").to_pylist() for k in range(4)]
            out = []
            for i, text in enumerate(texts.to_pylist()):
                units = SkipList(*mark_starts(raw[begin[i] : begin[i + 1]]))
                ends = sorted(draw[k][i] % (units.units + 1) for k in (0, 1))
                marked = PREFIX in text or SUFFIX in text or MIDDLE in text
                if not text or marked or draw[2][i] % 100 >= 100 - plain_percent:
                    out.append((units.units, "plain", None, None, text))
                    continue
                form = "spm" if draw[3][i] % 100 < spm_percent else "psm"
                (a, prefix), (b, middle) = map(units.find, ends)
                out.append((units.units, form, prefix, middle - prefix, rearrange(text, (a, b), form)))
            n, form, prefix, middle, output = zip(*out, strict=True)
            columns = [rows.column("doc_id"), pa.array(n, pa.int64()), pa.array(form, pa.string())]
            columns += [pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.select("doc_id", "text", *draws).mapInArrow(rows_of, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` started from."""
    part = F.split(output, "<[PSM]>")
    return (
        F.when(form == "psm", F.concat(F.get(part, F.lit(1)), F.get(part, F.lit(3)), F.get(part, F.lit(2))))
        .when(form == "spm", F.concat(F.get(part, F.lit(2)), F.get(part, F.lit(3)), F.get(part, F.lit(1))))
        .otherwise(output)
    )


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each document was cut, with digests of its new text and of the text rebuilt from that."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
