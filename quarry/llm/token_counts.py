"""Token counts that follow edits without encoding whole texts again.

A text is cut before white space into segments of some words. They are the leaves of a tree whose inner nodes
hold sums of tokens; the root has the count of the text. An edit re-encodes the segments it touches, together
with a neighbour where the edit meets its edge, and updates the sums on their way to the root.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.llm.encoding import encoder, tokenizer_path
from quarry.llm.scratch import send_package
from quarry.llm.words import slices

#: Characters of a segment, up to the next white space.
SEGMENT = 400
#: Where a text may be cut: the tokenizer drops white space, so no token reaches across it.
CUT = re.compile(r"[ \t-\r]")


def segments(text: str) -> list[str]:
    """Cut a text before white space into pieces of about ``SEGMENT`` characters."""
    out, at = [], 0
    while found := CUT.search(text, at + SEGMENT):
        out.append(text[at : found.start()])
        at = found.start()
    return [*out, text[at:]]


def build_tree(leaves: np.ndarray) -> np.ndarray:
    """Sums in heap order: node i has children 2i and 2i + 1, the root is 1, leaves fill the last half."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * width, np.int64)
    tree[width : width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        tree[width : 2 * width] = tree[2 * width : 4 * width].reshape(-1, 2).sum(axis=1)
    return tree


def apply_edit(text: str, sizes: list[int], start: int, removed: int, inserted: str) -> tuple[str, int, int, str]:
    """Apply one edit. ``sizes`` (characters of each segment) follows it. Returns the new text, the first and
    last segment touched, and the text that is now in the first one; the others up to the last become empty."""
    start = min(max(start, 0), len(text))
    end = min(start + max(removed, 0), len(text))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    first = max(0, int(np.searchsorted(begin, start, side="left")) - 1)  # an edit at the edge takes both sides
    last = min(len(sizes) - 1, max(first, int(np.searchsorted(begin, end, side="right")) - 1))
    piece = text[begin[first] : start] + inserted + text[end : begin[last + 1]]
    text = text[: begin[first]] + piece + text[begin[last + 1] :]
    sizes[first : last + 1] = [len(piece)] + [0] * (last - first)
    return text, first, last, piece


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of whole texts: doc_id, text, n_tokens, sizes (characters of each segment) and tree.
    A null text counts as empty."""
    send_package(docs.sparkSession)
    definition = open(tokenizer_file, encoding="utf-8").read()

    def count(batches):
        for rows in slices(batches, "text"):
            parts = [segments(t or "") for t in rows.column("text").to_pylist()]
            _, begin = encoder(definition).encode(pa.array([s for p in parts for s in p], pa.string()))
            tokens, at, trees = np.diff(begin), 0, []
            for p in parts:
                trees.append(build_tree(tokens[at : at + len(p)]))
                at += len(p)
            columns = [*rows.select(["doc_id", "text"]).columns, pa.array([int(t[1]) if len(t) > 1 else int(t.sum()) for t in trees], pa.int64())]
            columns += [pa.array([[len(s) for s in p] for p in parts], pa.list_(pa.int32())), pa.array(trees, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text", "n_tokens", "sizes", "tree"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, text string, n_tokens long, sizes array<int>, tree array<long>"
    )


def recount(counted: DataFrame, edits: DataFrame, tokenizer_file: str) -> DataFrame:
    """Apply ``edits`` (doc_id, edit_no, start, removed, inserted) to texts that ``count_tokens`` counted.

    Edits of a text take effect in the order of edit_no, each on the result of the one before: from character
    ``start`` on, ``removed`` characters give way to ``inserted``; places beyond the text mean its end, null
    numbers 0 and a null insertion nothing. Returns the columns of ``counted`` with before (the earlier count)
    and encoded (characters encoded again). Edits of unknown documents are ignored.
    """
    definition = open(tokenizer_file, encoding="utf-8").read()
    edit = F.struct("edit_no", "start", "removed", "inserted")
    lists = edits.groupBy("doc_id").agg(F.array_sort(F.collect_list(edit)).alias("edits"))  # one text's edits

    def follow(batches):
        for rows in slices(batches, "text"):
            out = []
            for row in rows.to_pylist():
                text, sizes, tree = row["text"] or "", row["sizes"], np.array(row["tree"], np.int64)
                width, before, encoded = max(1, len(tree) // 2), row["n_tokens"], 0
                for e in row.pop("edits") or []:
                    text, first, last, piece = apply_edit(text, sizes, e["start"] or 0, e["removed"] or 0, e["inserted"] or "")
                    ids, _ = encoder(definition).encode(pa.array([piece]))
                    encoded += len(piece)
                    for leaf, tokens in zip(range(first, last + 1), [len(ids)] + [0] * (last - first), strict=True):
                        node, change = width + leaf, tokens - tree[width + leaf]
                        while change and node:
                            tree[node] += change
                            node //= 2
                out.append(row | {"text": text, "n_tokens": int(tree[1]), "tree": tree.tolist(), "before": before, "encoded": encoded})
            yield pa.RecordBatch.from_pylist(out, schema)

    plan = counted.withColumns({"before": F.lit(0).cast("long"), "encoded": F.lit(0).cast("long")})
    schema = to_arrow_schema(plan.schema)
    return counted.join(lists, "doc_id", "left").select(*counted.columns, "edits").mapInArrow(follow, plan.schema)


def recount_documents(docs: DataFrame, edits: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count all documents, apply the edits and return doc_id, before, n_tokens and encoded."""
    file = tokenizer_path(tokenizer_dir)
    return recount(count_tokens(docs, file), edits, file).select("doc_id", "before", "n_tokens", "encoded")
