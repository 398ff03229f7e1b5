"""Words of whole texts as numpy arrays, batch by batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once in a task; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: Rows handled at once at most.
SLICE_ROWS = 4096


@dataclass
class Words:
    """``text[i]`` and ``code[i]``: in which text the i-th word stands, and its place in ``distinct``."""

    text: np.ndarray
    code: np.ndarray
    distinct: list[str]


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most ``SLICE_ROWS`` rows and about ``most`` bytes of text, to bound a
    task's memory."""
    for batch in batches:
        if batch.num_rows:
            size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(size, dtype=np.int64) // most * batch.num_rows + np.arange(len(size)) // SLICE_ROWS
            edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(size)]
            for a, b in zip(edges, edges[1:], strict=False):
                yield batch.slice(a, b - a)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space (space and \\x09 to \\x0D). A null text has no words."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    coded = lists.flatten().dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    code = coded.indices.to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    distinct = coded.dictionary.to_pylist()
    if "" in distinct:  # the split leaves empty strings at the ends of a text
        full = code != distinct.index("")
        text, code = text[full], code[full]
    return Words(text, code, distinct)


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Regroup sorted batches so that rows with equal integer ``keys`` stay together: rows, and where each
    run of equal keys begins (one entry more than runs). Holds one batch and the run that crosses its end."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
        rows = pa.Table.from_batches(held).combine_chunks().to_batches() if held else []
        if rows:
            key = np.stack([rows[0].column(k).to_numpy(zero_copy_only=False) for k in keys])
            edges = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), key.shape[1]]
            if batch is not None:
                held = [rows[0].slice(edges[-2])]
                edges.pop()
            if len(edges) > 1:
                yield rows[0].slice(0, edges[-1]), edges
