"""Token ids in binary shard files with constant-time access by document key.

A shard holds the documents of one range of keys, in ascending order: a JSON header line, then the arrays it
lists (keys, where each document's ids begin, the index) and the raw ids. The index is a minimal perfect
hash: a key's bucket gives a displacement, key and displacement give a slot, and each slot of a table without
free places holds the document's number and a fingerprint of its key, which tells strangers apart.
"""

from __future__ import annotations

import json
import posixpath
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.encoding import encoded, tokenizer_path
from quarry.llm.scratch import Scratch
from quarry.sources.tables import read_table

KEYS_PER_BUCKET = 2
#: Displacements tried at once.
TRIED = 32


def mix(x: np.ndarray | int, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit integers (the finalizer of the SplitMix64 generator)."""
    with np.errstate(over="ignore"):
        x = np.asarray(x).astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> dict[str, np.ndarray]:
    """Minimal perfect hash of distinct 64-bit ``keys``: hash and displace, largest buckets first.

    A bucket with one key needs no search: its displacement names a free slot directly, below zero.
    """
    n = len(keys)
    buckets = max(1, -(-n // KEYS_PER_BUCKET))
    bucket = (mix(keys, 1) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    size = np.bincount(bucket, minlength=buckets)
    begin = np.cumsum(size) - size
    move, document, taken = np.zeros(buckets, np.int64), np.zeros(n, np.int32), np.zeros(n, bool)
    for b in np.argsort(-size, kind="stable"):
        if size[b] < 2:
            break
        members = order[begin[b] : begin[b] + size[b]]
        d = np.arange(1, TRIED + 1)
        while True:
            tried = (mix_each(keys[members], 1 + d[:, None]) % np.uint64(n)).astype(np.int64)
            fits = ~taken[tried].any(axis=1) & (np.diff(np.sort(tried, axis=1), axis=1) > 0).all(axis=1)
            if fits.any():
                break
            d += TRIED
        k = int(fits.argmax())
        d, slots = d[k], tried[k]
        move[b], taken[slots], document[slots] = d, True, members
    single = np.flatnonzero(size == 1)
    free = np.flatnonzero(~taken)
    move[single], document[free] = -1 - free, order[begin[single]]
    return {"move": move, "document": document, "print": (mix(keys[document], 0) >> np.uint64(32)).astype(np.uint32)}


class Shard:
    """One shard file, read into memory. ``get`` finds a document by its key in constant time."""

    def __init__(self, raw: bytes):
        head, _, body = raw.partition(b"\n")
        at = 0
        for name, kind, n in json.loads(head)["arrays"]:
            setattr(self, name, np.frombuffer(body, kind, n, at))
            at += np.dtype(kind).itemsize * n

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The documents' places in the shard; -1 for keys that it doesn't hold."""
        n = len(self.document)
        if not n:
            return np.full(len(keys), -1)
        move = self.move[(mix(keys, 1) % np.uint64(len(self.move))).astype(np.int64)]
        with np.errstate(over="ignore"):
            hashed = mix_each(keys, 1 + np.maximum(move, 0)) % np.uint64(n)
        slot = np.where(move < 0, -1 - move, hashed.astype(np.int64))
        same = self.print[slot] == (mix(keys, 0) >> np.uint64(32)).astype(np.uint32)
        return np.where(same, self.document[slot], -1)

    def ids(self, place: int) -> np.ndarray:
        """Ids of the document at a place, its end id included."""
        return self.payload[self.begin[place] : self.begin[place + 1]]

    def get(self, key: int, repeat: int = 0) -> np.ndarray | None:
        """Ids of the document with this id (of the ``repeat``-th row with it), or None."""
        place = int(self.find(np.array([entry_key(np.array([key]), np.array([repeat]))[0]]))[0])
        return None if place < 0 else self.ids(place)


def mix_each(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """``mix`` with a seed of its own for each key."""
    with np.errstate(over="ignore"):
        return mix(np.asarray(keys).astype(np.uint64) + seeds.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 0)


def entry_key(doc_ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """Key of a row: its doc_id, told apart from earlier rows with the same one."""
    with np.errstate(over="ignore"):
        return doc_ids.astype(np.int64).astype(np.uint64) + mix(repeats, 5) * (repeats > 0).astype(np.uint64)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI such as ``file:/a`` or ``hdfs://host/a``."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def write_shard(path: str, doc_ids: np.ndarray, missing: np.ndarray, repeats: np.ndarray, sizes: np.ndarray, ids: list[np.ndarray]) -> None:
    """Write one shard under another name, then move it: readers only ever see whole files."""
    payload = np.concatenate(ids)
    arrays = {
        "doc_id": doc_ids.astype("<i8"),
        "missing": missing.astype("u1"),
        "repeat": repeats.astype("<i4"),
        "begin": np.concatenate([[0], np.cumsum(sizes)]).astype("<i8"),
        **build_index(entry_key(doc_ids, repeats)),
        "payload": payload.astype("<u2" if not len(payload) or payload.max() < 1 << 16 else "<u4"),
    }
    store, target = _open(path)
    store.create_dir(posixpath.dirname(target), recursive=True)
    with store.open_output_stream(part := f"{target}.{uuid.uuid4().hex}") as f:
        f.write(json.dumps({"arrays": [(k, v.dtype.str, len(v)) for k, v in arrays.items()]}).encode() + b"\n")
        for v in arrays.values():
            f.write(v.tobytes())
    store.move(part, target)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, shard_tokens: int = 1 << 24) -> DataFrame:
    """Encode the whole texts of ``docs`` (doc_id, text) and write them under ``path`` in ascending doc_id order.

    doc_id must be an integer. ``end_id`` closes each document; a null text is empty. Rows with equal ids
    are all written, ordered by text; null ids come first. Returns the manifest, a row per shard: file,
    documents, tokens, first (the number of ids in all earlier shards).
    """
    scratch = Scratch(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def write(batches):
        part, number, last, held = TaskContext.get().partitionId(), 0, (None, -1), []

        def flush():
            nonlocal number, held
            columns = [np.concatenate([h[k] for h in held]) for k in range(4)]
            file = posixpath.join(path, f"shard-{part:06d}-{number:04d}.ids")
            write_shard(file, *columns, [h[4] for h in held])
            out = pa.RecordBatch.from_pydict(
                {"part": [part], "number": [number], "file": [file], "documents": [len(columns[0])], "tokens": [int(columns[3].sum())]},
                schema=pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()), ("documents", pa.int64()), ("tokens", pa.int64())]),
            )
            number, held = number + 1, []
            return out

        for rows, ids, begin in encoded(batches, definition, end_id):
            column = rows.column("doc_id")
            missing = column.is_null().to_numpy(zero_copy_only=False)
            doc_ids = pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            repeats = np.zeros(len(doc_ids), np.int64)
            for i in range(len(doc_ids)):
                last = (doc_ids[i], last[1] + 1 if doc_ids[i] == last[0] else 0)
                repeats[i] = last[1]
            held.append((doc_ids, missing, repeats, np.diff(begin), ids))
            if sum(len(h[4]) for h in held) >= shard_tokens:
                yield flush()
        if held:
            yield flush()

    ranged = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    shards = ranged.mapInArrow(write, "part int, number int, file string, documents long, tokens long")
    written = scratch.save(shards, "manifest")
    from_start = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    return written.select("file", "documents", "tokens", F.coalesce(F.sum("tokens").over(from_start), F.lit(0)).alias("first"))


def read_shard(file: str) -> Shard:
    store, path = _open(file)
    with store.open_input_stream(path) as f:
        return Shard(f.read())


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Read every document back through its shard's index: doc_id, start (ids of all documents before it),
    n_tokens (with the end id), ids_crc32 (ids as little-endian unsigned 32-bit integers)."""

    def read(batches):
        for batch in batches:
            for file, first in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist(), strict=True):
                shard = read_shard(file)
                places = shard.find(entry_key(shard.doc_id, shard.repeat))
                if not np.array_equal(places, np.arange(len(places))):
                    raise ValueError(f"{file}: the index doesn't lead to the documents' places")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.doc_id, mask=shard.missing.astype(bool)),
                        pa.array(shard.begin[:-1] + first),
                        pa.array(np.diff(shard.begin)),
                        pa.array([zlib.crc32(shard.ids(p).astype("<u4")) for p in places.tolist()], pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = manifest.select("file", "first")
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_files_job(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold."""
    path = Scratch(spark).path("token-files")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(tokenizer_dir)))
