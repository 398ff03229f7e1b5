"""Near-duplicate vectors found by spherical-cap filters.

A filter is a direction; a vector is filed under every filter that it comes close enough to, and vectors with
a high cosine almost surely share one. The directions form a product code: each is a pair of short directions
from two random codes, one for either half of the vector. So a few hundred products decode a vector to all of
the many thousands of directions it exceeds. Vectors under the same filter are then compared exactly.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.scratch import Scratch
from quarry.llm.words import runs
from quarry.sources.tables import read_table

#: Short directions for each half; filters are all their pairs.
CODE = 128
#: How many standard deviations a random vector must exceed to be filed: about 30 filters for each vector.
HEIGHT = 2.9
#: Filters that every vector gets at least, the next best ones if need be.
LEAST = 16
#: Vectors compared with each other at once; larger cells are cut into pairs of blocks.
BLOCK = 1024


@lru_cache(maxsize=8)
def codes(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The two random codes for vectors of this size; the same in every task."""
    rng = np.random.default_rng(size)
    halves = [rng.standard_normal((n, CODE)) for n in (size // 2, size - size // 2)]
    return tuple(h / np.maximum(1e-12, np.linalg.norm(h, axis=0)) for h in halves)


def decode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and filter number for all filters that the unit vectors exceed, and at least their ``LEAST`` best.

    Short directions that can't reach the height with the best partner are left out first.
    """
    left, right = codes(unit.shape[1])
    a, b = unit[:, : len(left)] @ left, unit[:, len(left) :] @ right
    best = (np.sort(a)[:, -LEAST:, None] + np.sort(b)[:, None, -LEAST:]).reshape(len(unit), -1)
    height = np.minimum(HEIGHT / np.sqrt(unit.shape[1] / 2), np.sort(best)[:, -LEAST] - 1e-12)
    row, i = np.nonzero(a + b.max(axis=1)[:, None] >= height[:, None])
    pair, j = np.nonzero(a[row, i][:, None] + b[row] >= height[row][:, None])
    return row[pair], i[pair] * CODE + j


def prepare(vectors: DataFrame) -> DataFrame:
    """vec_id, label, unit (the vector's direction in double precision) and its digest; both null if the
    vector can't be compared."""

    def units(batches):
        for batch in batches:
            out = []
            for v in batch.column("embedding").to_pylist():
                x = np.array(v if v is not None and None not in v else [], float)
                size = np.linalg.norm(x) if np.isfinite(x).all() else 0.0
                out.append((x / size).tobytes() if size > 0 and np.isfinite(size) else None)
            digests = [u and hashlib.blake2b(u, digest_size=16).digest() for u in out]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(out, pa.binary()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "unit", "digest"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, unit binary, digest binary"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(units, schema)


def file_vectors(distinct: DataFrame) -> DataFrame:
    """One row per vector and filter: id, label, copies, unit, filters (all of the vector's), filter."""

    def filed(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                raw = rows.column("unit").to_pylist()
                size = np.array([len(u) // 8 for u in raw])
                for n in np.unique(size):
                    some = np.flatnonzero(size == n)
                    row, number = decode(np.frombuffer(b"".join(raw[i] for i in some), float).reshape(-1, n))
                    number = number + int(n) * CODE * CODE  # vectors of another size never meet
                    lists = np.split(number, np.flatnonzero(np.diff(row)) + 1)
                    taken = rows.take(pa.array(some[row]))
                    each = pa.array(lists, pa.list_(pa.int64())).take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*taken.columns, each, pa.array(number)], names=[*taken.schema.names, "filters", "filter"])

    kind = distinct.schema["label"].dataType.simpleString()
    return distinct.select("id", "label", "copies", "unit").mapInArrow(
        filed, f"id long, label {kind}, copies long, unit binary, filters array<long>, filter long"
    )


def compare(ids, copies, part, unit, filters, number: int, across: bool, cosine: float) -> tuple[np.ndarray, ...]:
    """Compare the vectors under filter ``number``, or those of two blocks ``across``. For each one with a
    link: its id, how many vectors it links to (pairs with an earlier common filter are left to that), and
    the smallest id it reaches here."""
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    if across:
        near &= part[:, None] != part[None, :]
    some = np.flatnonzero(near.any(axis=1))
    if not len(some):
        return ids[:0], ids[:0], ids[:0]
    near, ids = near[np.ix_(some, some)], ids[some]
    earlier = [f[f < number] for f in map(filters.__getitem__, some.tolist())]
    seen, at = np.unique(np.concatenate(earlier), return_inverse=True)
    has = np.zeros((len(some), len(seen)), np.float32)
    has[np.repeat(np.arange(len(some)), [len(f) for f in earlier]), at] = 1
    links = (near & (has @ has.T == 0)) @ copies[some]
    reach = ids
    while True:
        least = np.minimum(reach, np.where(near, reach[None, :], ids.max()).min(axis=1))
        if (least == reach).all():
            return ids, links, reach
        reach = least


def compare_cells(cells: DataFrame, cosine: float) -> DataFrame:
    """Compare within each cell (label, filter, p, q). The cells of a task come one after another, sorted, so
    a task holds one batch of rows and the cell that crosses its end."""
    keys = ["label", "filter", "p", "q"]

    def compared(batches):
        for rows, edges in runs(batches, ["label_no", *keys[1:]]):
            key = np.stack([rows.column(k).to_numpy() for k in keys[1:]])
            ids, copies, part = (rows.column(c).to_numpy() for c in ("id", "copies", "part"))
            unit, filters = rows.column("unit").to_pylist(), rows.column("filters")
            for a, b in zip(edges, edges[1:], strict=False):
                if b - a > 1:
                    some = np.frombuffer(b"".join(unit[a:b]), float).reshape(b - a, -1)
                    lists = [f.values.to_numpy() for f in filters[a:b]]
                    number, p, q = key[:3, a].tolist()
                    found = compare(ids[a:b], copies[a:b], part[a:b], some, lists, number, p != q, cosine)
                    if len(found[0]):
                        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found], names=["id", "links", "reach"])

    numbered = cells.withColumn("label_no", F.xxhash64("label"))
    return numbered.repartition(*keys).sortWithinPartitions("label_no", *keys).mapInArrow(compared, "id long, links long, reach long")


def link_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the rows of ``vectors`` (vec_id, embedding, label) with equal labels and at least this cosine.

    Returns one row per input row: vec_id, n_links (rows linked directly), component_id (the smallest vec_id
    that links reach) and kept (whether that is its own). Rows with a null label or vec_id, and vectors that
    are null, zero or hold null or non-finite numbers, link with nothing. Copies are compared once and
    counted by number. No link under ``cosine`` is given; a pair at 0.98 is found in about 999 of 1000 cases.
    """
    scratch = Scratch(vectors.sparkSession)
    rows = scratch.save(prepare(vectors), "vectors")
    usable = rows.where("vec_id is not null and label is not null and digest is not null")
    key = ["label", "digest"]
    classes = scratch.save(
        usable.groupBy(key).agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")), "classes"
    )
    filed = scratch.save(file_vectors(classes), "filters")
    large = filed.groupBy("label", "filter").count().where(F.col("count") > BLOCK)
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)).cast("int")
    dealt = (
        filed.join(scratch.save(large, "large"), ["label", "filter"], "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("p", F.least("part", "other"))
        .withColumn("q", F.greatest("part", "other"))
        .drop("count", "other")
    )
    found = scratch.save(compare_cells(dealt, cosine), "links")
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")), scratch)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    outcome = classes.join(links, "id", "left").join(reached.withColumnRenamed("node", "id"), "id", "left")
    outcome = outcome.select(
        *key,
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    linked = usable.select("vec_id", *key).join(outcome, key).select("vec_id", "n_links", "component_id")
    alone = rows.where("vec_id is null or label is null or digest is null").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def link_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
