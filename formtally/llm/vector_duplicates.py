"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, so a high cosine is a small distance.  In each of
several tables a vector's bucket is given by random projections, shifted and cut
into steps: vectors close to each other mostly fall into the same steps.  All
vectors that share a bucket are compared by exact cosine.

With the default parameters a pair right at cosine 0.9 meets in some table with
a chance of 97 %, one at 0.95 with more than 99.8 %.

Equal vectors are merged first and count by their number.  A pair is counted in
the first table where it meets, so links need no list of pairs; each bucket gives
link counts and only as many links as connect its members.  Crowded buckets are
compared in chunks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.buckets import cells, deal
from formtally.llm.vectors import given, matrix, unit
from formtally.operators.components import component_labels
from formtally.session import materialize

TABLES, PROJECTIONS, STEP = 20, 12, 2.5
BUCKET_LIMIT = 2048
_ROWS = 512


def _buckets(vectors: np.ndarray, seed: int) -> np.ndarray:
    """A bucket number per vector (rows) and table (columns)."""
    draw = np.random.default_rng([seed, vectors.shape[1]])
    lines = draw.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((unit(vectors) @ lines + draw.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
    mix = draw.integers(1, 1 << 62, (PROJECTIONS,)) | 1
    return (steps.reshape(-1, TABLES, PROJECTIONS) * mix).sum(axis=2)


def near_duplicates(table: DataFrame, least_cosine: float = 0.9, vec_id: str = "vec_id",
                    vector: str = "embedding", seed: int = 29) -> DataFrame:
    """``(vec_id, n_links, component_id)`` per row of ``table``.

    ``n_links`` counts the other vectors at ``least_cosine`` or more;
    ``component_id`` is the smallest id reachable over such links, the vector's
    own included.  Vectors that are null, zero or hold null or non-finite parts
    link with nothing, nor do vectors of different length.  Rows that repeat an
    id are vectors of their own that share a component; a null id has no
    component and links with nothing.
    """
    classes = materialize(given(table, vec_id, vector).groupBy("vector").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("class", F.xxhash64("vector")), "vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                found = _buckets(matrix(rows.column("vector")), seed)
                lists = pa.ListArray.from_arrays(np.arange(0, found.size + 1, TABLES, dtype=np.int32), found.ravel())
                yield pa.record_batch([*rows.columns, lists], [*rows.schema.names, "buckets"])

    kind = classes.schema["vector"].dataType.simpleString()
    columns = f"vector {kind}, first bigint, n bigint, class bigint, buckets array<bigint>"
    met = classes.mapInArrow(hashed, columns).select(
        "*", F.posexplode("buckets").alias("tab", "bucket"), F.size("vector").alias("dims"))
    keys = ["tab", "dims", "bucket"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in cells(batches, ["cell", *keys]):
            found = [_compare(rows.slice(a, b - a), least_cosine)
                     for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if b - a > 1]
            a, b, links = np.concatenate(found, axis=1) if found else np.empty((3, 0), np.int64)
            yield pa.record_batch([pa.array(a), pa.array(b), pa.array(links)], ["a", "b", "links"])

    found = materialize(deal(met, keys, "class", BUCKET_LIMIT)
                        .mapInArrow(compared, "a bigint, b bigint, links bigint"), "links")
    links = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    # Classes are told apart by a hash here, since a repeated id can stand for several of them.
    named = classes.select("class", "first")
    pairs = (found.where("links = 0").join(named, F.col("a") == F.col("class")).select(F.col("first").alias("a"), "b")
             .join(named, F.col("b") == F.col("class")).select("a", F.col("first").alias("b")))
    components = component_labels(pairs)
    by_class = materialize(classes.join(links, F.col("class") == F.col("a"), "left")
                           .join(components, F.col("first") == F.col("node"), "left")
                           .select("vector", (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                                   F.coalesce("component", "first").alias("component_id")), "links")
    every = table.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(vector).alias("vector"))
    known = every["vector"] == by_class["vector"]
    return (every.join(by_class, known & every["vec_id"].isNotNull(), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id")))


def _compare(rows: pa.Table, least_cosine: float) -> np.ndarray:
    """Rows ``a, b, links`` of one bucket: link counts (``b`` is 0) and connecting links (``links`` is 0)."""
    vectors = unit(matrix(rows["vector"]))
    n, ids, chunk = (rows[name].to_numpy() for name in ("n", "class", "chunk"))
    linked = np.empty((len(ids), len(ids)), bool)
    for begin in range(0, len(ids), _ROWS):
        linked[begin:begin + _ROWS] = vectors[begin:begin + _ROWS] @ vectors.T >= least_cosine
    np.fill_diagonal(linked, False)
    if not rows["own"][0].as_py():
        linked &= chunk[:, None] != chunk
    if not linked.any():
        return np.empty((3, 0), np.int64)
    linked |= linked.T
    buckets = matrix(rows["buckets"], dtype=np.int64)
    for earlier in range(rows["tab"][0].as_py()):
        linked &= buckets[:, earlier, None] != buckets[:, earlier]
    counts = linked @ n
    found = [np.stack([ids, np.zeros_like(ids), counts])[:, counts > 0]]
    left = counts > 0
    while left.any():
        reached = [int(left.argmax())]
        left[reached] = False
        while reached:
            node = reached.pop()
            new = np.flatnonzero(linked[node] & left)
            left[new] = False
            reached += new.tolist()
            found.append(np.stack([np.full(len(new), ids[node]), ids[new], np.zeros_like(new)]))
    return np.concatenate(found, axis=1)
