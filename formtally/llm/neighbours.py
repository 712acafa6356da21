"""Nearest neighbours by multi-index hashing over learned binary codes.

Codes come from rotations learned on a sample: each turns the vectors so that
their signs lose as little as possible (iterative quantisation).  Several
rotations together give 256 bits.

The rows are dealt to blocks, and each block indexes its codes by every 16-bit
substring.  A code within Hamming radius r of the query agrees with it in some
substring up to r/16 bits, so probing all substring values that close finds every
code within the radius.  The radius grows until enough codes are found, and all
of them are ranked by exact cosine on the original vectors.

Every query visits every block, and a block sends back only its few best, so no
task holds more than one block and no list grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.llm.samples import drawn
from formtally.llm.vectors import given, matrix, unit
from formtally.session import materialize

#: Most vectors the rotations are learned from, drawn evenly by hash.
FIT_ROWS = 10_000
BITS, SUBSTRING = 256, 16
BLOCK_ROWS = 16_384
#: A block's radius grows until it has found this many codes.
ENOUGH = 400
_VALUES = np.arange(1 << SUBSTRING, dtype=np.uint16)
_BY_WEIGHT = _VALUES[np.argsort(np.bitwise_count(_VALUES), kind="stable")]
_WITHIN = np.cumsum(np.bincount(np.bitwise_count(_VALUES)))
#: Substring radii tried in turn; the last one covers all values.
_RADII = (0, 1, 3, 6, SUBSTRING)


def learn_rotations(sample: np.ndarray, seed: int = 13) -> np.ndarray:
    """Rotations side by side, as many as give ``BITS`` columns or more."""
    draw = np.random.default_rng(seed)
    sample, size = unit(sample), sample.shape[1]
    rotations = []
    for _ in range(math.ceil(BITS / size)):
        turn, _ = np.linalg.qr(draw.standard_normal((size, size)))
        for _ in range(15):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ turn))
            turn = left @ right
        rotations.append(turn)
    return np.concatenate(rotations, axis=1)[:, :BITS]


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The code of each vector as 16-bit substrings."""
    return np.packbits(vectors @ rotations > 0, axis=1).view(np.uint16)


class CodeIndex:
    """One block of vectors, indexed by every substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotations: np.ndarray):
        self.ids, self.vectors, self._rotations = ids, unit(vectors), rotations
        self._codes = codes(self.vectors, rotations)
        self._rows = [np.argsort(column, kind="stable") for column in self._codes.T]
        self._begins = [np.concatenate([[0], np.cumsum(np.bincount(column, minlength=1 << SUBSTRING))])
                        for column in self._codes.T]

    def _within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows that agree with ``code`` in some substring up to ``radius`` bits."""
        found = np.zeros(len(self.ids), bool)
        probes = _BY_WEIGHT[:_WITHIN[radius]]
        for value, rows, begins in zip(code, self._rows, self._begins):
            at = (probes ^ value).astype(np.int64)
            first, sizes = begins[at], begins[at + 1] - begins[at]
            first, sizes = first[sizes > 0], sizes[sizes > 0]
            offsets = np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            found[rows[offsets + np.arange(len(offsets))]] = True
        return np.flatnonzero(found)

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the best ``k``, nearest first, ties to the smaller id."""
        query = unit(query[None])
        code = codes(query, self._rotations)[0]
        for radius in _RADII:
            rows = self._within(code, radius)
            # Beyond this distance a code may have been missed.
            sure = len(code) * (radius + 1) - 1
            rows = rows[np.bitwise_count(self._codes[rows] ^ code).sum(axis=1) <= sure]
            if len(rows) >= ENOUGH:
                break
        scores = np.einsum("ij,j->i", self.vectors[rows], query[0])
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[best]], scores[best]


def nearest(table: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
            vector: str = "embedding", fit_rows: int = FIT_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of ``table`` nearest to each query row by cosine.

    ``is_query`` is a condition on ``vec_id``.  A row is no neighbour of itself;
    ties go to the smaller id.  Vectors that are null, zero or hold null or
    non-finite parts take no part, and vectors of different length never meet.
    A query with fewer than ``k`` other rows gets them all.  A repeated row counts once,
    and of different vectors with one id the smallest, part by part, stands for it.
    """
    rows = _one_each(materialize(given(table, vec_id, vector), "vectors"))
    # Equal vectors are searched once; of each, the k+1 smallest ids can matter.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    classes = materialize(rows.withColumn("place", place).where(F.col("place") <= k + 1)
                          .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                          .withColumn("class", F.col("ids")[0]).withColumn("dims", F.size("vector")), "vectors")
    asked = materialize(rows.where(is_query).join(classes, "vector").select("vec_id", "class"), "queries")
    rotations = _rotations(classes, fit_rows)
    blocks = max(1, math.ceil(classes.count() / BLOCK_ROWS))
    base = classes.select("dims", F.pmod(F.xxhash64("class"), F.lit(blocks)).alias("block"),
                          F.lit(0).alias("side"), "class", "vector")
    visits = (classes.join(asked.select("class").distinct(), "class")
              .select("dims", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block"),
                      F.lit(1).alias("side"), "class", "vector"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, index = None, [], None
        for batch in batches:
            marks = [batch.column(name).to_numpy() for name in ("dims", "block", "side")]
            cuts = np.flatnonzero(np.any([m[1:] != m[:-1] for m in marks], axis=0)) + 1
            found = []
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if begin == end:
                    continue
                rows = batch.slice(begin, end - begin)
                now, side = (marks[0][begin], marks[1][begin]), marks[2][begin]
                if now != key:
                    key, parts, index = now, [], None
                if side == 0:
                    parts.append((rows.column("class").to_numpy(), matrix(rows.column("vector"))))
                elif parts:
                    if index is None:
                        ids, vectors = (np.concatenate(p) for p in zip(*parts))
                        index = CodeIndex(ids, vectors, rotations[int(now[0])])
                    for query, values in zip(rows.column("class").to_numpy(), matrix(rows.column("vector"))):
                        ids, scores = index.nearest(values, k + 1)
                        found.append((np.full(len(ids), query), ids, scores))
            columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
            yield pa.record_batch([pa.array(c) for c in columns], ["asked", "class", "score"])

    best = (base.unionByName(visits).repartition("dims", "block").sortWithinPartitions("dims", "block", "side")
            .mapInArrow(searched, "asked bigint, class bigint, score double"))
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "class")
    best = materialize(best.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1), "nearest")
    near = (best.join(classes.select("class", "ids"), "class")
            .select("asked", "score", F.explode("ids").alias("vec_id")))
    # A class answers for all its queries: k+1 rows each, so one can be the query itself.
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    near = materialize(near.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
                       .groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("at", "vec_id", "score")))
                                             .alias("near")), "nearest")
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (asked.select(F.col("vec_id").alias("query_id"), "class").join(near, F.col("class") == F.col("asked"))
            .select("query_id", F.posexplode(others).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", "n.score"))


def _one_each(rows: DataFrame) -> DataFrame:
    """One vector for each id.  Only the vectors of repeated ids are shuffled."""
    repeated = materialize(rows.groupBy("vec_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("vec_id"), "repeated")
    return rows.join(repeated, "vec_id", "left_anti").unionByName(
        rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _rotations(classes: DataFrame, fit_rows: int) -> dict[int, np.ndarray]:
    """Learned rotations for each length of vector."""
    rows = drawn(classes.select("vector", "class"), fit_rows, "class").collect()
    by_size: dict[int, list] = {row["dims"]: [] for row in classes.select("dims").distinct().collect()}
    for row in rows:
        by_size[len(row["vector"])].append(row["vector"])
    return {size: learn_rotations(np.array(own or [[1.0] * size], np.float64)) for size, own in by_size.items()}
