"""Mixing the sources of a corpus to target weights.

The words of a source form an endless stream: its documents in a random but
repeatable order, pass after pass.  A mix takes a source's target number of
words from the head of that stream, so each source meets its target to the
word, every document is used equally often up to one pass, and at most one
document per source is cut.

The taken stream is cut into blocks, and a tree decides how many blocks of each
source every output shard gets: the root holds all blocks, and each node deals
half of its blocks to its left child by a multivariate hypergeometric draw, as
if all blocks had been shuffled and cut in two.  Shards thus differ from the
target mix only as far as chance allows, and their quotas add up exactly.  A
shard then draws its quota from the source's permuted blocks, disjoint from
all other shards, and shuffles what it drew by a random key.

The work on documents is DataFrame expressions only.  What the session's own
process sees is one row per source (its size), the same table that names the
weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formtally.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Each source is cut into this many parts by a hash of the document id, so a
#: large source's running word count is spread over as many tasks.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words per source: ``share`` of all words by weight, none above ``most`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    rest = share * sum(sizes)
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
            rest -= targets[i]
        open_ -= full or open_
    return targets


def turns(*weights: float) -> Callable[[list[str | None]], list[float]]:
    """Gives sources these weights in turn."""
    return lambda sources: [weights[i % len(weights)] for i in range(len(sources))]


def shard_quotas(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (rows) per shard (columns, a power of two), by a hypergeometric tree."""
    draw = np.random.default_rng(seed)
    nodes = np.array(blocks, np.int64)[None, :]
    while len(nodes) < shards:
        left = np.stack([draw.multivariate_hypergeometric(n, n.sum() // 2, method="marginals") for n in nodes])
        nodes = np.stack([left, nodes - left], axis=1).reshape(-1, len(blocks))
    return nodes.T


def mix(docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], share: float = 1.0,
        most: float = 2.0, shards: int = 64, least_block: int = 1024, seed: int = 17,
        carried: Sequence[str] = ()) -> DataFrame:
    """What a mix takes of each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  ``weigh`` gets the
    sources in code-point order, null last, and gives their weights (above 0).
    The mix takes ``share`` times all words.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size,
    target, taken, draws``.  ``taken`` counts words, repeats included; ``draws``
    has an entry for each pass over the source in which the document is used:
    ``words`` from the start of its text, the ``shard`` they go to, and
    ``place``, which orders the shard.  A null text has size 0; null is a
    source of its own.  An empty table gives no rows.  The columns named in
    ``carried`` follow as they are.
    """
    key = F.xxhash64("doc_id", "source", F.lit(seed))
    sized = materialize(docs.select("doc_id", "source", *carried, word_count(F.col("text")).alias("size"))
                        .withColumn("part", F.pmod(key, F.lit(PARTS)).cast("int"))
                        .withColumn("key", F.xxhash64("doc_id", F.lit(seed + 1))), "sizes")
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = materialize(parts.select("source", "part", F.coalesce(F.sum("words").over(before), F.lit(0))
                                     .alias("part_start")), "parts")
    plan = _plan(sized, weigh, share, most, shards, least_block, seed)

    inside = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "size", *carried)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    same_part = placed["source"].eqNullSafe(parts["source"]) & (placed["part"] == parts["part"])
    placed = (placed.join(parts, same_part).select(placed["*"], (F.col("start") + F.col("part_start")).alias("at")))
    whole = placed.join(plan, placed["source"].eqNullSafe(plan["source"])).drop(plan["source"])

    draws = [_draw(whole, i, shards, seed) for i in range(math.ceil(most))]
    return whole.select("doc_id", "source", "size", "source_size", "target",
                        sum(d["words"] for d in draws).alias("taken"),
                        F.filter(F.array(*draws), lambda d: d["words"] > 0).alias("draws"), *carried)


def _draw(whole: DataFrame, pass_no: int, shards: int, seed: int) -> Column:
    """What the mix takes of a document in one pass over its source."""
    begin = whole["at"] + pass_no * whole["source_size"]
    taken = F.least(whole["size"], F.greatest(whole["words"] - begin, F.lit(0).cast("bigint")))
    drawn = F.pmod(F.floor(begin / whole["block"]) * whole["stride"] + whole["shift"], whole["blocks"])
    return F.struct(taken.alias("words"), _shard_of(drawn, shards).alias("shard"),
                    F.xxhash64("doc_id", F.lit(seed + 2 + pass_no)).alias("place"))


def _plan(sized: DataFrame, weigh, share: float, most: float, shards: int, least_block: int, seed: int) -> DataFrame:
    """One row per source: its target, its blocks, their permutation and where each shard's quota begins."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("n")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    sizes = [r["n"] for r in rows]
    targets = capped_targets(sizes, weigh([r["source"] for r in rows]), share, most) if rows else []
    block = max(least_block, math.ceil(sum(targets) / (shards * 1024)))
    blocks = [math.ceil(round(t) / block) for t in targets]
    quotas = shard_quotas(blocks, shards, seed) if rows else []
    draw = np.random.default_rng(seed + 1)
    table = []
    for row, target, n, quota in zip(rows, targets, blocks, quotas):
        stride = next(s for s in draw.integers(1, max(2, n), 1000).tolist() + [1] if math.gcd(s, n) == 1)
        table.append((row["source"], row["n"], target, round(target), block, max(1, n), stride,
                      int(draw.integers(0, max(1, n))), np.concatenate([[0], np.cumsum(quota)[:-1]]).tolist()))
    return materialize(sized.sparkSession.createDataFrame(
        table, "source string, source_size bigint, target double, words bigint, block bigint, blocks bigint, "
               "stride bigint, shift bigint, begins array<bigint>"), "mix")


def _shard_of(drawn: Column, shards: int) -> Column:
    """The last shard that begins at or before block ``drawn``, found by halving."""
    at = F.lit(0)
    step = shards // 2
    while step:
        at = F.when(F.element_at("begins", at + step + 1) <= drawn, at + step).otherwise(at)
        step //= 2
    return at


def mixed_documents(docs: DataFrame, mixed: DataFrame, key: str) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``, shard by shard in mixed order.

    ``key`` is a column of both that tells all rows of ``docs`` apart and is never
    null.  One row per document and pass; a text taken in part keeps its first words,
    joined by single spaces.  Documents left out are gone.
    """
    drawn = mixed.select(F.col(key).alias("key"), "size", F.explode("draws").alias("draw"))
    packed = docs.select(F.col(key).alias("of"), F.struct("*").alias("doc"))
    words = F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int"))
    text = F.when(F.col("draw.words") == F.col("size"), F.col("doc.text")).otherwise(F.array_join(words, " "))
    return (packed.join(drawn, F.col("of") == F.col("key")).withColumn("text", text)
            .repartition("draw.shard").sortWithinPartitions("draw.shard", "draw.place")
            .select(*(F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)))
