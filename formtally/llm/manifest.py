"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

Each row's values make a leaf.  The leaves of a group ascend by id, and every
eight neighbours make a parent, level by level, until one node is left, the
group's subroot.  Subroots make the root in the same way.  A row is proved by the
siblings on its way to the root: whoever has them can fold a leaf up to the root
without any other row.

A parent's digest is that of its children's digests in a row.  While a parent is
hashed, the state of the hash is copied before each child.  To fold a changed
child, the copy before its place goes on with the new digest and the siblings to
its right, so nothing to its left is read again.

Nodes get their places from a distributed sort.  Blocks of 8^4 neighbours are
built by one task each, then their parents in the same way, so a group of any
size is spread over many tasks.  On the way down each block gets the levels above
it, which are the same for all of its rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from formtally.operators.ordering import with_position
from formtally.session import materialize

FAN = 8
#: Levels that one task builds over a block of neighbours.
LEVELS = 4
_ABOVE = "array<struct<before:string,after:string>>"
_CHECKED = ("leaf", "found", "proof_sha256", "folded_root")


def leaf(*values: Column) -> Column:
    """The SHA-256 digest of a row: each value's UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A node over up to eight digests, with the state of its hash before each of them."""

    def __init__(self, children: Sequence[str]):
        self.children, self._states = children, []
        state = hashlib.sha256()
        for child in children:
            self._states.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def fold(self, place: int, child: str) -> str:
        """The node's digest if ``child`` stood at ``place``."""
        state = self._states[place].copy()
        state.update((child + "".join(self.children[place + 1:])).encode())
        return state.hexdigest()

    def siblings(self, place: int) -> tuple[str, str]:
        """The digests before and after ``place``."""
        return "".join(self.children[:place]), "".join(self.children[place + 1:])


def block_levels(digests: Sequence[str], nodes: int, most: int) -> list[list[Parent]]:
    """Up to ``most`` levels over one block of a tree whose lowest level has ``nodes`` nodes, lowest first."""
    levels: list[list[Parent]] = []
    while len(levels) < most and nodes > 1:
        levels.append([Parent(digests[i:i + FAN]) for i in range(0, len(digests), FAN)])
        digests, nodes = [p.digest for p in levels[-1]], -(-nodes // FAN)
    return levels


def way_up(levels: list[list[Parent]], place: int) -> Iterator[tuple[Parent, int]]:
    """The parents over the leaf at ``place`` of a block, each with the child's place in it."""
    for level in levels:
        yield level[place // FAN], place % FAN
        place //= FAN


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, a number for each ``group``, its ``nodes`` and their ``place`` in it, from 0."""
    ranked = with_position(rows, [F.col(c).asc_nulls_first() for c in (group, *order)], "at")
    trees = ranked.groupBy(F.col(group).alias("of")).agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    joined = ranked.join(trees, F.col(group).eqNullSafe(F.col("of")))
    return materialize(joined.withColumn("place", F.col("at") - F.col("tree")).drop("at", "of"), "placed")


def _blocks(nodes: DataFrame, height: int) -> DataFrame:
    """``tree, nodes, place, digest``: the blocks over ``nodes``, which have the same columns."""
    def built(table: pa.Table) -> pa.Table:
        tree, size, first = (table[c][0].as_py() for c in ("tree", "nodes", "block"))
        digests = table.sort_by("place")["digest"].to_pylist()
        levels = block_levels(digests, size, height)
        return pa.table({"tree": [tree], "nodes": [-(-size // FAN ** height)], "place": [first],
                         "digest": [levels[-1][0].digest if levels else digests[0]]})

    return _by_block(nodes, height).applyInArrow(built, "tree bigint, nodes bigint, place bigint, digest string")


def _by_block(nodes: DataFrame, height: int):
    return nodes.withColumn("block", F.floor(F.col("place") / FAN ** height)).groupBy("tree", "block")


def _layers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes``, the blocks over them, the blocks over those, and so on up to one node per tree."""
    layers = [nodes, materialize(_blocks(nodes, height), "blocks")]
    while layers[-1].where(F.col("nodes") > 1).limit(1).count():
        layers.append(materialize(_blocks(layers[-1], height), "blocks"))
    return layers


def _above(nodes: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """``tree, place, above``: what stands before and after each node on every level up to the root.

    ``blocks`` has the same columns for the blocks over ``nodes``.
    """
    def described(table: pa.Table, block: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        levels = block_levels(table["digest"].to_pylist(), table["nodes"][0].as_py(), height)
        above = [[dict(zip(("before", "after"), parent.siblings(at))) for parent, at in way_up(levels, i)]
                 + block["above"][0].as_py() for i in range(len(table))]
        return pa.table([table["tree"], table["place"], pa.array(above, block.schema.field("above").type)],
                        ["tree", "place", "above"])

    by_block = blocks.withColumn("block", F.col("place")).groupBy("tree", "block")
    return materialize(_by_block(nodes, height).cogroup(by_block).applyInArrow(
        described, f"tree bigint, place bigint, above {_ABOVE}"), "above")


def verify(rows: DataFrame, group: str = "lang", row_id: str = "doc_id", height: int = LEVELS) -> DataFrame:
    """Builds the manifest of ``rows`` and checks what each row has become against it.

    ``rows`` has ``group``, ``row_id``, ``leaf``, the row's digest when the manifest
    is made, and ``found``, its digest now (see :func:`leaf`).  Returns these four
    columns and ``subroot, root, proof_sha256`` (the digest of all siblings on the
    way up, left to right, level by level), ``folded_root``, to which ``found``
    leads, and ``verified``, whether that is the root.  One task builds ``height``
    levels over a block of neighbours.

    A null group is one of its own and comes first; rows that share an id follow
    each other by leaf.  An empty table gives no rows.
    """
    kept = rows.select(F.col(group).alias("group"), F.col(row_id).alias("row_id"), "leaf", "found")
    leaves = _placed(materialize(kept, "leaves"), "group", ["row_id", "leaf"]).withColumn("digest", F.col("leaf"))
    layers = _layers(leaves, height)
    names = leaves.where(F.col("place") == 0).select("tree", "group")
    subroots = materialize(layers[-1].select("tree", "digest").join(names, "tree")
                           .select(F.col("tree").alias("subtree"), "group", "digest", F.lit(0).alias("all")), "subroots")
    tops = _placed(subroots, "all", ["group"])
    top_layers = _layers(tops, height)
    above = top_layers[-1].select("tree", "place", F.array().cast(_ABOVE).alias("above"))
    for layer in reversed(top_layers[:-1]):
        above = _above(layer, above, height)
    above = (above.join(tops.select("place", "subtree"), "place")
             .select(F.col("subtree").alias("tree"), F.lit(0).cast("bigint").alias("place"), "above"))
    for layer in reversed(layers[1:-1]):
        above = _above(layer, above, height)

    kinds = T.StructType([T.StructField("tree", T.LongType()), leaves.schema["row_id"],
                          *(T.StructField(c, T.StringType()) for c in _CHECKED)])
    checked = (_by_block(leaves.drop("group", "leaf"), height)
               .cogroup(above.withColumn("block", F.col("place")).groupBy("tree", "block"))
               .applyInArrow(lambda table, block: _checked(table, block, height), kinds))
    top = top_layers[-1].first()
    ends = subroots.select(F.col("subtree").alias("tree"), "group", F.col("digest").alias("subroot"),
                           F.lit(top and top["digest"]).cast("string").alias("root"))
    return checked.join(ends, "tree").select(
        F.col("group").alias(group), F.col("row_id").alias(row_id), "leaf", "found", "subroot", "root",
        "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _checked(table: pa.Table, block: pa.Table, height: int) -> pa.Table:
    """Proof and folded root of each leaf of a block."""
    table = table.sort_by("place")
    digests, found = table["digest"].to_pylist(), table["found"].to_pylist()
    levels = block_levels(digests, table["nodes"][0].as_py(), height)
    upper = [(level["before"], hashlib.sha256(level["before"].encode()), level["after"])
             for level in block["above"][0].as_py()]
    beside = "".join(before + after for before, _, after in upper)
    proofs, roots = [], []
    for i, digest in enumerate(found):
        siblings = []
        for parent, at in way_up(levels, i):
            siblings += parent.siblings(at)
            digest = parent.fold(at, digest)
        for _, state, after in upper:
            state = state.copy()
            state.update((digest + after).encode())
            digest = state.hexdigest()
        proofs.append(hashlib.sha256(("".join(siblings) + beside).encode()).hexdigest())
        roots.append(digest)
    return pa.table([table["tree"], table["row_id"], table["digest"], table["found"], pa.array(proofs), pa.array(roots)],
                    ["tree", "row_id", *_CHECKED])
