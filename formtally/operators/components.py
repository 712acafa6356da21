"""Connected components of graphs that do not fit one machine.

``component_labels`` works on pairs of node ids.  It rewrites the edges until
every component is a star around its smallest node, alternating two steps: in
the large star every node links its larger neighbours to the smallest node it
knows, in the small star it links its smaller neighbours and itself to it.
Both keep components intact and together they halve the distance to the
smallest node, so a chain of any length and order settles in a number of
rounds that grows with the logarithm of its length.

A node with very many links is only ever reduced by a minimum, which combines
inside each task before the shuffle.  The minima are written before they are
joined back, so the join has a plain shuffle on both sides and adaptive
execution can split the partition of a busy node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.session import discard, materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its component.

    ``nodes`` has a bigint column ``node``; ``edges`` has ``node`` and a
    string ``key``: nodes that share a key belong together.  Returns
    ``(node, component)``.  Nodes without edges are their own component.
    """
    links = materialize(edges.select("node", "key").where(F.col("key").isNotNull()).distinct())
    firsts = materialize(links.groupBy("key").agg(F.min("node").alias("first")))
    pairs = links.join(firsts, "key").select(F.col("node").alias("a"), F.col("first").alias("b"))
    found = component_labels(pairs)
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def component_labels(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node linked to another one.

    ``pairs`` has two bigint columns ``a`` and ``b``; order, repeats and pairs
    of a node with itself do not matter.  ``component`` is the smallest node
    reachable.
    """
    edges, mark = _written(pairs.where(F.col("a") != F.col("b"))
                           .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark["n"]:
        wide, _ = _large_star(edges)
        starred, after = _small_star(wide)
        for old in (edges, wide):
            discard(old)
        edges = starred
        if after == mark:
            break
        mark = after
    smallest = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest)


def _written(edges: DataFrame):
    """The distinct edges, stored, and a fingerprint of the whole set."""
    hashed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return materialize(edges.distinct(), "components", F.count(F.lit(1)).alias("n"),
                       F.coalesce(F.sum(hashed), F.lit(0)).alias("hashes"))


def _large_star(edges: DataFrame):
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "minima")
    star = _written(both.join(least, "a").where(F.col("b") > F.col("a"))
                    .select(F.col("b").alias("a"), F.col("m").alias("b")))
    discard(least)
    return star


def _small_star(edges: DataFrame):
    least = materialize(edges.groupBy("a").agg(F.min("b").alias("m")), "minima")
    below = (edges.join(least, "a").where(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    star = _written(below.unionByName(least.select("a", F.col("m").alias("b"))))
    discard(least)
    return star
