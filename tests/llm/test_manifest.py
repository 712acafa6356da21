"""The Merkle manifest, against a plain tree built and folded without saved states."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from formtally.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the runs on its way up with its place in them."""
    ways, nodes, places = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for way, place in zip(ways, places):
            way.append((runs[place // 8], place % 8))
        nodes, places = [digest(*run) for run in runs], [p // 8 for p in places]
    return nodes[0], ways


def folded(leaf, way):
    for run, at in way:
        leaf = digest(*run[:at], leaf, *run[at + 1:])
    return leaf


@pytest.mark.parametrize("height", [1, 4])
def test_manifest_matches_a_plain_tree(spark, height):
    sizes = {None: 9, "": 1, "a": 65, "é": 8, "z": 70, "b": 2, **{f"c{i}": 1 for i in range(6)}}
    # Ids repeat and are missing; every third row has changed since.
    rows = [(lang, None if i == 3 else i // 2 * 2, "x" * i if i % 5 else None) for lang, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame([(*r, 1, "clash") for r in rows], "lang string, doc_id bigint, text string, tree int, root string")
    fields = [F.col("lang"), F.col("doc_id")]
    changed = F.when(F.length("text") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    table = table.select("*", manifest.leaf(*fields, F.col("text")).alias("leaf"), manifest.leaf(*fields, changed).alias("found"))
    got = manifest.verify(table, height=height).collect()

    def plain_leaf(*values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    trees = defaultdict(list)
    for lang, doc_id, text in rows:
        now = text + "!" if text is not None and len(text) % 3 == 0 else text
        trees[lang].append((doc_id is not None, doc_id or 0, plain_leaf(lang, doc_id, text), plain_leaf(lang, doc_id, now)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: plain_tree([leaf for *_, leaf, _ in sorted(trees[lang])]) for lang in order}
    root, tops = plain_tree([inner[lang][0] for lang in order])
    want = []
    for lang, top in zip(order, tops):
        for (named, doc_id, leaf, found), way in zip(sorted(trees[lang]), inner[lang][1]):
            siblings = [s for run, at in way + top for i, s in enumerate(run) if i != at]
            end = folded(found, way + top)
            want.append((lang, doc_id if named else None, leaf, found, inner[lang][0], root, digest(*siblings), end, end == root))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r["verified"] for r in got} == {True, False} and all(r["verified"] == (r["leaf"] == r["found"]) for r in got)


def test_empty_table_has_no_proofs(spark):
    empty = spark.createDataFrame([], "lang string, doc_id bigint, leaf string, found string")
    assert manifest.verify(empty).collect() == []
