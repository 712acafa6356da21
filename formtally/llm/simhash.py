"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each says whether more than half of the
document's word shingles have that bit set in their hash.  Documents whose
fingerprints differ in few bits are near copies.

Pairs are found through an inverted index over byte positions.  Two
fingerprints that differ in at most four bits share at least four of their
eight positional bytes, and any four positions contain one of the twenty
triples in ``TRIPLES``.  So each fingerprint is posted under the bytes of each
triple, fingerprints met under one posting are compared, the positional bytes
they share are tallied, and pairs that reach the guaranteed four are verified
bit by bit.

Equal fingerprints are merged first, so exact copies cost nothing.  Within a
posting only links that connect are emitted, never all pairs of a large group
of near copies, and a very long posting is compared in chunks by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.buckets import cells, deal
from formtally.operators.components import component_labels
from formtally.session import materialize

POSITIONS = 8
# Byte positions fall into three blocks; a triple lies in one block, or has two
# positions in a block and one in the next.  Every four positions hold a triple.
_BLOCKS = ((0, 1, 2), (3, 4, 5), (6, 7))
TRIPLES = [t for block in _BLOCKS for t in combinations(block, 3)] + [
    (*pair, other) for i, block in enumerate(_BLOCKS)
    for pair in combinations(block, 2) for other in _BLOCKS[(i + 1) % 3]]
POSTING_LIMIT = 4096
_SMALL = 24
_BYTE_AT = 256 * np.arange(POSITIONS)
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of UTF-8 text over shingles of ``shingle`` words, A-Z lower-cased; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle - 1:] if len(words) > shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts.tolist(), last.tolist())),
                         ">u8", len(last))
    tally = np.bincount((hashes.view(np.uint8).reshape(-1, POSITIONS) + _BYTE_AT).ravel(),
                        minlength=256 * POSITIONS).reshape(POSITIONS, 256)
    ones = (tally @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits)`` per row of ``docs``; ``bits`` holds the fingerprint as a signed bigint."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column("doc_id"), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(hashed, "doc_id bigint, bits bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, bits, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints that differ
    in at most ``max_bits`` (0 to 4) bits, the document's own id included.  A
    null or blank text has fingerprint 0 and links like any other.  Rows that
    repeat an id stay and share a component; a row with a null id takes part,
    but never names a component.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs of up to 4 differing bits")
    marked = materialize(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    classes = materialize(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprints")
    masks = [sum(0xFF << 8 * p for p in t) for t in TRIPLES]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    posts = F.array(*(F.struct(F.lit(i).alias("triple"), F.col("bits").bitwiseAND(F.lit(m)).alias("shared"))
                      for i, m in enumerate(signed)))
    posted = (classes.where(F.col("first").isNotNull()).select("first", "bits", F.explode(posts).alias("p"))
              .select("first", "bits", "p.triple", "p.shared"))
    keys = ["triple", "shared"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in cells(batches, ["cell", *keys]):
            a, b = _links(table["first"].to_numpy(), table["bits"].to_numpy().view(np.uint64), bounds, max_bits)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    pairs = deal(posted, keys, "bits", POSTING_LIMIT).mapInArrow(linked, "a bigint, b bigint")
    # One id can stand for several fingerprints when ids repeat; it then joins them.
    found = materialize(component_labels(pairs), "components")
    by_class = materialize(classes.join(found, classes["first"] == found["node"], "left")
                           .select("bits", F.coalesce("component", "first").alias("component_id")), "components")
    return marked.join(by_class, "bits").select("doc_id", "bits", "component_id")


def _near(x: np.ndarray, max_bits: int) -> np.ndarray:
    """Which differences ``x`` keep at least the guaranteed shared bytes and at most ``max_bits`` bits."""
    shared = (x[:, None].view(np.uint8) == 0).sum(axis=1)
    near = shared >= POSITIONS - max_bits
    near[near] = np.bitwise_count(x[near]) <= max_bits
    return near


def _links(ids: np.ndarray, bits: np.ndarray, bounds: np.ndarray, max_bits: int):
    """Links that connect all near fingerprints of each cell.

    Small cells give each near pair.  In a larger one, every member reached is
    taken out of the search, which leaves fewer links than members.
    """
    found = [np.empty((2, 0), np.int64)]
    starts, ends = bounds[:-1], bounds[1:]
    lengths = ends - starts
    small = np.repeat(np.where(lengths <= _SMALL, ends, 0), lengths)
    at = np.arange(len(small))
    for step in range(1, _SMALL):
        at = at[at + step < small[at]]
        if not len(at):
            break
        near = at[_near(bits[at] ^ bits[at + step], max_bits)]
        found.append(np.stack([ids[near], ids[near + step]]))
    for begin, end in zip(starts[lengths > _SMALL].tolist(), ends[lengths > _SMALL].tolist()):
        left = np.arange(begin, end)
        while len(left):
            reached, left = left[:1], left[1:]
            while len(reached) and len(left):
                node, reached = reached[0], reached[1:]
                near = _near(bits[left] ^ bits[node], max_bits)
                new, left = left[near], left[~near]
                found.append(np.stack([np.full(len(new), ids[node]), ids[new]]))
                reached = np.concatenate([reached, new])
    return np.concatenate(found, axis=1)
