"""Packing documents into training sequences of fixed length with a steady mixture.

Each source is a queue of documents.  A sequence is filled by deficit round
robin: every queue earns credit in proportion to its share of the corpus and
speaks when its credit is worth a piece, so every stretch of sequences holds
the sources near their target proportions.  Credit that a sequence could not
honour carries over to the next one.

Documents are dealt by a hash of their id to groups of a few million tokens,
and each group is packed by one task.  Chance gives a group a little more or
less of a source than its share; what earlier groups owe a source is known
from counts alone and is repaid evenly by the next group, so the deficits carry
across groups as well.

Documents are cut where a sequence or a turn ends, and the next piece goes on
where the last one stopped.  The tokens left at the end of a group go into
sequences of power-of-two length, which need no padding.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formtally.llm.tokens import WordEncoder
from formtally.session import materialize

GROUP_TOKENS = 4_000_000
#: A queue's turn is worth at least this many tokens, so documents are not cut to shreds.
LEAST_TURN = 256
_PIECE = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary")


def tokenized(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``(doc_id, source, tokens, ids)``: the ids of each whole text and one end id; a null text is empty.

    ``tokenizer`` is the text of a tokenizer's JSON file.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(t.as_py() or "") + end for t in batch.column("text")]
            tokens = [len(i) // encoder.dtype.itemsize for i in ids]
            yield pa.record_batch([batch.column("doc_id"), batch.column("source"), pa.array(tokens, pa.int64()),
                                   pa.array(ids, pa.binary())], ["doc_id", "source", "tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", "text")
            .mapInArrow(encoded, "doc_id bigint, source string, tokens bigint, ids binary"))


def pack(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
         group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """The pieces of all documents, each with its place in a sequence.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  Returns ``doc_id, start,
    length, doc_tokens, sequence_id, offset, ids``; ``ids`` are unsigned 32-bit
    little-endian numbers.  Every id of every row lies in exactly one piece.  A
    null or empty text gives its end id alone; null is a source of its own;
    rows that repeat an id are packed each; no rows give no pieces.
    """
    all_tokens = materialize(tokenized(docs, tokenizer, end_id), "tokens")
    total = all_tokens.agg(F.sum("tokens")).first()[0] or 0
    groups = max(1, round(total / group_tokens))
    dealt = all_tokens.withColumn("grp", F.pmod(F.xxhash64("doc_id"), F.lit(groups)).cast("bigint"))
    shares = materialize(_shares(dealt, groups), "shares")
    queued = (dealt.join(shares, dealt["source"].eqNullSafe(shares["source"]) & (dealt["grp"] == shares["grp"]))
              .select(dealt["grp"], dealt["doc_id"], dealt["source"], "tokens", "ids", "due"))
    dtype = WordEncoder.of(tokenizer).dtype

    def packed(table: pa.Table) -> pa.Table:
        return _pack_group(table, length, dtype)

    return queued.groupBy("grp").applyInArrow(packed, _PIECE)


def _shares(dealt: DataFrame, groups: int) -> DataFrame:
    """``(grp, source, due)``: tokens of each source that are due by the end of a group."""
    counts = dealt.groupBy("source", "grp").agg(F.sum("tokens").alias("tokens"))
    source = Window.partitionBy("source")
    sent = F.coalesce(F.sum("tokens").over(source.orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    due = F.sum("tokens").over(source) * (F.col("grp") + 1) / groups - sent
    return counts.select("grp", "source", F.greatest(due, F.lit(1.0)).alias("due"))


def _pack_group(table: pa.Table, length: int, dtype: np.dtype) -> pa.Table:
    """Deficit round robin over the sources of one group."""
    table = table.sort_by([("doc_id", "ascending")])
    docs, tokens = table["doc_id"].to_pylist(), table["tokens"].to_pylist()
    ids, sources = table["ids"], table["source"].to_pylist()
    queues: dict = {}
    due = dict(zip(sources, table["due"].to_pylist()))
    for row, source in enumerate(sources):
        queues.setdefault(source, deque()).append(row)
    whole = sum(due.values())
    credit = dict.fromkeys(queues, 0.0)
    ring = deque(sorted(queues, key=lambda s: (s is None, s or "")))
    done = [0] * len(docs)
    left = sum(tokens)
    sequence = table["grp"][0].as_py() << 32
    out = []
    while left:
        size = length if left >= length else 1 << (left.bit_length() - 1)
        for source in ring:
            credit[source] += size * due[source] / whole
        offset = 0
        while offset < size:
            for _ in range(len(ring)):
                if credit[ring[0]] >= LEAST_TURN:
                    break
                ring.rotate(-1)
            else:
                ring.rotate(-ring.index(max(ring, key=credit.get)))
            source = ring[0]
            row = queues[source][0]
            n = min(size - offset, tokens[row] - done[row], max(LEAST_TURN, int(credit[source])))
            out.append((row, done[row], n, sequence, offset))
            done[row] += n
            offset += n
            credit[source] -= n
            if done[row] == tokens[row]:
                queues[source].popleft()
                if not queues[source]:
                    ring.popleft()
        left -= size
        sequence += 1
    out.sort()
    rows, starts, lengths, sequences, offsets = (list(c) for c in zip(*out))
    pieces, at, values = [], None, None
    for row, start, n in zip(rows, starts, lengths):
        if row != at:
            at, values = row, np.frombuffer(ids[row].as_py(), dtype).astype("<u4")
        pieces.append(values[start:start + n].tobytes())
    long = pa.int64()
    return pa.table([pa.array([docs[r] for r in rows], long), pa.array(starts, long), pa.array(lengths, long),
                     pa.array([tokens[r] for r in rows], long), pa.array(sequences, long), pa.array(offsets, long),
                     pa.array(pieces, pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
