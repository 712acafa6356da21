"""Document quality by the vote of similar labelled documents.

A text is described by what its words look like: the word itself, its endings,
its beginning and its letter case, plus how often a word repeats the one before
it.  Latent semantic analysis of a sample of labelled documents reduces these
terms to a few dimensions.  Every document is then compared with all labelled
vectors by exact cosine, a block of documents at a time, and the nearest ones
vote with their similarity as weight.

The labelled vectors are few by design (``FIT_ROWS``), so they go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.samples import drawn
from formtally.llm.words import Words, bucket

#: Most labelled documents the space and the vote are built from, drawn evenly by hash.
FIT_ROWS = 6_000
TERMS = 4096
DIMENSIONS = 32
NEIGHBOURS = 15
_BLOCK = 256
_REPEATED = 0


def term_shares(text: bytes) -> np.ndarray:
    """How many of each term the text has per word; zeros for a blank text."""
    words = Words(text)
    if not len(words):
        return np.zeros(TERMS, np.float32)
    whole = words.whole()
    kinds = (whole, *words.endings(2, 4), *words.beginnings(3), words.capitals())
    counts = np.zeros(TERMS)
    for kind, keys in enumerate(kinds):
        counts += np.bincount(bucket(keys, kind, TERMS), minlength=TERMS)
    counts[_REPEATED] = np.count_nonzero(whole[1:] == whole[:-1])
    return (counts / len(words)).astype(np.float32)


class NeighbourVote:
    """Labelled vectors in a latent space, and the vote of the nearest ones.

    Each labelled text is given by its terms and their shares; only a block of
    texts at a time has a column for every term.
    """

    def __init__(self, terms: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, seed: int = 5):
        seen = sum(np.bincount(t, minlength=TERMS) for t in terms)
        weight = np.log((1 + len(terms)) / (1 + seen)).astype(np.float32) + 1

        def weighted() -> Iterator[np.ndarray]:
            for begin in range(0, len(terms), _BLOCK):
                block = np.zeros((min(_BLOCK, len(terms) - begin), TERMS), np.float32)
                for row, at, share in zip(block, terms[begin:], shares[begin:]):
                    row[at] = share * weight[at]
                yield block

        # Randomised truncated SVD: a few passes find the leading directions.
        basis = np.random.default_rng(seed).standard_normal((TERMS, DIMENSIONS)).astype(np.float32)
        for _ in range(6):
            basis, _ = np.linalg.qr(sum(block.T @ (block @ basis) for block in weighted()))
        self.space = weight[:, None] * basis
        self.vectors = _unit(np.concatenate([block @ basis for block in weighted()]))
        self.labels = labels.astype(np.float32)

    def scores(self, vectors: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each vector's nearest labelled ones."""
        near = _unit(vectors) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        at = np.argpartition(near, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(near, at, axis=1), 1e-6).astype(np.float64)
        return (weight * self.labels[at]).sum(axis=1) / weight.sum(axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> NeighbourVote | None:
    """The vote learned from ``labels`` (``doc_id``, ``label`` 0 or 1); None without labelled documents."""
    known = labels.where(F.col("label").isin(0, 1)).select(F.col("doc_id").alias("labelled_id"), "label")
    picked = drawn(known, fit_rows, "labelled_id", "label")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, shares = [], []
            for text in batch.column("text").cast(pa.binary()):
                share = term_shares(text.as_py() or b"")
                terms.append(np.flatnonzero(share).astype(np.int32).tobytes())
                shares.append(share[share != 0].tobytes())
            yield pa.record_batch([batch.column("doc_id"), batch.column("label"), pa.array(terms, pa.binary()),
                                   pa.array(shares, pa.binary())], ["doc_id", "label", "terms", "shares"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", F.col("label").cast("int").alias("label"), "text")
            .mapInArrow(described, "doc_id bigint, label int, terms binary, shares binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["label"], bytes(r["shares"])))
    return NeighbourVote([np.frombuffer(r["terms"], np.int32) for r in rows],
                         [np.frombuffer(r["shares"], np.float32) for r in rows], np.array([r["label"] for r in rows]))


def _scores(texts: pa.Array, vote: NeighbourVote | None) -> np.ndarray:
    texts = texts.cast(pa.binary())
    out = np.zeros(len(texts))
    for begin in range(0, len(texts), _BLOCK):
        shares = np.stack([term_shares(t.as_py() or b"") for t in texts[begin:begin + _BLOCK]])
        votes = vote.scores(shares @ vote.space) if vote else 1.0
        out[begin:begin + _BLOCK] = np.where(shares.any(axis=1), votes, 0.0)
    return np.clip(out, 0, 1)


def score(docs: DataFrame, vote: NeighbourVote | None) -> DataFrame:
    """``(doc_id, score)`` per row of ``docs``: 0 to 1, higher for better texts.

    A null or blank text scores 0.  Without any labelled document (``vote`` is
    None) nothing speaks against a text, and every other one scores 1.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _scores(batch.column("text"), vote)
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(scored, "doc_id bigint, score double"))


def keep(docs: DataFrame, vote: NeighbourVote | None, least: float) -> DataFrame:
    """The rows of ``docs`` whose ``text`` scores at least ``least``, as they are."""
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(at), vote) >= least))

    return docs.mapInArrow(kept, docs.schema)
