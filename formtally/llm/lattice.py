"""Scoring texts with a subword lattice language model.

An existing subword vocabulary splits a word in many ways.  Its pieces carry
unigram scores, and a word's probability is the sum over all its splits, found by
a forward recursion in log space.  A text's probability is the product over its
words and one end mark.  The vocabulary's own order of pieces gives first scores;
expected piece counts over all training words then refine them.  A word seen in
training is one more piece, itself, with its count plus one as weight.  All splits
together weigh as much as the words seen once, the usual estimate of how often a
new word turns up.

Texts repeat their words, so words are handled once.  Documents are read in
blocks; each block numbers its distinct words, and documents keep only those
numbers.  Word counts are summed over all blocks, each distinct word is scored
once, and the scores return to the blocks that use the word.  A word of every
document thus travels once per block, not once per document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from copy import copy
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from formtally.llm.words import powers
from formtally.session import discard, materialize

#: A block ends with whichever it reaches first, so it fits one task.
BLOCK_WORDS, BLOCK_DOCS, BLOCK_ENTRIES = 200_000, 10_000, 2_000_000
REFINEMENTS = 2
_SPACE = "▁"
_END = "</s>"
_SLOT_BITS = 18
_AT_ONCE, _BYTES_AT_ONCE = 50_000, 1 << 24
#: Characters of equally long words that are split at a time; only a single longer word is more.
_CHARACTERS = 1 << 18
_INDEXED = ("block bigint, doc_id bigint, trained boolean, ids array<int>, times array<int>, "
            "words array<binary>, uses array<bigint>")


class _Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: bytes) -> int:
        number = self[key] = len(self)
        return number


class PieceLattice:
    """Log probabilities of a vocabulary's pieces, and what they make of words.

    Many words are handled at once: substrings are numbers (a rolling hash), and
    pieces are found among them in hash tables without collisions.
    """

    def __init__(self, pieces: list[str], weights: np.ndarray):
        self.pieces, self.scores = pieces, np.log(weights / weights.sum())
        self._longest = max(len(p) for p in pieces if not p.startswith("<"))
        self._bytes = self.scores[[pieces.index(f"<0x{i:02X}>") for i in range(256)]]
        self._tables = []
        left = np.array([i for i, p in enumerate(pieces) if not p.startswith("<")])
        keys = np.array([_hashes(_codes([p]))[0][0, -1] for p in pieces])
        while len(left):
            slots = _slots(keys[left], len(self._tables))
            _, first = np.unique(slots, return_index=True)
            table = np.zeros(1 << _SLOT_BITS, np.uint64), np.full(1 << _SLOT_BITS, len(pieces))
            table[0][slots[first]], table[1][slots[first]] = keys[left[first]], left[first]
            self._tables.append(table)
            left = np.delete(left, first)

    @classmethod
    def of_vocabulary(cls, path: str) -> "PieceLattice":
        """First scores from a vocabulary file: pieces it ranks higher are likelier, by Zipf's law."""
        vocabulary = SentencePieceProcessor(model_file=path)
        size = vocabulary.get_piece_size()
        kept = [i for i in range(size) if not vocabulary.is_unknown(i) and not vocabulary.is_control(i)]
        ranks = np.array([size if vocabulary.is_byte(i) else -vocabulary.get_score(i) for i in kept])
        return cls([vocabulary.id_to_piece(i) for i in kept] + [_END], np.append(1 / (2 + ranks), 1 / 100))

    def with_counts(self, counts: np.ndarray) -> "PieceLattice":
        """The same pieces with probabilities in proportion to ``counts``."""
        other = copy(self)
        other.scores = np.log(counts / counts.sum())
        other._bytes = other.scores[[self.pieces.index(f"<0x{i:02X}>") for i in range(256)]]
        return other

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Piece numbers of substrings, one past the last piece if there is none."""
        found = np.full(keys.shape, len(self.pieces))
        for level, (known, numbers) in enumerate(self._tables):
            slots = _slots(keys, level)
            np.copyto(found, numbers[slots], where=known[slots] == keys)
        return found

    def _ends(self, codes: np.ndarray):
        """For a place in the words: the first place a piece that ends there can begin, these pieces and their scores."""
        sums, down = _hashes(codes)
        scores = np.append(self.scores, -np.inf)

        def at(end: int) -> tuple[int, np.ndarray, np.ndarray]:
            begin = max(0, end - self._longest)
            before = sums[:, begin - 1:end - 1] if begin else np.pad(sums[:, :end - 1], ((0, 0), (1, 0)))
            pieces = self._find((sums[:, end - 1, None] - before) * down[begin:end])
            score = scores[pieces]
            for row in np.flatnonzero(pieces[:, -1] == len(self.pieces)):
                score[row, -1] = self._bytes[list(chr(codes[row, end - 1]).encode("utf-8", "replace"))].sum()
            return begin, pieces, score

        return at

    @staticmethod
    def _forward(codes: np.ndarray, pieces_at) -> np.ndarray:
        """Log sums of all splits up to each place."""
        ahead = np.zeros((len(codes), codes.shape[1] + 1))
        for end in range(1, codes.shape[1] + 1):
            begin, _, score = pieces_at(end)
            ahead[:, end] = _log_sum(ahead[:, begin:end] + score)
        return ahead

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word over all its splits."""
        out = np.empty(len(words))
        for rows, codes in _by_length(words):
            out[rows] = self._forward(codes, self._ends(codes))[:, -1]
        return out

    def expected(self, words: list[str], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in so many uses of the words."""
        total = np.zeros(len(self.pieces) + 1)
        for rows, codes in _by_length(words):
            pieces_at = self._ends(codes)
            if codes.size <= _CHARACTERS:
                # Both directions need them; a very long word finds them twice instead.
                pieces_at = cache(pieces_at)
            ahead = self._forward(codes, pieces_at)
            back = np.full(ahead.shape, -np.inf)
            back[:, -1] = 0
            for end in range(codes.shape[1], 0, -1):
                begin, pieces, score = pieces_at(end)
                onward = score + back[:, end, None]
                back[:, begin:end] = np.logaddexp(back[:, begin:end], onward)
                share = np.exp(ahead[:, begin:end] + onward - ahead[:, -1:]) * times[rows, None]
                total += np.bincount(pieces.ravel(), share.ravel(), len(total))
        return total[:-1]


def _codes(words: list[str]) -> np.ndarray:
    """Code points of equally long words, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), -1)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points of the words, in groups of equal length and bounded size, a word mark before each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        step = max(1, _CHARACTERS // (1 + sizes[rows[0]])) if len(rows) else 1
        for begin in range(0, len(rows), step):
            some = rows[begin:begin + step]
            yield some, _codes([_SPACE + words[i] for i in some])


def _hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which every substring's hash follows."""
    up, down = powers(codes.shape[1])
    return np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up, axis=1, dtype=np.uint64), down


def _slots(keys: np.ndarray, level: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15 + 2 * level)) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _log_sum(values: np.ndarray) -> np.ndarray:
    top = values.max(axis=1)
    return top + np.log(np.exp(values - top[:, None]).sum(axis=1))


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words and counts of several batches at a time."""
    words, counts, size = [], [], 0
    for batch in batches:
        words += batch.column("word").to_pylist()
        counts.append(batch.column("n").to_numpy())
        size += batch.nbytes
        if len(words) >= _AT_ONCE or size >= _BYTES_AT_ONCE:
            yield words, np.concatenate(counts)
            words, counts, size = [], [], 0
    if words:
        yield words, np.concatenate(counts)


def _index(docs: DataFrame) -> DataFrame:
    """Documents as numbers of their words, and each block's words with their uses in training."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, numbers, uses, rows, entries = TaskContext.get().partitionId() << 32, _Numbering(), [], 0, 0
        uses = np.zeros(1 << 16, np.int64)

        def words_row() -> tuple:
            return block, None, None, None, None, list(numbers), uses[:len(numbers)].copy()

        for batch in batches:
            out = []
            for doc_id, text, trained in zip(batch.column("doc_id"), batch.column("text").cast(pa.binary()),
                                             batch.column("trained")):
                times = Counter((text.as_py() or b"").lower().split())
                ids = np.fromiter(map(numbers.__getitem__, times), np.int32, len(times))
                counts = np.fromiter(times.values(), np.int32, len(times))
                while len(numbers) > len(uses):
                    uses = np.concatenate([uses, np.zeros_like(uses)])
                if trained.as_py():
                    uses[ids] += counts
                out.append((block, doc_id.as_py(), trained.as_py(), ids, counts, None, None))
                rows, entries = rows + 1, entries + len(ids)
                if len(numbers) >= BLOCK_WORDS or rows >= BLOCK_DOCS or entries >= BLOCK_ENTRIES:
                    out.append(words_row())
                    block, numbers, rows, entries = block + 1, _Numbering(), 0, 0
                    uses[:] = 0
            yield _batch(out)
        yield _batch([words_row()])

    return docs.mapInArrow(indexed, _INDEXED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int32()), pa.list_(pa.int32()),
             pa.list_(pa.binary()), pa.list_(pa.int64())]
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           ["block", "doc_id", "trained", "ids", "times", "words", "uses"])


def _refined(lattice: PieceLattice, counts: DataFrame, texts: int) -> PieceLattice:
    """Scores from the expected counts of all pieces over all training words."""
    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(lattice.pieces))
        for words, n in _together(batches):
            found += lattice.expected([w.decode("utf-8", "replace") for w in words], n)
        yield pa.record_batch([pa.array(np.flatnonzero(found)), pa.array(found[found > 0])], ["piece", "n"])

    rows = (counts.where("n > 0").select("word", "n").mapInArrow(expected, "piece bigint, n double")
            .groupBy("piece").agg(F.sum("n").alias("n")).collect())
    # No piece becomes impossible: each keeps a small share of one use.
    seen = np.full(len(lattice.pieces), 0.01)
    for row in rows:
        seen[row["piece"]] += row["n"]
    seen[-1] += texts
    return lattice.with_counts(seen)


def score(docs: DataFrame, is_training: Column, vocabulary: str, refinements: int = REFINEMENTS) -> DataFrame:
    """Word counts and log10 probabilities of every text.

    ``docs`` has ``doc_id`` and ``text``; rows where ``is_training`` holds teach
    the model.  ``vocabulary`` is a subword vocabulary file.  Words stand between
    ASCII white space, A-Z lower-cased, and one end mark follows them.

    Returns per row ``doc_id, trained, n_tokens, n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (single words with one added to
    every count) and ``score`` (the lattice).  A null text is empty: its only
    token is the end mark.  Without training rows no token is known, and the
    vocabulary's first scores hold.
    """
    asked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text",
                        F.coalesce(is_training, F.lit(False)).alias("trained"))
    indexed = materialize(_index(asked), "words")
    texts = indexed.where("trained").count()
    listed = (indexed.where(F.col("words").isNotNull())
              .select("block", F.posexplode(F.arrays_zip("words", "uses")).alias("at", "w"))
              .select("block", "at", F.col("w.words").alias("word"), F.col("w.uses").alias("n")))
    counts = materialize(listed.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0),
                                       F.count_if(F.col("n") == 1)).first()
    total, distinct, once = total + texts, distinct + (texts > 0), max(1, once)
    weight = total + distinct + once
    lattice = PieceLattice.of_vocabulary(vocabulary)
    for _ in range(refinements if texts else 0):
        lattice = _refined(lattice, counts, texts)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, n in _together(batches):
            split = lattice.log_chances([w.decode("utf-8", "replace") for w in words])
            # A long word's probability is too small for a float, its logarithm is not.
            chance = np.logaddexp(np.where(n > 0, np.log1p(n), -np.inf), math.log(once) + split) - math.log(weight)
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(n), pa.array(chance / math.log(10))],
                                  ["word", "n", "chance"])

    words = materialize(counts.mapInArrow(scored, "word binary, n bigint, chance double")
                        .select(F.xxhash64("word").alias("key"), "n", "chance"), "words")
    discard(counts)
    # The words themselves need not travel again: a 64-bit hash tells them apart.
    answers = (listed.select("block", "at", F.xxhash64("word").alias("key")).join(words, "key")
               .groupBy(F.col("block").alias("in_block"))
               .agg(*(F.collect_list(name).alias(name) for name in ("at", "n", "chance"))))
    end_base = math.log10((texts + 1) / (total + distinct + 1))
    end_chance = math.log10((texts + 1) / weight)

    def summed(texts_of: pa.Table, words_of: pa.Table) -> pa.Table:
        at, n_at, chance_at = (words_of[c].combine_chunks().flatten().to_numpy() for c in ("at", "n", "chance"))
        n, chance = np.zeros(len(at)), np.zeros(len(at))
        n[at], chance[at] = n_at, chance_at
        base = np.log10((n + 1) / (total + distinct + 1))
        out = []
        for ids, times in zip(texts_of["ids"], texts_of["times"]):
            ids, times = (np.asarray(x.values, np.int64) for x in (ids, times))
            out.append((times.sum() + 1, times[n[ids] > 0].sum() + int(texts > 0),
                        times @ base[ids] + end_base, times @ chance[ids] + end_chance))
        columns = [np.array(c) for c in zip(*out)] or [np.empty(0, np.int64)] * 2 + [np.empty(0)] * 2
        return pa.table([texts_of["doc_id"], texts_of["trained"], *map(pa.array, columns)],
                        ["doc_id", "trained", "n_tokens", "n_known", "base_score", "score"])

    found = (indexed.where(F.col("ids").isNotNull()).select("block", "doc_id", "trained", "ids", "times")
             .groupBy("block").cogroup(answers.groupBy("in_block"))
             .applyInArrow(summed, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, "
                                   "base_score double, score double"))
    return found.withColumn("train_tokens", F.lit(total).cast("bigint"))
