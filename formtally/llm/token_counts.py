"""Counting the tokens of whole texts with a byte-level pair vocabulary.

A text is first cut into pre-tokens (words with their space, runs of digits or
marks, white space), which pairs never cross.  The pre-tokens of a batch are
then merged together, as one ragged array of symbols: in every step each
pre-token joins its own pair of lowest rank, all of them at once, until none
has a pair that the vocabulary knows.  What counts is how many symbols survive.

Pre-tokens repeat, so each process keeps the counts of those it has met, in
memory of bounded size.  In a very long one a step joins only few symbols;
there the places of each pair are kept by rank, so that a step costs as much as
it joins.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How a byte-level tokenizer cuts texts before it joins pairs.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD_END = regex.compile(r"(?<=\S)\s")
_KEPT = 1_000_000
_KEPT_LENGTH = 100
#: Pre-tokens of more bytes are merged one by one.
_LONG = 512
#: About so many characters are cut and merged at a time.
_STRETCH = 1_000_000
_counters: dict[str, "TokenCounter"] = {}


class TokenCounter:
    """Counts tokens as the byte-level tokenizer of a JSON definition gives them.

    Texts are taken as they are: no token is added, and an added token's text
    counts as that one token.
    """

    def __init__(self, definition: str):
        parts = json.loads(definition)
        model, cut = parts["model"], parts["pre_tokenizer"] or {}
        plain = not any(model.get(k) for k in ("dropout", "ignore_merges", "continuing_subword_prefix",
                                               "end_of_word_suffix"))
        if not (model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut["use_regex"]
                and not cut["add_prefix_space"] and parts["normalizer"] is None and plain):
            raise ValueError("this tokenizer does not join pairs of bytes")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self._cut = Tokenizer.from_str(definition).pre_tokenizer.pre_tokenize_str
        added = sorted((regex.escape(t["content"]) for t in parts["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(added)) if added else None
        self._pattern = regex.compile(PRE_TOKENS)
        self._same: dict[str, bool] = {chr(c): True for c in range(128)}
        self._set_pairs(model["vocab"], model["merges"])
        self._known: dict[str, int] = {}

    @classmethod
    def of(cls, definition: str) -> "TokenCounter":
        """The counter of this process; what it has learned serves later tasks too."""
        if definition not in _counters:
            _counters[definition] = cls(definition)
        return _counters[definition]

    def _set_pairs(self, vocab: dict[str, int], merges: list) -> None:
        """Sorted pair keys with their ranks and results, and the symbol of each byte."""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left, right, joined = (np.array([vocab[t] for t in side], np.int64) for side in
                               ([a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self._width = max(vocab.values()) + 1
        keys = left * self._width + right
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._joined = joined
        # Printable bytes stand for themselves in the vocabulary, the others follow from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        shown = {b: chr(b) for b in printable} | {
            b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        self._byte = np.array([vocab[shown[b]] for b in range(256)], np.int64)

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals, held, size = [0] * len(texts), [], 0
        for i, text in enumerate(texts):
            parts = self._added.split(text) if self._added else [text]
            totals[i] = len(parts) - 1
            for part in (p for long in parts for p in _stretches(long)):
                held.append((i, self._words_of(part)))
                size += len(part)
                if size > _STRETCH:
                    self._add_counts(totals, held)
                    held, size = [], 0
        self._add_counts(totals, held)
        return totals

    def _words_of(self, text: str) -> list[str]:
        """The pre-tokens of ``text``."""
        if not text.isascii():
            used = set(text)
            for c in used:
                if c not in self._same:
                    shown = f"a{c}1{c}!{c}z"
                    self._same[c] = self._pattern.findall(shown) == self._cut_by_library(shown)
            if not all(map(self._same.__getitem__, used)):
                # The tokenizer and the pattern know letters and digits of different Unicode versions.
                return self._cut_by_library(text)
        return self._pattern.findall(text)

    def _cut_by_library(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self._cut(text)]

    def _add_counts(self, totals: list[int], held: list[tuple[int, list[str]]]) -> None:
        """Adds the tokens of the pre-tokens held for each text; new ones are merged together."""
        known = self._known
        if len(known) > _KEPT:
            known.clear()
        new = [w for w in set().union(*(words for _, words in held)) if w not in known]
        known.update(zip(new, self.merged([w.encode() for w in new])))
        for i, words in held:
            totals[i] += sum(map(known.__getitem__, words))
        for word in new:
            if len(word) > _KEPT_LENGTH:
                del known[word]

    def merged(self, words: list[bytes]) -> list[int]:
        """How many symbols are left of each word once all pairs are joined."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        left = np.zeros(len(words), np.int64)
        short = np.flatnonzero((lengths > 0) & (lengths <= _LONG))
        for i in np.flatnonzero(lengths > _LONG).tolist():
            left[i] = self._merge_long(self._byte[np.frombuffer(words[i], np.uint8)])
        if len(short):
            symbols = self._byte[np.frombuffer(b"".join([words[i] for i in short.tolist()]), np.uint8)]
            left[short] = self._merge_short(symbols, lengths[short])
        return left.tolist()

    def _ranks_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of each pair, or the number of pairs where the vocabulary has none."""
        keys = a * self._width + b
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], len(self._keys))

    def _merge_short(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Joins the lowest-ranked pair of every word in step; words without a pair leave the array."""
        none = len(self._keys)
        left, words = lengths.copy(), np.arange(len(lengths))
        ranks = np.append(self._ranks_of(symbols[:-1], symbols[1:]), none)
        ranks[np.cumsum(lengths) - 1] = none
        while len(words):
            lengths = left[words]
            starts = np.cumsum(lengths) - lengths
            lowest = np.minimum.reduceat(ranks, starts)
            going = lowest < none
            if not going.all():
                stay = np.repeat(going, lengths)
                symbols, ranks, words, lowest = symbols[stay], ranks[stay], words[going], lowest[going]
                lengths = left[words]
                if not len(words):
                    break
            joins = _apart(np.flatnonzero(ranks == np.repeat(lowest, lengths)))
            word_of = np.repeat(np.arange(len(words)), lengths)[joins]
            symbols[joins] = self._joined[ranks[joins]]
            keep = np.ones(len(symbols), bool)
            keep[joins + 1] = False
            left[words] -= np.bincount(word_of, minlength=len(words))
            # Only pairs beside a joined symbol have a new rank.
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(lengths) - 1] = True
            last[joins] = last[joins + 1]
            changed = np.zeros(len(symbols), bool)
            changed[joins] = True
            symbols, ranks, last, changed = symbols[keep], ranks[keep], last[keep], changed[keep]
            changed[:-1] |= changed[1:]
            at = np.flatnonzero(changed & ~last)
            ranks[changed] = none
            ranks[at] = self._ranks_of(symbols[at], symbols[at + 1])
        return left

    def _merge_long(self, symbols: np.ndarray) -> int:
        """Joins the pairs of one word rank by rank, looking only at the places of that rank."""
        none, size = len(self._keys), len(symbols)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        symbols, waiting, ranks = np.append(symbols, -1), {}, []

        def post(at: np.ndarray) -> None:
            at = at[(at >= 0) & (after[at] < size)]
            found = self._ranks_of(symbols[at], symbols[after[at]])
            order = np.argsort(found, kind="stable")
            at, found = at[order], found[order]
            cuts = np.flatnonzero(np.diff(found, prepend=-1))
            for rank, places in zip(found[cuts].tolist(), np.split(at, cuts[1:])):
                if rank < none:
                    if rank not in waiting:
                        waiting[rank] = []
                        heapq.heappush(ranks, rank)
                    waiting[rank].append(places)

        post(np.arange(size))
        left = size
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[(symbols[at] >= 0) & (after[at] < size)]
            at = at[self._ranks_of(symbols[at], symbols[after[at]]) == rank]
            at = at[_apart_by(at, after[at])]
            gone = after[at]
            symbols[at], symbols[gone] = self._joined[rank], -1
            after[at] = after[gone]
            inner = after[at] < size
            before[after[at][inner]] = at[inner]
            left -= len(at)
            post(np.union1d(at, before[at]))
        return left


def _stretches(text: str) -> Iterator[str]:
    """``text`` in parts of bounded length where it has white space, cut where a pre-token ends in any case."""
    begin = 0
    while len(text) - begin > _STRETCH and (cut := _WORD_END.search(text, begin + _STRETCH)):
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def _apart(at: np.ndarray) -> np.ndarray:
    """Of places in a row every other one, from the first: a symbol joins only one neighbour."""
    return at[_apart_by(at, at + 1)]


def _apart_by(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Which of the sorted places ``at`` join with ``after`` if each row of touching ones joins from its start."""
    run = np.ones(len(at), bool)
    run[1:] = at[1:] != after[:-1]
    first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
    return (np.arange(len(at)) - first) % 2 == 0


def count_tokens(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` per row of ``docs``.

    ``tokenizer`` is the text of a tokenizer's JSON file.  A null text counts
    as empty, with no bytes and no tokens.  Rows that repeat an id or have none
    are counted each; no rows give no rows.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of(tokenizer)
        for batch in batches:
            tokens = counter.count([t or "" for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("bigint")
    return (docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), size.alias("n_bytes"), F.col(text).alias("text"))
            .mapInArrow(counted, "doc_id bigint, n_bytes bigint, n_tokens bigint"))
