"""Language identification, word by word, with a linear-chain conditional random field.

Every word of a text gets a probability for each language.  Its evidence is its
form: beginnings and endings, all groups of two and three characters inside it,
and the word itself as a lexicon entry.  Learned transitions tie neighbouring words together, so a word shared by
several languages is read in the language around it, and a passage in another
language stands out.  The text's language is the one with the largest expected
number of words.

Training texts carry one label each.  Passages drawn from them are strung
together in random order, which makes code-switched text with known labels.

Forward-backward runs over blocks of words at once: each block is first
condensed to one small matrix, the matrices carry the messages from block to
block, and then all blocks finish side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.samples import drawn
from formtally.llm.words import Words, bucket
from formtally.session import materialize

#: Most labelled documents of each language that are drawn on, and passages and words taken from each, spread over
#: the whole text.  Longer runs without spaces count as several words there.
FIT_ROWS = 500
PASSAGES, PASSAGE_WORDS = 4, 24
_RUN = re.compile(rb"[^ \t-\r]{1,60}")
GRAMS = (2, 3)
FEATURES = 1 << 16
UNKNOWN = "und"
_EPOCHS = 12
_BLOCK = 128
#: Bytes times languages that are read at a time; longer texts are read in sections.
_READ = 1 << 22
#: Words times languages that are learned from at a time.
_PART = 1 << 22


def features(words: Words) -> np.ndarray:
    """Feature numbers, one row per kind of feature and one column per word."""
    kinds = (words.whole(), *words.beginnings(2, 3, 5), *words.endings(1, 2, 3, 5))
    return np.stack([bucket(keys, kind, FEATURES) for kind, keys in enumerate(kinds)])


def gram_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the character groups, one column per character, and where each word's begin."""
    keys, firsts = words.grams(*GRAMS)
    return np.stack([bucket(k, 16 + kind, FEATURES) for kind, k in enumerate(keys)]), firsts


def forward_backward(evidence: np.ndarray, transitions: np.ndarray, begins: np.ndarray):
    """Label probabilities per word, and expected transitions.

    ``evidence`` (words x labels) and ``transitions`` (from x to) are positive
    weights; texts stand in a row, each beginning where ``begins`` is True.
    """
    n, labels = evidence.shape
    blocks = -(-n // _BLOCK)
    e = np.ones((blocks * _BLOCK, labels))
    e[:n] = evidence / evidence.max(axis=1, keepdims=True)
    new = np.zeros(blocks * _BLOCK, bool)
    new[:n] = begins
    new[n:n + 1] = True
    e, new = e.reshape(blocks, _BLOCK, labels), new.reshape(blocks, _BLOCK)
    resets = [np.flatnonzero(new[:, t]) for t in range(_BLOCK)]

    def onward(weights: np.ndarray, t: int) -> np.ndarray:
        """From word t-1 to word t; a new text knows nothing of the one before."""
        moved = weights @ transitions
        moved[resets[t]] = weights[resets[t]].sum(axis=-1, keepdims=True)
        moved *= e[:, t] if moved.ndim == 2 else e[:, t, None]
        # Only ratios matter; weights are rescaled before they can run out of range.
        return moved / moved.sum(axis=tuple(range(1, moved.ndim)), keepdims=True) if t % 8 == 7 else moved

    whole = np.broadcast_to(np.eye(labels), (blocks, labels, labels)).copy()
    for t in range(_BLOCK):
        whole = onward(whole, t)
    before, after = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        message = before[b - 1] @ whole[b - 1]
        before[b] = message / message.sum()
    for b in range(blocks - 2, -1, -1):
        message = whole[b + 1] @ after[b + 1]
        after[b] = message / message.sum()

    ahead, back = np.empty_like(e), np.empty_like(e)
    message = before
    for t in range(_BLOCK):
        message = ahead[:, t] = onward(message, t)
    message = after
    for t in range(_BLOCK - 1, -1, -1):
        back[:, t] = message
        seen = message * e[:, t]
        message = seen @ transitions.T
        message[resets[t]] = seen[resets[t]].sum(axis=-1, keepdims=True)
        if t % 8 == 0:
            message /= message.sum(axis=1, keepdims=True)
    ahead, back, e = (x.reshape(-1, labels)[:n] for x in (ahead, back, e))
    found = ahead * back
    found /= found.sum(axis=1, keepdims=True)
    return found, ahead, back * e


class LanguageModel:
    """Weights of the field: one per feature and language, one per pair of neighbouring languages."""

    def __init__(self, passages: list[bytes], languages: list[str], seed: int = 3):
        self.languages = sorted(set(languages))
        order = np.random.default_rng(seed).permutation(len(passages))
        size = len(self.languages)
        number = {language: i for i, language in enumerate(self.languages)}
        self.weights, self.moves = np.zeros((FEATURES, size)), np.zeros((size, size))
        steps = [np.full_like(self.weights, 1e-8), np.full_like(self.moves, 1e-8)]
        parts = []
        for picked in np.array_split(order, -(-len(order) * PASSAGE_WORDS * size // _PART)):
            words = Words(b" ".join(passages[i] for i in picked))
            truth = np.repeat([number[languages[i]] for i in picked], [len(passages[i].split()) for i in picked])
            grams, firsts = gram_features(words)
            parts.append((features(words), grams, firsts, truth))
        for _ in range(_EPOCHS):
            pull, push = -0.1 * self.weights, -0.1 * self.moves
            for part in parts:
                self._add_gradient(*part, pull, push)
            for weights, gradient, squares in ((self.weights, pull, steps[0]), (self.moves, push, steps[1])):
                squares += gradient ** 2
                weights += 0.3 * gradient / np.sqrt(squares)
        self.weights = self.weights.astype(np.float32)

    def _add_gradient(self, at, grams, firsts, truth, pull: np.ndarray, push: np.ndarray) -> None:
        """Adds what the words of one part of the passages ask of the weights and of the transitions."""
        wanted, transitions = np.eye(len(self.languages))[truth], np.exp(self.moves)
        begins = np.zeros(len(truth), bool)
        begins[0] = True
        found, ahead, back = forward_backward(self._evidence(at, grams, firsts), transitions, begins)
        ahead, back = ahead[:-1], back[1:]
        ahead = ahead / (ahead @ transitions * back).sum(axis=1, keepdims=True)
        push += wanted[:-1].T @ wanted[1:] - transitions * (ahead.T @ back)
        sizes = np.diff(np.append(firsts, grams.shape[1]))
        for i, missed in enumerate((wanted - found).T):
            pull[:, i] += np.bincount(at.ravel(), np.tile(missed, len(at)), FEATURES)
            pull[:, i] += np.bincount(grams.ravel(), np.tile(np.repeat(missed, sizes), len(grams)), FEATURES)

    def _evidence(self, at: np.ndarray, grams: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        total = self.weights[at[0]].astype(np.float64)
        for row in at[1:]:
            total += self.weights[row]
        for row in grams:
            total += np.add.reduceat(self.weights[row], firsts, axis=0)
        return np.exp(np.maximum(total - total.max(axis=1, keepdims=True), -20))

    @property
    def section(self) -> int:
        """Bytes that are read at a time."""
        return max(1 << 12, _READ // len(self.languages))

    def languages_of(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """Language and score (its mean probability per word) of each text."""
        words = [Words(t) for t in texts]
        sizes = np.array([len(w) for w in words])
        out = [(UNKNOWN, 0.0)] * len(texts)
        filled = np.flatnonzero(sizes)
        if not len(filled):
            return out
        firsts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        begins = np.zeros(sizes.sum(), bool)
        begins[firsts] = True
        evidence = np.concatenate([self._evidence(features(words[i]), *gram_features(words[i])) for i in filled])
        found, _, _ = forward_backward(evidence, np.exp(self.moves), begins)
        lettered = np.concatenate([words[i].lettered() for i in filled])
        votes = np.add.reduceat(found * lettered[:, None], firsts)
        counts = np.add.reduceat(lettered.astype(float), firsts)
        for i, vote, count in zip(filled.tolist(), votes, counts):
            out[i] = self._elected(vote, count, texts[i])
        return out

    def language_of_long(self, text: bytes) -> tuple[str, float]:
        """Language and score of a text of any length, as :meth:`languages_of` finds them, section by section.

        What one section tells its neighbour is a weight per language, so it stands beside the
        neighbour's words as one more word with that evidence.  Only a word longer than a
        section counts as several.
        """
        parts, transitions = list(_sections(text, self.section)), np.exp(self.moves)

        def read(part: bytes, before: list, after: list):
            words = Words(part)
            evidence = np.concatenate([*before, self._evidence(features(words), *gram_features(words)), *after])
            begins = np.zeros(len(evidence), bool)
            begins[0] = True
            own = slice(len(before), len(before) + len(words))
            return words, *(x[own] for x in forward_backward(evidence, transitions, begins))

        later = [[]]
        for part in parts[:0:-1]:
            later.append([read(part, [], later[-1])[3][:1]])
        votes, count, before = np.zeros(len(self.languages)), 0, []
        for part in parts:
            words, found, ahead, _ = read(part, before, later.pop())
            before, lettered = [ahead[-1:]], words.lettered()
            votes, count = votes + found[lettered].sum(axis=0), count + lettered.sum()
        return self._elected(votes, count, text)

    def _elected(self, votes: np.ndarray, count: float, text: bytes) -> tuple[str, float]:
        if not _has_letter(text):
            return UNKNOWN, 0.0
        best = int(votes.argmax())
        return self.languages[best], float(min(1.0, votes[best] / max(count, 1)))


def _sections(text: bytes, size: int) -> Iterator[bytes]:
    """The text in parts of up to ``size`` bytes that each hold a word, cut at white space where there is any."""
    begin = 0
    while begin < len(text):
        end = begin + size
        if end < len(text):
            space = max(text.rfind(c, begin, end) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f"))
            if space > begin:
                end = space
            else:
                while text[end] & 0xC0 == 0x80:
                    end -= 1
        if text[begin:end].strip():
            yield text[begin:end]
        begin = end


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text[:64].decode("utf-8", "ignore"))) or \
        any(map(str.isalpha, text.decode("utf-8", "ignore")))


def fit(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel | None:
    """The field learned from ``docs`` (``doc_id``, ``text``, ``lang``); None without a labelled word.

    Up to ``fit_rows`` documents of each language are drawn, so rare languages are learned too.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = [], []
            for text, lang in zip(batch.column("text").cast(pa.binary()), batch.column("lang")):
                words = _RUN.findall(text.as_py())
                for begin in np.unique(np.linspace(0, max(0, len(words) - PASSAGE_WORDS), PASSAGES).astype(int)):
                    texts.append(b" ".join(words[begin:begin + PASSAGE_WORDS]))
                    langs.append(lang.as_py())
            yield pa.record_batch([pa.array(texts, pa.binary()), pa.array(langs, pa.string())], ["passage", "lang"])

    known = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"[^\x20\t-\r]"))
             .select("lang", F.xxhash64("doc_id", "lang", "text").alias("key"), "text"))
    # Keys are drawn first, so only the texts that are wanted leave the scan; copies of a row count once.
    picked = drawn(materialize(known.select("lang", "key").distinct(), "labelled"), fit_rows, "key", of="lang")
    rows = (known.join(picked.select("key"), "key").dropDuplicates(["key"]).select("text", "lang")
            .mapInArrow(cut, "passage binary, lang string").collect())
    rows = sorted((r["lang"], bytes(r["passage"])) for r in rows if r["passage"].strip())
    return LanguageModel([p for _, p in rows], [lang for lang, _ in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` per row of ``docs``, from ``text`` alone.

    A null text, one without any letter, or any text when nothing was learned
    (``model`` is None) gives ``und`` and score 0.
    """
    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, block, size = [], [], 0
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py() or b""
                if size + len(text) > model.section:
                    found += model.languages_of(block)
                    block, size = [], 0
                if len(text) > model.section:
                    found.append(model.language_of_long(text))
                else:
                    block.append(text)
                    size += len(text)
            found += model.languages_of(block)
            yield pa.record_batch([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    asked = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if model is None:
        return asked.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return asked.mapInArrow(identified, "doc_id bigint, lang_pred string, score double")
