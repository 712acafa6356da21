"""Finding passwords, keys and tokens in whole texts.

Three patterns find the plain cases: a value assigned to a telling name, cloud
access keys, and long hexadecimal strings.  A small character convolutional
network then looks at every other candidate, a long run of key-like characters,
together with the characters around it, and adds those that look like the
patterns' findings.

The network learns from labelled candidates: what the patterns found, against
what they passed over.  In half of the examples the context before a finding is
blanked, so the value itself must be recognised.  It starts from a small draw and goes
on over all other examples, part by part in Spark's tasks, whose networks are averaged
after each pass.  A held-out fifth of all examples
calibrates the scores and sets the threshold: the highest one that still keeps
the wanted recall.  ``KeyNetwork.precision`` tells what share of the held-out
examples above it are findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formtally.llm.samples import drawn
from formtally.session import materialize

KINDS = ("assign", "access", "hex", "learned")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_LEAST_VALUE = 6
_CONTEXT = 16
#: Most different findings and most other candidates the network starts from, drawn evenly by hash.
FIT_FINDINGS = 4_000
#: Passes over all examples after the start, and characters of examples that one task learns from.
_PASSES, _PART = 3, 1 << 22
#: Steps in which held-out scores are counted, per unit.
_STEPS = 64
RECALL = 0.98
_FILTERS, _WIDTH, _EPOCHS = 24, 5, 12
_CLASSES = 128
#: Characters the network looks at in one go; a longer run is read in pieces.
_PIECE = 1 << 15


class Span(NamedTuple):
    """A finding: its place in code points, end exclusive."""

    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def base_spans(text: str) -> list[Span]:
    """What the patterns find, leftmost and non-overlapping per kind, by start and then kind."""
    spans = []
    low = text.lower()
    if any(name in low for name in _NAMES):
        spans += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
    spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str) -> list[tuple[int, int]]:
    """Places of all runs that could be keys."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


def in_context(text: str, start: int, end: int) -> str:
    """A candidate with the characters around it, marked off from them."""
    before = text[max(0, start - _CONTEXT):start].rjust(_CONTEXT, "\0")
    return f"{before}\1{text[start:end]}\2{text[end:end + _CONTEXT].ljust(_CONTEXT, chr(0))}"


def _pieces(examples: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Examples in groups of bounded size, long ones cut so that every window lies in exactly one piece."""
    owners, pieces, size = [], [], 0
    for owner, example in enumerate(examples):
        for begin in range(0, len(example) - _WIDTH + 1, _PIECE - _WIDTH + 1):
            owners.append(owner)
            pieces.append(example[begin:begin + _PIECE])
            size += len(pieces[-1])
            if size >= _PIECE:
                yield np.array(owners), pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield np.array(owners), pieces


class KeyNetwork:
    """Convolution over characters, the strongest response of each filter, and a logistic output."""

    def __init__(self, examples: list[str], labels: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.filters = draw.normal(0, 0.3, (_WIDTH, _CLASSES, _FILTERS))
        self.shift, self.out, self.bias = np.zeros(_FILTERS), draw.normal(0, 0.3, _FILTERS), 0.0
        self.slope, self.offset, self.threshold, self.precision = 1.0, 0.0, 1.0, None
        order = draw.permutation(len(examples))
        cut = max(1, len(order) // 5)
        held, used = order[:cut], order[cut:]
        self.squares = squares = [np.full_like(p, 1e-6) for p in (self.filters, self.shift, self.out)] + [1e-6]
        for _ in range(_EPOCHS):
            draw.shuffle(used)
            for begin in range(0, len(used), 64):
                self._learn([examples[i] for i in used[begin:begin + 64]], labels[used[begin:begin + 64]], squares)
        self._calibrate(self._raw([examples[i] for i in held]), labels[held])

    def _strongest(self, examples: list[str], windows: list | None = None) -> np.ndarray:
        """The strongest response of each filter in each example, 0 at least.

        Adds to ``windows`` where the strongest of each piece are: example, filter, response, characters.
        """
        strongest = np.zeros((len(examples), _FILTERS))
        for owners, pieces in _pieces(examples):
            codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
            codes = np.minimum(codes, _CLASSES - 1).astype(np.int64)
            sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            reach = len(codes) - _WIDTH + 1
            response = sum(self.filters[k][codes[k:k + reach]] for k in range(_WIDTH)) + self.shift
            # A window must not run into the next piece.
            last = np.concatenate([np.arange(s + n - _WIDTH + 1, s + n) for s, n in zip(starts, sizes)])
            response[last[last < reach]] = -np.inf
            best = np.maximum.reduceat(response, starts)
            np.maximum.at(strongest, owners, best)
            if windows is not None:
                piece = np.repeat(np.arange(len(sizes)), sizes)[:reach]
                at, which = np.nonzero((response == best[piece]) & (response > 0))
                windows.append((owners[piece[at]], which, response[at, which], codes[at[:, None] + np.arange(_WIDTH)]))
        return strongest

    def _raw(self, examples: list[str]) -> np.ndarray:
        return self._strongest(examples) @ self.out + self.bias

    def _learn(self, examples: list[str], labels: np.ndarray, squares: list, weights: np.ndarray | float = 1.0) -> None:
        windows: list = []
        pooled = self._strongest(examples, windows)
        wrong = weights * (1 / (1 + np.exp(-(pooled @ self.out + self.bias))) - labels) / len(labels)
        owner, which, response, codes = (np.concatenate(part) for part in zip(*windows))
        top = response == pooled[owner, which]
        owner, which, codes = owner[top], which[top], codes[top]
        flow = wrong[owner] * self.out[which]
        filters = np.zeros_like(self.filters)
        for k in range(_WIDTH):
            np.add.at(filters[k], (codes[:, k], which), flow)
        steps = (filters, np.bincount(which, flow, _FILTERS), wrong @ pooled, wrong.sum())
        for i, (name, step) in enumerate(zip(("filters", "shift", "out", "bias"), steps)):
            squares[i] = squares[i] + step ** 2
            setattr(self, name, getattr(self, name) - 0.1 * step / np.sqrt(squares[i]))

    def learn_all(self, examples: DataFrame, weights: tuple[float, float], parts: int) -> None:
        """Goes on learning from all of ``examples`` (``shown``, ``label``, ``held``), then sets the threshold anew.

        ``weights`` are those of the labels 0 and 1.
        """
        def learned(table: pa.Table) -> pa.Table:
            rows = sorted(zip(table["shown"].to_pylist(), table["label"].to_pylist()),
                          key=lambda r: xxhash.xxh64_intdigest(r[0]))
            labels = np.array([label for _, label in rows], float)
            for begin in range(0, len(rows), 64):
                some = labels[begin:begin + 64]
                self._learn([shown for shown, _ in rows[begin:begin + 64]], some, self.squares, np.where(some == 1, *weights[::-1]))
            return pa.table({"part": table["part"][:1], "n": pa.array([len(rows)], pa.int64()),
                             "state": pa.array([self._state().tolist()], pa.list_(pa.float64()))})

        dealt = examples.where("not held").select("shown", "label", F.pmod(F.xxhash64("shown", F.lit(1)), F.lit(parts)).alias("part"))
        for _ in range(_PASSES):
            states = dealt.groupBy("part").applyInArrow(learned, "part bigint, n bigint, state array<double>").collect()
            states.sort(key=lambda r: r["part"])
            self._restore(np.average([r["state"] for r in states], axis=0, weights=[r["n"] for r in states]))

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                step = np.floor(np.clip(self._raw(batch.column("shown").to_pylist()), -100, 100) * _STEPS).astype(np.int32)
                yield pa.record_batch([pa.array(step), batch.column("label")], ["step", "label"])

        counted = examples.where("held").select("shown", "label").mapInArrow(scored, "step int, label int").groupBy("step", "label").count()
        counts = np.array(sorted(map(tuple, counted.collect())), float).reshape(-1, 3)
        self.slope, self.offset = 1.0, 0.0
        self._calibrate(counts[:, 0] / _STEPS, counts[:, 1], counts[:, 2])

    def _state(self) -> np.ndarray:
        return np.concatenate([np.ravel(p) for p in (self.filters, self.shift, self.out, self.bias, *self.squares)])

    def _restore(self, state: np.ndarray) -> None:
        shapes = [np.shape(p) for p in (self.filters, self.shift, self.out, self.bias)] * 2
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        values = [part.reshape(shape) for part, shape in zip(np.split(state, ends[:-1]), shapes)]
        self.filters, self.shift, self.out, self.bias = values[:4]
        self.squares = values[4:]

    def _calibrate(self, raw: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Fits chance = logistic(slope * raw + offset) and picks the threshold; ``counts`` tells how often each row stands."""
        counts = np.ones(len(raw)) if counts is None else counts
        positive = (labels * counts).sum()
        wanted = (labels * positive + 1) / (positive + 2) if labels.any() else labels
        for _ in range(400):
            chance = 1 / (1 + np.exp(-(self.slope * raw + self.offset)))
            self.slope -= 0.1 * np.average((chance - wanted) * raw, weights=counts) / (1 + np.average(raw ** 2, weights=counts))
            self.offset -= 0.1 * np.average(chance - wanted, weights=counts)
        chances = self.chances_of(raw)
        found = np.flatnonzero(labels == 1)
        if len(found):
            found = found[np.argsort(chances[found])]
            below = np.cumsum(counts[found])
            self.threshold = chances[found[np.searchsorted(below, int((1 - RECALL) * below[-1]), "right")]]
            kept = chances >= self.threshold
            self.precision = float(np.average(labels[kept], weights=counts[kept]))

    def chances_of(self, raw: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * raw + self.offset, -50, 50)))

    def accepts(self, examples: list[str]) -> np.ndarray:
        """Which candidates in context are keys."""
        return self.chances_of(self._raw(examples)) >= self.threshold


def fit(docs: DataFrame, fit_findings: int = FIT_FINDINGS) -> KeyNetwork | None:
    """The network learned from the candidates in ``docs``; None if either kind of example is missing."""
    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shown, labels = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                runs = candidates(text)
                found = base_spans(text) if runs else []
                for start, end in runs:
                    shown.append(in_context(text, start, end))
                    labels.append(int(any(s.start < end and start < s.end for s in found)))
            yield pa.record_batch([pa.array(shown, pa.string()), pa.array(labels, pa.int32())], ["shown", "label"])

    # Copies count once, or a common line would take most places.
    examples = docs.select("text").mapInArrow(labelled, "shown string, label int").distinct()
    examples = materialize(examples.withColumn("held", F.pmod(F.xxhash64("shown"), F.lit(5)) == 0), "examples")
    totals = {r["label"]: r for r in examples.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.length("shown")).alias("size")).collect()}
    more = any(r["n"] > fit_findings for r in totals.values())
    start = examples.where("not held") if more else examples
    rows = drawn(start, fit_findings, "shown", of="label").collect()
    rows.sort(key=lambda r: (r["label"], xxhash.xxh64_intdigest(r["shown"])))
    labels = np.array([r["label"] for r in rows], float)
    if len(set(labels)) < 2:
        return None
    blank = "\0" * _CONTEXT
    shown = [blank + r["shown"][_CONTEXT:] if i % 2 else r["shown"] for i, r in enumerate(rows)]
    network = KeyNetwork(shown, labels)
    if more:
        # In half of all examples the context before a finding is blanked, as in those of the start.
        bare = F.pmod(F.xxhash64("shown", F.lit(2)), F.lit(2)) == 0
        half = examples.withColumn("shown", F.when(bare, F.concat(F.lit(blank), F.expr(f"substring(shown, {_CONTEXT + 1})")))
                                   .otherwise(F.col("shown")))
        every = sum(r["n"] for r in totals.values())
        network.learn_all(half, tuple(every / (2 * totals[label]["n"]) for label in (0, 1)),
                          1 + sum(r["size"] for r in totals.values()) // _PART)
    return network


def scan(docs: DataFrame, network: KeyNetwork | None) -> DataFrame:
    """``(doc_id, found)`` per row of ``docs``: an array of ``kind, start, end``, by start and then kind.

    ``docs`` has ``doc_id`` and ``text``; places count code points, end
    exclusive.  A null text is empty.  The network adds ``learned`` spans where
    no pattern matched; without one (``network`` is None) the patterns stand alone.
    """
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(t.as_py() or "", network) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(
                [[{"kind": s.kind, "start": s.start, "end": s.end} for s in spans] for spans in found], arrow)],
                ["doc_id", "found"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
            .mapInArrow(scanned, f"doc_id bigint, found {kind}"))


def spans_of(text: str, network: KeyNetwork | None) -> list[Span]:
    """All secrets of one text."""
    spans = base_spans(text)
    runs = [(a, b) for a, b in candidates(text) if not any(s.start < b and a < s.end for s in spans)] if network else []
    if runs:
        keep = network.accepts([in_context(text, a, b) for a, b in runs])
        spans += [Span(a, 3, b) for (a, b), yes in zip(runs, keep) if yes]
    return sorted(spans)


def redact(docs: DataFrame, network: KeyNetwork | None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``, all other columns and texts as they were."""
    names = docs.columns
    at = names.index("text")

    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column(at)]
            columns = list(batch.columns)
            columns[at] = pa.array([t and _masked(t, spans_of(t, network), mask) for t in texts], pa.string())
            yield pa.record_batch(columns, names)

    return docs.mapInArrow(redacted, docs.schema)


def _masked(text: str, spans: list[Span], mask: str) -> str:
    out, done = [], 0
    for span in spans:
        if span.end > done:
            out += [text[done:span.start], mask] if span.start >= done else []
            done = span.end
    return "".join(out) + text[done:]
