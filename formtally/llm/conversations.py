"""Repairing the structure of conversations with the fewest edits.

A sound conversation starts with at most one system message, then user and
assistant take turns, and the assistant speaks last.  Messages that are blank,
repeated or cut short are faults.  Each message is kept, deleted or given
another speaker, and missing turns may be inserted without text; every edit has
a cost, and the cheapest list of edits wins, ties going to the one whose
initials come first in ASCII order.

The list is found by iterative-deepening A*: a depth-first search tries edits in
ASCII order under a cost bound, with what the faults ahead cost at least as its
estimate, and the bound grows until a path is accepted.  States that failed with
as much left to spend are not searched again.

A conversation may be of any length.  It is read message by message in stretches,
and between stretches only routes that can still win are carried on: at most one
for each point of the turn order, since all that follows depends on that point
alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, RESPEAK, INSERT, CUT_SHORT = 2, 1, 5, 5
#: Messages searched at a time.
STRETCH = 64
# Points of the turn order: nothing said yet, then who spoke last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(NONE, "s"): SYSTEM, (NONE, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_DUE = {NONE: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
#: A route this much dearer than another can never win: the other can do what follows as well, after
#: two inserts at most and without a system message that only the first could keep.
_HOPELESS = 2 * INSERT + DELETE
_SOUND_PAIRS = ("su", "ua", "au")
#: What a report counts.
REPORT = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


@dataclass
class Route:
    """The cheapest edits that lead to one point of the turn order after all messages read so far."""

    cost: int = 0
    edits: str = ""
    lines: list[tuple[str, str]] = field(default_factory=list)


def _steps(initial: str, fault: str | None, at: int) -> list[tuple[str, int, int, int]]:
    """Edits at a message in ASCII order: initial, cost, messages used up, point reached."""
    speaker = _DUE[at][1]
    steps = [("D", DELETE, 1, at), ("I", INSERT, 0, speaker)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault else 0
        if (at, initial) in _NEXT:
            steps.append(("K", extra, 1, _NEXT[at, initial]))
        steps.append(("R", RESPEAK + extra, 1, speaker))
    return steps


def cheapest_edits(messages: list[tuple[str, str | None]], start: int = NONE, ends: tuple[int, ...] = (NONE, ASSISTANT),
                   final: bool = True, most: float = float("inf")) -> tuple[int, str, int] | None:
    """The cheapest edits from ``start`` to one of ``ends``: cost, initials and the end reached.

    ``messages`` are pairs of a role's initial and a fault or None.  Only a
    ``final`` stretch may insert turns after its last message.  None if nothing
    costs at most ``most``.
    """
    n = len(messages)
    ahead = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        ahead[i] = ahead[i + 1] + (DELETE if messages[i][1] else 0)
    moves: dict = {}

    def steps(i: int, at: int) -> list:
        if i == n:
            return [("I", INSERT, 0, _DUE[at][1])] if final else []
        key = (*messages[i], at)
        if key not in moves:
            moves[key] = _steps(*key)
        return moves[key]

    bound, failed = ahead[0], {}
    while bound <= most:
        if n == 0 and start in ends:
            return 0, "", start
        path = [(0, start, 0, iter(steps(0, start)))]
        edits: list[str] = []
        while path:
            i, at, spent, rest = path[-1]
            for edit, cost, used, to in rest:
                j, total = i + used, spent + cost
                if total + ahead[j] > bound or failed.get((j, to), -1) >= bound - total:
                    continue
                edits.append(edit)
                if j == n and to in ends:
                    return total, "".join(edits), to
                path.append((j, to, total, iter(steps(j, to))))
                break
            else:
                path.pop()
                failed[i, at] = max(bound - spent, failed.get((i, at), -1))
                if edits:
                    edits.pop()
        bound += 1
    return None


def apply_edits(messages: list[tuple[str, str]], edits: str, at: int = NONE) -> list[tuple[str, str]]:
    """The messages, pairs of role and text, that ``edits`` leave from point ``at`` of the turn order."""
    out, rest = [], iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        due, speaker = _DUE[at]
        out.append((role if edit == "K" else due, text))
        at = _NEXT[at, role[:1]] if edit == "K" else speaker
    return out


def _carry_on(routes: dict[int, Route], stretch: list[tuple[str, str, str | None]], final: bool) -> dict[int, Route]:
    """Routes over one more stretch of messages (role, text, fault)."""
    marks = [(role[:1], fault) for role, _, fault in stretch]
    texts = [(role, text) for role, text, _ in stretch]
    found: dict[int, Route] = {}
    # Deleting everything is always possible and gives the first limit.
    best = min(r.cost for r in routes.values()) + DELETE * len(stretch)
    for start, route in sorted(routes.items(), key=lambda r: r[1].cost):
        reached = [e for e in (ASSISTANT, USER, SYSTEM, NONE) if start == NONE or e in (start, USER, ASSISTANT)]
        for ends in [(NONE, ASSISTANT)] if final else [(e,) for e in reached]:
            most = float("inf") if final else best + _HOPELESS - route.cost
            cheapest = cheapest_edits(marks, start, ends, final, most)
            if cheapest is None:
                continue
            cost, edits, end = cheapest
            end = ASSISTANT if final else end
            new = Route(route.cost + cost, route.edits + edits, route.lines)
            best = min(best, new.cost)
            if end not in found or (new.cost, new.edits) < (found[end].cost, found[end].edits):
                new.lines = route.lines + apply_edits(texts, edits, start)
                found[end] = new
    return {end: r for end, r in found.items() if r.cost <= best + _HOPELESS}


def _take_shared(routes: list[Route]) -> list[tuple[str, str]]:
    """The lines with which all routes begin; they are certain, and leave the routes."""
    shared = 0
    for same in zip(*(r.lines for r in routes)):
        if any(line != same[0] for line in same):
            break
        shared += 1
    certain = routes[0].lines[:shared]
    for route in routes:
        route.lines = route.lines[shared:]
    return certain


def repaired(messages: Iterable[tuple[int | None, str, str, str | None]], report: dict) -> Iterator[tuple[str, str]]:
    """Role and text of each message of the repaired conversation, given as soon as it is certain.

    ``messages`` are the turns, roles, texts and faults of one conversation in
    order.  At the end ``report`` holds the counts of ``REPORT``.
    """
    report |= dict.fromkeys(REPORT, 0)
    turns, first, last, speaker = 0, None, None, None
    routes, stretch = {NONE: Route()}, []
    for turn, role, text, fault in messages:
        if len(stretch) == STRETCH:
            routes, stretch = _carry_on(routes, stretch, final=False), []
            yield from _take_shared(list(routes.values()))
        if turn is not None and turn != last:
            turns, first, last = turns + 1, turn if first is None else first, turn
        if fault:
            report[fault] += 1
        report["illegal"] += speaker is not None and speaker + role[:1] not in _SOUND_PAIRS
        speaker = role[:1]
        stretch.append((role, text, fault))
    done = _carry_on(routes, stretch, final=True)[ASSISTANT]
    report |= {"gaps": last - first + 1 - turns if turns else 0, "cost": done.cost, "audit": done.edits}
    yield from done.lines


def _in_order(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, fault``: each conversation's messages together and in order."""
    place = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("line")]
    text = F.coalesce("text", F.lit(" "))
    rows = conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"),
                                F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                                F.sha2(text, 256).alias("line"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "line").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(copy > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return (rows.withColumn("fault", fault).repartition("conv_id").sortWithinPartitions("conv_id", *place)
            .select("conv_id", "turn", "role", "text", "fault"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its messages, whatever the batch boundaries."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in own)


def _batched(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while some := list(islice(rows, 1000)):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), arrow.types)], arrow)


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, role, text``, ``place`` counted from 1.

    Rows are read as :func:`examine` states.  A conversation of which nothing is
    worth keeping has no rows.
    """
    schema = T.StructType([conversations.schema["conv_id"], T.StructField("place", T.LongType()),
                           T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((conv_id, place, *line) for conv_id, messages in _conversations(batches)
                for place, line in enumerate(repaired(messages, {}), 1))
        return _batched(rows, schema)

    return _in_order(conversations).mapInArrow(kept, schema)


def examine(conversations: DataFrame) -> DataFrame:
    """How sound each conversation is, and what its cheapest repair does.

    ``conversations`` has ``conv_id, turn, role, text``, a message a row, in the
    order of ``turn``, nulls first; rows that share a turn follow by role and text.
    Returns one row per ``conv_id`` (null is one of them): ``gaps``, turns missing
    between the first and the last; how many messages are ``blank``, ``duplicate``
    or ``truncated``; ``illegal``, neighbours whose speakers may not follow each
    other; ``cost`` and ``audit``, the initials of the edits (Delete, Insert, Keep,
    Rerole); and ``repaired_sha256``, the digest of the repaired ``role:text`` lines.

    A null role or text is read as one space, so a null text is blank and a null
    role never stays.  An empty table gives no rows.
    """
    schema = T.StructType([conversations.schema["conv_id"], *(T.StructField(n, T.LongType()) for n in REPORT),
                           T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def examined(conv_id, messages) -> tuple:
        report, digest, mark = {}, hashlib.sha256(), ""
        for role, text in repaired(messages, report):
            digest.update(f"{mark}{role}:{text}".encode())
            mark = "\n"
        return conv_id, *(report[n] for n in REPORT), report["audit"], digest.hexdigest()

    return _in_order(conversations).mapInArrow(
        lambda batches: _batched((examined(*c) for c in _conversations(batches)), schema), schema)
