"""Repairing conversations, against a plain search through every list of edits."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import groupby

import numpy as np
import pytest

from formtally.llm import conversations as repair

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn int, role string, text string, cost string, line int, fault int"


def plain_search(messages):
    """Cost, edits and lines of the cheapest repair of (role, text, fault) rows; ties go to the least edits."""
    waiting = [(0, "", 0, ())]
    while True:
        cost, edits, i, lines = heapq.heappop(waiting)
        if i == len(messages) and SOUND.fullmatch("".join(role[0] for role, _ in lines)):
            return cost, edits, list(lines)
        for who in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 5, edits + "I", i, (*lines, (who, ""))))
        if i == len(messages):
            continue
        role, text, fault = messages[i]
        heapq.heappush(waiting, (cost + 2, edits + "D", i + 1, lines))
        if fault not in ("blank", "duplicate"):
            extra = 5 if fault else 0
            heapq.heappush(waiting, (cost + extra, edits + "K", i + 1, (*lines, (role, text))))
            for who in ("user", "assistant"):
                heapq.heappush(waiting, (cost + extra + 1, edits + "R", i + 1, (*lines, (who, text))))


def random_messages(draw, n):
    roles = draw.choice(["user", "assistant", "system", " "], n, p=[0.45, 0.4, 0.1, 0.05])
    faults = draw.choice(["", "blank", "duplicate", "truncated"], n, p=[0.7, 0.1, 0.1, 0.1])
    return [(str(r), f"text {i}", str(f) or None) for i, (r, f) in enumerate(zip(roles, faults))]


@pytest.mark.parametrize("stretch", [2, 64])
def test_repair_is_the_cheapest_and_first_of_all(monkeypatch, stretch):
    monkeypatch.setattr(repair, "STRETCH", stretch)
    draw = np.random.default_rng(5)
    for _ in range(150):
        messages = random_messages(draw, draw.integers(1, 7))
        report = {}
        lines = list(repair.repaired(((i, *m) for i, m in enumerate(messages)), report))
        assert (report["cost"], report["audit"], lines) == plain_search(messages), messages


def test_stretches_do_not_change_long_repairs(monkeypatch):
    messages = random_messages(np.random.default_rng(7), 300)
    found = []
    for stretch in (16, 100, 1000):
        monkeypatch.setattr(repair, "STRETCH", stretch)
        report = {}
        found.append((list(repair.repaired(((i, *m) for i, m in enumerate(messages)), report)), report))
    assert found[0] == found[1] == found[2]


def test_reports_on_odd_rows(spark):
    # Made-up chats: out of order, with repeated and missing turns, nulls, blanks and a cut text.
    rows = [(1, 2, "assistant", "Yes."), (1, 1, "user", "Is it?"), (1, 1, "user", "Is it?"), (1, 9, "user", "Bye!"),
            (2, None, "user", None), (2, None, None, "Hm."), (3, 5, "user", " \n"), (None, 1, "system", "Be kind. "),
            (None, 2, "user", "And then"), (4, 1, "assistant", "Hello!" * 100_000), (4, 2, "user", "Hello.")]
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA)
    found = {r["conv_id"]: r for r in repair.examine(table).collect()}
    assert found.keys() == {1, 2, 3, 4, None}
    counts = {k: tuple(r[n] for n in repair.REPORT) for k, r in found.items()}
    assert counts == {1: (6, 0, 1, 0, 1, 4), 2: (0, 1, 0, 0, 1, 4), 3: (0, 1, 0, 0, 0, 2), 4: (0, 0, 0, 0, 0, 2),
                      None: (0, 0, 0, 1, 0, 4)}
    assert {k: r["audit"] for k, r in found.items()} == {1: "KDKD", 2: "DD", 3: "D", 4: "RR", None: "DD"}
    lines = {k: [f"{r['role']}:{r['text']}" for r in own] for k, own in groupby(
        sorted(repair.repair(table).collect(), key=lambda r: (r["conv_id"], r["place"])), key=lambda r: r["conv_id"])}
    assert lines[1] == ["user:Is it?", "assistant:Yes."] and lines.keys() == {1, 4}
    for conv_id, r in found.items():
        assert r["repaired_sha256"] == hashlib.sha256("\n".join(lines.get(conv_id, [])).encode()).hexdigest()
    assert repair.examine(table.limit(0)).collect() == [] and repair.repair(table.limit(0)).collect() == []
