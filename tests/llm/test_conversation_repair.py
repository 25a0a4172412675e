"""Conversation repair against a search over all edits. All chats are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderlens.llm import conversation_repair as cr
from orderlens.llm.conversation_repair import repair_conversations, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def faults(rows):
    out, seen = [], set()
    for _, role, text in rows:
        body = re.sub("[\x20\x09-\x0d]", "", text or "")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest(rows):
    """(cost, audit, repaired) by searching edit sequences in order of cost, then letters."""
    found, queue = faults(rows), [(0, "", 0, ())]
    limit = 2 * len(rows) + 2
    while queue:
        cost, audit, at, done = heapq.heappop(queue)
        if at == len(rows) and WELL_FORMED.fullmatch("".join(r[:1] for r, _ in done)):
            return cost, audit, done
        if len(done) < limit:
            for role in ("user", "assistant"):
                heapq.heappush(queue, (cost + 2, audit + "I", at, (*done, (role, ""))))
        if at == len(rows):
            continue
        _, role, text = rows[at]
        heapq.heappush(queue, (cost + 3, audit + "D", at + 1, done))
        if found[at] in ("blank", "duplicate"):
            continue
        extra = found[at] == "truncated"
        if role:
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, (*done, (role, text))))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2 + extra, audit + "R", at + 1, (*done, (new, text))))


def expected(rows):
    """rows of one conversation, in order, no two different ones of the same turn."""
    kinds, (cost, audit, done) = faults(rows), cheapest(rows)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    text = "\n".join(f"{r}:{t}" for r, t in done)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(kinds.count(k) for k in ("blank", "duplicate", "truncated")),
        illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest(),
    )


def sample():
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why? ", "and then", "", " \t\n", "Fin.\x0b", "é…", "Ça va?", None]
    out = {}
    for conv in range(60):
        turns = sorted(rng.sample(range(9), rng.randint(1, 5)))
        rows = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]), rng.choice(texts)) for t in turns]
        if conv % 7 == 0:
            rows.insert(0, (None, "system", "Be kind."))
        if conv % 5 == 0:
            rows.insert(1, rows[0])
        out[conv] = rows
    return out


@pytest.mark.parametrize("block_rows", [1, 1 << 16])
def test_cheapest_edits(spark, monkeypatch, block_rows):
    monkeypatch.setattr(cr, "BLOCK_ROWS", block_rows)
    chats = sample()
    rows = [(conv, *row) for conv, chat in chats.items() for row in chat]
    random.Random(4).shuffle(rows)
    found = repair_summary(repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {conv: expected(chat) for conv, chat in chats.items()}


def test_repaired_rows(spark):
    rows = [(5, 1, "user", "Hello?"), (5, 2, "user", "Hello?"), (5, 4, "assistant", "Hi."), (5, 7, "user", "Bye"), (None, None, "user", "A.")]
    found = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r)[1:] for r in found if r.conv_id == 5] == [
        (1, "user", "Hello?", "", "K", "user"),
        (2, "user", "Hello?", "duplicate", "D", "user"),
        (4, "assistant", "Hi.", "", "K", "assistant"),
        (7, "user", "Bye", "truncated", "D", "user"),
    ]
    assert [tuple(r)[1:] for r in found if r.conv_id is None] == [
        (None, "user", "A.", "", "K", "user"), (None, None, "", "", "I", "assistant")
    ]


def test_long_conversation_crosses_batches_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(cr, "BLOCK_ROWS", 100)
    rows = [(1, t, "assistant" if t % 2 else "user", f"Line {t}.") for t in range(2500) if t != 1300]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        found = repair_summary(repair_conversations(spark.createDataFrame(rows, SCHEMA))).first()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (found.gaps, found.cost, found.illegal) == (1, 2, 1)
    assert found.audit == "K" * 1300 + "I" + "K" * 1199


def test_clashing_columns_and_empty_table(spark):
    rows = [(1, 0, "user", "Hi.", "x", 3), (1, 1, "assistant", "Yes.", "y", 4)]
    turns = spark.createDataFrame(rows, SCHEMA + ", edit string, print int")
    assert [r.edit for r in repair_conversations(turns).collect()] == ["K", "K"]
    assert repair_summary(repair_conversations(turns.limit(0))).collect() == []
