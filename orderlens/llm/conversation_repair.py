"""Repair the turn order of conversations with the cheapest edits.

A well-formed conversation has the role initials (s?(ua)+)?: an optional
system turn, then user and assistant in turn. A row can be kept, given the role
user or assistant, or deleted, and empty turns can be inserted anywhere.

The cheapest edits come from dynamic programming over the rows of a
conversation. It runs in two sorted passes, and neither holds a conversation
in memory, however long that is:

1. Without their texts, rows stream from the last turn to the first. What is
   carried from row to row, across Arrow batches, is the cost of repairing
   the rest from each of four states. The best edit per state goes out as one
   byte per row, in blocks.
2. With their texts, rows stream from the first turn to the last, each block of
   bytes just ahead of its rows, and get the edits that the bytes name.

A conversation is handled by one task of each pass; long ones cost time, not
memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that don't count as text.
BLANK = " \t\n\x0b\x0c\r"

KEEP_COST, ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 2, 3, 2, 1

FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = "sua"
EDITS = "DIKR"  # in the order that settles ties

#: Rows whose edits go out as one block, at least; a block ends where a turn number does.
BLOCK_ROWS = 1 << 16

# What has come so far: nothing, the system turn, a user turn, an assistant turn.
_NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after the one role among user and assistant that may follow.
_FILLED = (2, 2, 3, 2)
_ENDS = (True, False, False, True)
_END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)


@lru_cache(maxsize=None)
def _step(costs: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int]:
    """The costs before a row, given those after it, and the row's best edit per state, two bits each.

    Costs count from the smallest one, so there are only a few different tuples.
    """
    initial, fault = INITIALS[symbol // 4 : symbol // 4 + 1], FAULTS[symbol % 4]
    extra = TRUNCATED_COST if fault == "truncated" else 0
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {"D": DELETE_COST + costs[state]}
        if fault not in ("blank", "duplicate"):
            found["R"] = ROLE_COST + extra + costs[_FILLED[state]]
            if initial in _NEXT[state]:
                found["K"] = KEEP_COST + extra + costs[_NEXT[state][initial]]
        options.append(found)
    best = [min(found.values()) for found in options]
    for _ in range(4):
        best = [min(cost, INSERT_COST + best[_FILLED[state]]) for state, cost in enumerate(best)]
    edits = 0
    for state, found in enumerate(options):
        found["I"] = INSERT_COST + best[_FILLED[state]]
        edits |= next(k for k, edit in enumerate(EDITS) if found.get(edit) == best[state]) << 2 * state
    return tuple(cost - min(best) for cost in best), edits


def _choose_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of best edits and faults for rows that arrive from the last to the first of each conversation."""
    conversation, place, costs = None, None, _END_COSTS
    edits, faults = bytearray(), bytearray()

    def block() -> tuple:
        out = (*conversation, *place, bytes(reversed(edits)), bytes(reversed(faults)))
        edits.clear()
        faults.clear()
        return out

    for batch in batches:
        blocks = []
        for known, conv, numbered, turn, symbol in zip(*(batch[c] for c in ("known", "conv", "numbered", "turn", "symbol")), strict=True):
            if (known, conv) != conversation:
                if edits:
                    blocks.append(block())
                conversation, costs = (known, conv), _END_COSTS
            elif len(edits) >= BLOCK_ROWS and (numbered, turn) != place:
                blocks.append(block())
            place = (numbered, turn)
            costs, chosen = _step(costs, symbol)
            edits.append(chosen)
            faults.append(symbol % 4)
        yield pd.DataFrame(blocks, columns=["known", "conv", "numbered", "turn", "edits", "faults"])
    if edits:
        yield pd.DataFrame([block()], columns=["known", "conv", "numbered", "turn", "edits", "faults"])


def _apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each conversation with their edits, each block of edits arriving ahead of its rows."""
    columns = ["known", "conv", "numbered", "turn", "role", "text", "fault", "edit", "new_role"]
    conversation, state, edits, faults, at = None, 0, b"", b"", 0

    def insert() -> tuple:
        nonlocal state
        state = _FILLED[state]
        return (*conversation, False, 0, None, "", "", "I", "user" if state == 2 else "assistant")

    for batch in batches:
        out = []
        for known, conv, numbered, turn, role, text, more, kinds in zip(
            *(batch[c] for c in ("known", "conv", "numbered", "turn", "role", "text", "edits", "faults")), strict=True
        ):
            if (known, conv) != conversation:
                while not _ENDS[state]:
                    out.append(insert())
                conversation, state = (known, conv), 0
            if more is not None:
                edits, faults, at = more, kinds, 0
                continue
            while (edit := EDITS[edits[at] >> 2 * state & 3]) == "I":
                out.append(insert())
            new_role = role
            if edit == "K":
                state = _NEXT[state][role[:1]]
            elif edit == "R":
                state = _FILLED[state]
                new_role = "user" if state == 2 else "assistant"
            out.append((known, conv, numbered, turn, role, text, FAULTS[faults[at]], edit, new_role))
            at += 1
        yield pd.DataFrame(out, columns=columns)
    if not _ENDS[state]:
        rows = []
        while not _ENDS[state]:
            rows.append(insert())
        yield pd.DataFrame(rows, columns=columns)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The rows of turns (conv_id, turn, role, text) with the edits that make each conversation well-formed.

    Returns conv_id, turn, role, text, fault, edit and new_role. The repaired
    conversation is every row whose edit isn't D, with new_role and text. Rows
    of a conversation stay together and in order within their partition.

    fault: blank (no text), duplicate (role and text seen earlier in the
    conversation), truncated (doesn't end with . ! or ?), or empty; the first
    that applies. Blank and duplicate rows are always deleted.
    edit: K keep, R set the role, D delete, I insert (no turn, no role, empty
    text). Among edits of equal cost the one whose letters sort first wins.

    A null role fits nowhere and is set or deleted; a null text is blank. Rows
    without a turn come first; rows of the same turn have a fixed order that
    doesn't depend on the input's. Rows without a conv_id are one conversation.
    Other columns are ignored. An empty table gives an empty one.
    """
    types = dict(turns.select("conv_id", "turn").dtypes)
    rows = turns.select(
        F.col("conv_id").isNotNull().alias("known"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.col("turn").isNotNull().alias("numbered"),
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).withColumn("print", F.md5(F.to_json(F.struct("role", "text"))))

    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANK))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    compact = rows.select(
        "known", "conv", "numbered", "turn", "print",
        F.when(end == "", 1).when(~F.right(end, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0).alias("fault"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
    )
    # Numbering equal rows finds duplicates with one conversation spread over many tasks.
    copies = compact.selectExpr("*", "row_number() OVER (PARTITION BY known, conv, print ORDER BY numbered, turn) AS copy")
    fault = F.when((F.col("fault") != 1) & (F.col("copy") > 1), 2).otherwise(F.col("fault"))
    backwards = (
        copies.select("known", "conv", "numbered", "turn", "print", "copy", (F.col("initial") * 4 + fault).alias("symbol"))
        .repartition("known", "conv")
        .sortWithinPartitions("known", "conv", *(F.desc(c) for c in ("numbered", "turn", "print", "copy")))
        .select("known", "conv", "numbered", "turn", "symbol")
    )
    key = "known boolean, conv string, numbered boolean, turn long"
    blocks = backwards.mapInPandas(_choose_edits, f"{key}, edits binary, faults binary")

    forwards = (
        rows.unionByName(blocks, allowMissingColumns=True)
        .repartition("known", "conv")
        .sortWithinPartitions("known", "conv", "numbered", "turn", F.asc_nulls_first("print"))
        .drop("print")
    )
    edited = forwards.mapInPandas(_apply_edits, f"{key}, role string, text string, fault string, edit string, new_role string")
    return edited.select(
        F.when(F.col("known"), F.col("conv")).cast(types["conv_id"]).alias("conv_id"),
        F.when(F.col("numbered"), F.col("turn")).cast(types["turn"]).alias("turn"),
        "role", "text", "fault", "edit", "new_role",
    )


class _Summary:
    """Figures of one conversation, gathered row by row."""

    def __init__(self) -> None:
        self.turns, self.first, self.last = 0, None, None
        self.faults = dict.fromkeys(FAULTS, 0)
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.started = bytearray(), hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str | None, fault: str, edit: str, new_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += {"K": KEEP_COST, "R": ROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(("\n" * self.started + f"{new_role}:{text}").encode("utf-8", "surrogatepass"))
            self.started = True
        if edit == "I":
            return
        self.faults[fault] += 1
        initial = (role or "")[:1]
        self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        counts = (self.faults[fault] for fault in FAULTS[1:])
        return (gaps, *counts, self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest())


def repair_summary(edited: DataFrame) -> DataFrame:
    """One row for each conversation in the result of repair_conversations.

    gaps: turn numbers missing between the first and the last. blank,
    duplicate, truncated: rows with that fault. illegal: neighbouring rows whose
    roles can't follow each other. cost and audit: the edits' cost and
    letters. repaired_sha256: of the repaired conversation, one `role:text` per
    row, joined by line feeds.

    Takes rows as they stream out of the repair, so nothing is shuffled again.
    """
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    conv_type = dict(edited.dtypes)["conv_id"]

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, summary = None, None
        for batch in batches:
            done = []
            for known, conv, numbered, turn, *rest in batch.itertuples(index=False, name=None):
                if (known, conv) != conversation:
                    if summary:
                        done.append((*conversation, *summary.row()))
                    conversation, summary = (known, conv), _Summary()
                summary.add(turn if numbered else None, *rest)
            yield pd.DataFrame(done, columns=["known", "conv", *names])
        if summary:
            yield pd.DataFrame([(*conversation, *summary.row())], columns=["known", "conv", *names])

    rows = edited.select(
        F.col("conv_id").isNotNull().alias("known"), F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"),
        F.col("turn").isNotNull().alias("numbered"), F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        "role", "text", "fault", "edit", "new_role",
    )
    counts = ", ".join(f"{name} long" for name in names[:6])
    summary = rows.mapInPandas(summarize, f"known boolean, conv string, {counts}, audit string, repaired_sha256 string")
    return summary.select(F.when(F.col("known"), F.col("conv")).cast(conv_type).alias("conv_id"), *names)
