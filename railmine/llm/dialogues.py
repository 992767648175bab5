"""Repair the structure of chat conversations with the cheapest edits.

A sound conversation is empty, or has pairs of a user's and an assistant's turn, with or without a system turn
before them. Turns can be kept, given another role, deleted or inserted. The least cost from each point on depends
only on what stands there: nothing yet, a system, a user or an assistant turn. These four costs, less their
minimum, take few different values. A table in the manner of the Four Russians therefore holds, for each of them
and every block of BLOCK turns, what the costs are before the block. A conversation is worked through from its end,
one lookup for each block. Then its blocks are expanded in order to trace the edits; of equally cheap ones, the
first in ASCII order counts.

A conversation is never held in memory as a whole: a task keeps one byte for each of its turns, and the texts stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railmine.session import cut_lineage

#: Costs of the edits; a truncated turn that isn't deleted costs TRUNCATED more.
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Turns of a block.
BLOCK = 4

_INITIALS = "sua"
#: A turn is twice the place of its role's initial (3 for other roles), and one more if it's truncated. A blank or repeated turn must go.
_MUST_GO, _SYMBOLS = 8, 9
#: What stands before a point: nothing, a system, a user or an assistant turn; and what an inserted turn makes of it.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ADDED = (_USER, _USER, _ASSISTANT, _USER)
_AT_END = ("", "II", "I", "")
_BLANK, _DUPLICATE, _TRUNCATED = 1, 2, 3


def _kept(state: int, symbol: int) -> int | None:
    """What stands before the next turn if this one is kept; None if it can't be."""
    role = symbol // 2
    if role == 0:
        return _SYSTEM if state == _START else None
    if role == 1:
        return _USER if state != _USER else None
    return _ASSISTANT if role == 2 and state == _USER else None


def _edits(state: int, symbol: int) -> Iterator[tuple[str, int, int]]:
    """(initial, cost, what stands before the next turn) of each edit of one turn."""
    yield "D", DELETE, state
    if symbol != _MUST_GO:
        extra = TRUNCATED * (symbol % 2)
        if (kept := _kept(state, symbol)) is not None:
            yield "K", extra, kept
        yield "R", REROLE + extra, _ADDED[state]


def _before(after: tuple[int, ...], symbol: int) -> tuple[list[int], list[tuple[str, int]]]:
    """The costs before a turn, given those ``after`` it, and (initials, next state) of the edits to choose in each state."""
    direct = [min(cost + after[to] for _, cost, to in _edits(s, symbol)) for s in range(4)]
    costs = list(direct)
    for _ in range(2):
        costs = [min(direct[s], INSERT + costs[_ADDED[s]]) for s in range(4)]
    chosen = []
    for state in range(4):
        initials = ""
        while True:
            best = [(e, to) for e, cost, to in _edits(state, symbol) if cost + after[to] == costs[state]]
            if INSERT + costs[_ADDED[state]] == costs[state]:
                best.append(("I", _ADDED[state]))
            edit, state = min(best)
            initials += edit
            if edit != "I":
                break
        chosen.append((initials, state))
    return costs, chosen


@dataclass
class _Tables:
    """Cost vectors are numbered; ``then`` and ``cost`` have, by vector and block, the vector before the block and what was taken off it."""

    then: list[np.ndarray] = field(default_factory=list)
    cost: list[np.ndarray] = field(default_factory=list)
    chosen: list[list[list[tuple[str, int]]]] = field(default_factory=list)
    vectors: list[tuple[int, ...]] = field(default_factory=list)


@cache
def _tables() -> _Tables:
    """The tables for blocks of 1 to BLOCK turns. Vector 0 holds the costs after the last turn."""
    t = _Tables(vectors=[tuple(INSERT * len(x) for x in _AT_END)])
    then, cost = [], []
    for vector in t.vectors:  # grows as new vectors are met
        found = [_before(vector, symbol) for symbol in range(_SYMBOLS)]
        t.chosen.append([chosen for _, chosen in found])
        cost.append([min(costs) for costs, _ in found])
        normal = [tuple(x - min(costs) for x in costs) for costs, _ in found]
        t.vectors += [v for v in dict.fromkeys(normal) if v not in t.vectors]
        then.append([t.vectors.index(v) for v in normal])
    one, taken = np.array(then), np.array(cost)
    t.then, t.cost = [one], [taken]
    for _ in range(BLOCK - 1):
        rest, sums = t.then[-1], t.cost[-1]
        # The first turn of a longer block comes before the rest, so it's applied last.
        t.then.append(one[rest].transpose(0, 2, 1).reshape(len(one), -1))
        t.cost.append((taken[rest] + sums[:, :, None]).transpose(0, 2, 1).reshape(len(one), -1))
    return t


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of repairing a conversation, and the initials of its edits: Keep, Rerole, Delete, Insert."""
    t = _tables()
    lead = len(turns) % BLOCK
    digits = np.frombuffer(turns, dtype=np.uint8)[lead:].reshape(-1, BLOCK).astype(np.int64)
    blocks = (digits @ (_SYMBOLS ** np.arange(BLOCK)[::-1])).tolist()
    then, taken = t.then[-1], t.cost[-1]
    vector, cost, after = 0, 0, bytearray(len(blocks))  # the vector after each block
    for i in range(len(blocks) - 1, -1, -1):
        after[i] = vector
        cost += int(taken[vector, blocks[i]])
        vector = int(then[vector, blocks[i]])
    parts = [(turns[:lead], vector)] + [(turns[at : at + BLOCK], after[i]) for i, at in enumerate(range(lead, len(turns), BLOCK))]
    for symbol in reversed(turns[:lead]):
        cost += int(t.cost[0][vector, symbol])
        vector = int(t.then[0][vector, symbol])
    cost += t.vectors[vector][_START]
    state, audit = _START, []
    for part, vector in parts:
        steps = []
        for symbol in reversed(part):
            steps.append(t.chosen[vector][symbol])
            vector = t.then[0][vector, symbol]
        for chosen in reversed(steps):
            initials, state = chosen[state]
            audit.append(initials)
    return cost, "".join(audit) + _AT_END[state]


def _placed(conversations: DataFrame) -> DataFrame:
    """The columns that the operators use, and a digest of role and text, which orders rows of one turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.select("conv_id", "turn", role, text)
    return rows.withColumn("copy", F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))


def _together(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation in one partition, in order."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _fault() -> Column:
    """The first fault of a row: blank, seen earlier in its conversation, or cut off before the end of a sentence."""
    earlier = Window.partitionBy("conv_id", "copy").orderBy(F.asc_nulls_first("turn"))
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*+\z", 1)
    return (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), _BLANK)
        .when(F.row_number().over(earlier) > 1, _DUPLICATE)
        .when(~last.isin(".", "!", "?"), _TRUNCATED)
        .otherwise(0)
    )


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """One row for each conversation of ``conversations(conv_id, turn, role, text)``: its faults and cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count rows by their first fault;
    ``illegal`` counts neighbours whose roles may not follow each other. ``cost`` and ``audit`` are those of
    :func:`cheapest_edits`; blank and repeated rows are always deleted. Rows stand in the order of their turns, those
    without a turn first, and rows of one turn in a fixed order. A null text is blank, a null role is an
    empty one, rows without a conv_id are one conversation. Other columns are ignored.
    """
    rows = _placed(conversations).select("conv_id", "turn", "copy", F.left("role", F.lit(1)).alias("initial"), _fault().alias("fault"))
    counts = {c: pa.int64() for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return _streamed(_together(rows, "turn", "copy"), ("turn", "initial", "fault"), _plans, counts | {"audit": pa.string()})


def _streamed(rows: DataFrame, columns: Sequence[str], function: Callable[[Iterator], Iterator[tuple]], returned: dict[str, pa.DataType]) -> DataFrame:
    """The tuples that ``function`` makes of ordered conversations: conv_id, then the columns ``returned``.

    It gets (conv_id, whether this is its first piece, a list of values for each of ``columns``) of every piece.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        last = None
        for batch in batches:
            ids, *values = (batch.column(c).to_pylist() for c in ("conv_id", *columns))
            starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            for a, b in zip(starts, [*starts[1:], len(ids)]):
                yield ids[a], last != (ids[a],), [v[a:b] for v in values]
                last = (ids[a],)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            types = [first.schema.field("conv_id").type, *returned.values()]
            for part in batched(function(pieces(chain([first], batches))), 2000):
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*part), types)]
                yield pa.RecordBatch.from_arrays(arrays, names=["conv_id", *returned])

    written = ", ".join(f"{c} {'long' if kind == pa.int64() else 'string'}" for c, kind in returned.items())
    return rows.mapInArrow(run, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {written}")


def _plans(pieces: Iterator[tuple]) -> Iterator[tuple]:
    conversation = None
    for conv_id, first, values in pieces:
        if first:
            if conversation:
                yield conversation.row()
            conversation = _Conversation(conv_id)
        conversation.add(*values)
    if conversation:
        yield conversation.row()


class _Conversation:
    """What is known of a conversation after some of its rows."""

    def __init__(self, conv_id):
        self.conv_id, self.symbols, self.faults, self.illegal = conv_id, bytearray(), [0, 0, 0, 0], 0
        self.before = self.lowest = self.turn = None
        self.turns = 0

    def add(self, turns: list, initials: list[str], faults: list[int]) -> None:
        for turn, initial, fault in zip(turns, initials, faults):
            self.faults[fault] += 1
            role = _INITIALS.find(initial) if initial else -1
            self.symbols.append(_MUST_GO if fault in (_BLANK, _DUPLICATE) else 2 * (role if role >= 0 else 3) + (fault == _TRUNCATED))
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.turn:
                self.lowest = turn if self.lowest is None else self.lowest
                self.turn, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.lowest + 1 - self.turns
        return (self.conv_id, gaps, *self.faults[1:], self.illegal, *cheapest_edits(bytes(self.symbols)))


def repair_conversations(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, edit, role, text): the turns of the repaired conversations, each conversation's together and in order.

    ``plans`` comes from :func:`plan_repairs` over the same rows. Inserted turns have an empty text. Conversations
    of which nothing is left have no rows.
    """
    rows = _placed(conversations).select("conv_id", F.lit(True).alias("is_turn"), "turn", "copy", "role", "text")
    audits = plans.select("conv_id", F.lit(False), F.lit(None), F.lit(None), F.lit(None), "audit").toDF(*rows.columns)
    rows = _together(audits.union(rows), "is_turn", "turn", "copy")
    return _streamed(rows, ("role", "text"), _repaired, dict.fromkeys(("edit", "role", "text"), pa.string()))


def _repaired(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """The first row of a conversation holds its audit; texts follow."""
    for conv_id, first, (roles, texts) in pieces:
        rows = zip(roles, texts)
        if first:
            audit, at, before = next(rows)[1], 0, ""
            last = len(audit.rstrip("I"))
        for role, text in rows:
            until = at + 1
            while audit[until - 1] == "I":
                until += 1
            for edit in audit[at : len(audit) if until == last else until]:
                if edit != "D":
                    new = role if edit == "K" else "assistant" if before == "u" else "user"
                    before = new[:1]
                    yield conv_id, edit, new, "" if edit == "I" else text
            at = until


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation of :func:`repair_conversations`, written as lines of role, colon and text."""

    def digests(pieces: Iterator[tuple]) -> Iterator[tuple]:
        digest = None
        for conv_id, first, (roles, texts) in pieces:
            if first:
                if digest:
                    yield last, digest.hexdigest()
                last, digest = conv_id, hashlib.sha256()
            lines = "\n".join(f"{r}:{t}" for r, t in zip(roles, texts))
            digest.update(("" if first else "\n").encode() + lines.encode("utf-8", "surrogatepass"))
        if digest:
            yield last, digest.hexdigest()

    return _streamed(repaired, ("role", "text"), digests, {"sha256": pa.string()})


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """The columns of :func:`plan_repairs`, and ``repaired_sha256``, the digest of the repaired conversation."""
    plans = cut_lineage(plan_repairs(conversations))
    digests = conversation_digests(repair_conversations(conversations, plans)).withColumnRenamed("conv_id", "id")
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    return plans.join(digests, plans["conv_id"].eqNullSafe(digests["id"]), "left").select(*plans.columns, digest)
