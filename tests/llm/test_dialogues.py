"""Conversation repair against a search of all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from railmine.llm import dialogues

COST = {"D": 4, "K": 0, "R": 3, "I": 3}


def every_repair(turns):
    """(cost, initials, roles) of all repairs of ``turns``, pairs of a role's initial and a fault, that insert at most two turns in one place."""
    gaps = [("", ""), ("I", "u"), ("I", "a"), ("II", "ua"), ("II", "au")]
    edits = []
    for role, fault in turns:
        edits.append(gaps)
        keep = [] if fault in (1, 2) else [("K", role), ("R", "u"), ("R", "a")]
        edits.append([("D", ""), *[(e + "t" * (fault == 3), r) for e, r in keep]])
    for chosen in itertools.product(*edits, gaps):
        roles = "".join(r for _, r in chosen)
        if re.fullmatch("(s?(ua)+)?", roles):
            marks = "".join(e for e, _ in chosen)
            yield sum(COST.get(m, 3) for m in marks), marks.replace("t", ""), roles


def symbol(role, fault):
    return 8 if fault in (1, 2) else 2 * "suax".index(role) + (fault == 3)


def test_cheapest_edits_equal_search_of_all():
    rows = [(r, f) for r in "suax" for f in (0, 1, 3)]
    samples = [t for n in range(3) for t in itertools.product(rows, repeat=n)] + random.Random(1).sample(list(itertools.product(rows, repeat=3)), 60)
    for turns in samples:
        assert dialogues.cheapest_edits(bytes(symbol(*t) for t in turns)) == min(every_repair(turns))[:2], turns


def step_by_step(turns):
    """The cheapest edits by keeping the best initials for each state, turn by turn."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "")}

    def put(into, state, cost, marks):
        into[state] = min(into.get(state, (cost, marks)), (cost, marks))

    def inserted(states):
        for _ in range(2):
            for state, (cost, marks) in list(states.items()):
                put(states, after[state], cost + 3, marks + "I")
        return states

    for role, fault in turns:
        new = {}
        for state, (cost, marks) in inserted(best).items():
            put(new, state, cost + 4, marks + "D")
            if fault not in (1, 2):
                extra = 3 * (fault == 3)
                put(new, after[state], cost + 3 + extra, marks + "R")
                if role == after[state] or role == "s" and not state:
                    put(new, role, cost + extra, marks + "K")
        best = new
    return min(found for state, found in inserted(best).items() if state in ("", "a"))


def test_long_conversations_equal_a_plain_search():
    rng = random.Random(2)
    for n in (4, 5, 11, 30, 333):
        turns = [(rng.choice("suaaux"), rng.choice((0, 0, 0, 1, 3))) for _ in range(n)]
        assert dialogues.cheapest_edits(bytes(symbol(*t) for t in turns)) == step_by_step(turns)


def audited(rows):
    """What the operator returns for one conversation, in plain Python."""
    seen, turns, counts = set(), [], [0, 0, 0, 0]
    for role, text in rows:
        stripped = (text or "").strip(" \t\n\v\f\r")
        fault = 1 if not stripped else 2 if (role or "", text) in seen else 3 if stripped[-1] not in ".!?" else 0
        seen.add((role or "", text))
        counts[fault] += 1
        turns.append((role[:1] if role and role[0] in "sua" else "x", fault))
    initials = [(r or "")[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = step_by_step(turns)
    lines, left, before = [], iter(rows), ""
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else "assistant" if before == "u" else "user"
            before = role[:1]
            lines.append(f"{role}:{'' if edit == 'I' else text}")
    return (*counts[1:], illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_audit_equals_plain_python(spark, batch):
    rng, data = random.Random(3), {}
    texts = ["Hello.", "Well", "", None, " \n", "Done!  ", "Why? ", "é.", "a\nb.", "x" * 100_000]
    for conv in [None, *range(40)]:
        size = 300 if conv == 5 else rng.randrange(1, 9)
        data[conv] = [(rng.choice(["user", "assistant", "system", None, "tool", ""]), rng.choice(texts)) for _ in range(size)]
    rows = [(conv, 3 * t + 1, role, text, 0) for conv, turns in data.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, copy int").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r["conv_id"]: r for r in dialogues.audit_conversations(table).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == len(data)
    for conv, turns in data.items():
        assert tuple(got[conv])[2:] == audited(turns), conv
        assert got[conv]["gaps"] == 2 * (len(turns) - 1)


def test_rows_without_a_turn_come_first_and_repeated_rows_are_duplicates(spark):
    rows = [(1, 4, "assistant", "Yes."), (1, 4, "assistant", "Yes."), (1, None, "user", "Is it?"), (2, None, "user", "Hm."), (3, 1, "user", " ")]
    table = spark.createDataFrame(rows, "conv_id int, turn long, role string, text string")
    got = {r["conv_id"]: (r["gaps"], r["duplicate"], r["cost"], r["audit"]) for r in dialogues.plan_repairs(table).collect()}
    assert got == {1: (0, 1, 4, "KKD"), 2: (0, 0, 3, "KI"), 3: (0, 0, 4, "D")}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert dialogues.audit_conversations(none).collect() == []
