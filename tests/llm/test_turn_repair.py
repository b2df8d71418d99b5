"""Turn repair against a search through all edits of small conversations, made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from pixelframe.llm import turn_repair

SPACE = " \t\n\v\f\r"


def every_repair(turns, state="", cost=0, letters="", lines=()):
    """All (cost, letters, repaired lines) of (role, text, fault), with up to two inserted turns before each."""
    other = "assistant" if state == "u" else "user"
    if letters[-2:] != "II":
        yield from every_repair(turns, other[0], cost + 5, letters + "I", (*lines, other + ":"))
    if not turns:
        if state in ("", "a"):
            yield cost, letters, lines
        return
    (role, text, fault), *rest = turns
    yield from every_repair(rest, state, cost + 2, letters + "D", lines)
    if fault not in ("blank", "duplicate"):
        extra = 5 * (fault == "truncated")
        yield from every_repair(rest, other[0], cost + 1 + extra, letters + "R", (*lines, f"{other}:{text}"))
        if role[:1] == other[0] or role[:1] == "s" and state == "":
            yield from every_repair(rest, role[0], cost + extra, letters + "K", (*lines, f"{role}:{text}"))


def expected(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        bare = text.rstrip(SPACE)
        fault = ("blank" if not bare else "duplicate" if (role, text) in seen
                 else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, lines = min(every_repair(turns))
    numbers = [r[0] for r in rows if r[0] is not None]
    faults = [t[2] for t in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest()}


@pytest.mark.parametrize("run_steps", [256, 2])
def test_repair_equals_a_search_through_all_edits(spark, run_steps):
    draw = random.Random(run_steps)
    chats = {i: [(draw.choice([None, 0, 1, 2, 5, 9]), draw.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]),
                  draw.choice(["Hi.", "Why?", "well", " ", "", "So!\n", "é…", "Hi."])) for _ in range(draw.randint(1, 6))]
             for i in range(150)}
    chats[150] = [(1, "user", "Hi.")] * 4  # repeats of one row
    rows = [(i, *turn, "x") for i, turns in chats.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, copies string")
    ids = spark.createDataFrame([(7,), (7,), (999,)], "conv_id bigint")
    found = {r["conv_id"]: r.asDict() for r in turn_repair.repair(turns, ids, run_steps).collect()}
    assert found.pop(999) == {
        "conv_id": 999, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
        "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert found == {i: {"conv_id": i, **expected(turns)} for i, turns in chats.items()}


def test_no_turns_and_nulls(spark):
    schema = "conv_id bigint, turn int, role string, text string"
    assert turn_repair.repair(spark.createDataFrame([], schema)).count() == 0
    row = turn_repair.repair(spark.createDataFrame([(None, None, None, None)], schema)).collect()
    assert [(r["conv_id"], r["blank"], r["audit"], r["cost"]) for r in row] == [(None, 1, "D", 2)]


def test_long_conversations_take_several_levels():
    steps = [turn_repair._turn_step("us"[k % 7 == 0], k % 5 == 0, k % 3 == 0) for k in range(3000)]
    whole = turn_repair._weights(steps, turn_repair.START)
    for last, weight in whole.items():
        ways = turn_repair._path(steps, turn_repair.START, last)
        digits = 0
        for way in ways:
            digits = (digits << 6) + way[3]
        assert (sum(way[2] for way in ways) << 6 * len(steps)) + digits == weight
