"""Cheapest repair of the turn structure of conversations.

A conversation should be an optional system turn and then pairs of a user and an
assistant turn, each with a text.  Turns may be kept, given the other role,
deleted or inserted; the cheapest edits count, and of equally cheap ones those
whose letters (see ``repair``) come first in ASCII order.

The edits are a shortest path through a graph whose nodes are a turn and what
came before it.  A path's weight is one integer: the cost stands above
fixed-width digits, one pair per turn, that spell its letters, padded with zero
at the end.  The ordinary minimum of such integers so settles cost and ties.

Long conversations are cut into runs of turns.  Tasks solve their runs for every
state that a run may begin in, a few numbers per run decide which of these
solutions count, and the runs then spell out their part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pixelframe.llm.groups import stored

RETAG, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Steps that one integer spans, and characters of text in a run of turns.
RUN_STEPS, RUN_CHARS = 256, 4 << 20

START, SYSTEM, USER, ASSISTANT = range(4)  # what the turn before was
_LETTERS = " DIKR"  # in ASCII order; a digit is a letter's place
_DIGIT = 3  # bits
_SPACE = " \t\n\v\f\r"

#: Ways through one step: state before, state after, cost, digits.  Two ways from
#: one state have different digits and lead to different states.
Step = tuple[tuple[int, int, int, int], ...]


def _due(state: int) -> int:
    """The state after the only turn that may be put in here."""
    return ASSISTANT if state == USER else USER


@cache
def _turn_step(initial: str, doomed: bool, truncated: bool) -> Step:
    """Ways past one turn, with or without a turn inserted before it."""
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for before in range(4):
        for inserted in (False, True):
            at = _due(before) if inserted else before
            ways = [(at, DELETE, "D")]
            if not doomed:
                extra = TRUNCATED * truncated
                ways.append((_due(at), RETAG + extra, "R"))
                if initial == "s" and at == START:
                    ways.append((SYSTEM, extra, "K"))
                elif initial == "ua"[_due(at) == ASSISTANT]:
                    ways.append((_due(at), extra, "K"))
            for after, cost, letter in ways:
                digits = 0
                for place in (("I" + letter) if inserted else letter).ljust(2):
                    digits = (digits << _DIGIT) + _LETTERS.index(place)
                found = cost + INSERT * inserted, digits
                best[before, after] = min(best.get((before, after), found), found)
    return tuple((*states, *found) for states, found in best.items())


def _weights(steps: list[Step], first: int) -> dict[int, int]:
    """Least weight from state ``first`` to each state after the steps."""
    width, size = 2 * _DIGIT, 2 * _DIGIT * len(steps)
    least = {first: 0}
    for number, step in enumerate(steps, 1):
        shift, new = size - width * number, {}
        for before, after, cost, digits in step:
            if before in least:
                weight = least[before] + (cost << size) + (digits << shift)
                if after not in new or weight < new[after]:
                    new[after] = weight
        least = new
    return least


def _summary(steps: list[Step]) -> Step:
    """The steps as one: instead of all their digits, the order of the ways from each state."""
    size, out = 2 * _DIGIT * len(steps), []
    for first in range(4):
        found = _weights(steps, first)
        spelled = sorted(found, key=lambda after: found[after] & ((1 << size) - 1))
        out += [(first, after, found[after] >> size, rank) for rank, after in enumerate(spelled)]
    return tuple(out)


def _path(steps: list[Step], first: int, last: int) -> list[tuple[int, int, int, int]]:
    """The way taken at each step from state ``first`` to ``last``, in runs of bounded length."""
    if len(steps) > RUN_STEPS:
        runs = [steps[at:at + RUN_STEPS] for at in range(0, len(steps), RUN_STEPS)]
        return [way for run, (before, after, _, _) in zip(runs, _path([_summary(run) for run in runs], first, last))
                for way in _path(run, before, after)]
    weight, out = _weights(steps, first)[last], []
    for number, step in enumerate(steps, 1):
        digits = (weight >> 2 * _DIGIT * (len(steps) - number)) & ((1 << 2 * _DIGIT) - 1)
        out.append(next(way for way in step if way[0] == first and way[3] == digits))
        first = out[-1][1]
    return out


#: The end: after a user turn an answer is missing.
_END: Step = ((START, START, 0, 0), (ASSISTANT, START, 0, 0), (USER, START, INSERT, _LETTERS.index("I") << _DIGIT))

_RUN = ("conv_id bigint, part int, run int, roles array<string>, texts array<string>, copies array<bigint>, "
        "repeats array<boolean>, turns array<bigint>, ways array<array<bigint>>")
_PIECE = ("conv_id bigint, part int, run int, low bigint, high bigint, turns bigint, head string, tail string, "
          "blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, letters string, "
          "repaired string, state int")
_RESULT = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
           "cost bigint, audit string, repaired_sha256 string")


def _faults(text: str, repeat: bool) -> tuple[bool, bool, bool]:
    """Whether a turn is blank, else repeated, else cut off."""
    bare = text.rstrip(_SPACE)
    return not bare, bool(bare) and repeat, bool(bare) and not repeat and bare[-1] not in ".!?"


def _steps(run: dict) -> list[Step]:
    faults = map(_faults, run["texts"], run["repeats"])
    return [_turn_step(role[:1], blank or repeat, cut) for role, (blank, repeat, cut) in zip(run["roles"], faults)]


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield from batch.slice(start, 500).to_pylist()


def _arrow(df: DataFrame, schema: str, work) -> DataFrame:
    """Run ``work``, from dicts to dicts, over each partition."""
    kind = df.sparkSession.createDataFrame([], schema).toArrow().schema
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), kind), schema)


def _cut(rows: Iterator[dict], run_steps: int) -> Iterator[dict]:
    """Runs of turns of one conversation from sorted turns, with the ways through each."""
    part, number, run, chars = TaskContext.get().partitionId(), 0, None, 0
    for row in rows:
        if run and (row["conv_id"] != run["conv_id"] or len(run["texts"]) == run_steps or chars > RUN_CHARS):
            yield run | {"ways": _summary(_steps(run))}
            run = None
        if run is None:
            run = {"conv_id": row["conv_id"], "part": part, "run": number,
                   **{name: [] for name in ("roles", "texts", "copies", "repeats", "turns")}}
            number, chars = number + 1, 0
        if row["copies"]:
            for name, value in (("roles", "role"), ("texts", "text"), ("copies", "copies"), ("repeats", "repeat"),
                                ("turns", "turn")):
                run[name].append(row[value])
            chars += len(row["text"])
    if run:
        yield run | {"ways": _summary(_steps(run))}


def _decide(rows: Iterator[dict]) -> Iterator[dict]:
    """The states in which each run begins and ends, from the runs of whole conversations."""
    held: list[dict] = []

    def solved() -> Iterator[dict]:
        steps = [tuple(map(tuple, run["ways"])) for run in held]
        for run, (before, after, _, _) in zip(held, _path([*steps, _END], START, START)):
            yield {"part": run["part"], "run": run["run"], "before": before, "after": after}

    for row in rows:
        if held and row["conv_id"] != held[0]["conv_id"]:
            yield from solved()
            held = []
        held.append(row)
    if held:
        yield from solved()


def _spell(rows: Iterator[dict]) -> Iterator[dict]:
    """Letters, repaired turns and counts of each run."""
    names = {USER: "user", ASSISTANT: "assistant"}
    for run in rows:
        letters, lines, sums, cost = [], [], [0, 0, 0], 0
        initials = [role[:1] for role in run["roles"]]
        for (before, after, price, digits), role, text, copies, repeat in zip(
                _path(_steps(run), run["before"], run["after"]), run["roles"], run["texts"], run["copies"], run["repeats"]):
            spelled = (_LETTERS[digits >> _DIGIT] + _LETTERS[digits & 7]).strip()
            if spelled[0] == "I":
                before = _due(before)
                lines.append(names[before] + ":")
            if spelled[-1] != "D":
                lines.append((role if spelled[-1] == "K" else names[_due(before)]) + ":" + text)
            letters.append(spelled + "D" * (copies - 1))
            cost += price + DELETE * (copies - 1)
            blank, again, cut = _faults(text, repeat)
            sums[0] += copies * blank
            sums[1] += copies * again or (copies - 1) * (not blank)
            sums[2] += cut
        turns = [turn for turn in run["turns"] if turn is not None]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        yield {"conv_id": run["conv_id"], "part": run["part"], "run": run["run"],
               "low": min(turns, default=None), "high": max(turns, default=None), "turns": len(set(turns)),
               "head": initials[0] if initials else None, "tail": initials[-1] if initials else None,
               "blank": sums[0], "duplicate": sums[1], "truncated": sums[2],
               "illegal": illegal + sum(run["copies"]) - len(run["copies"]), "cost": cost, "letters": "".join(letters),
               "repaired": "\n".join(lines) if lines else None, "state": run["after"]}


def _join(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation from its runs in order; the text is hashed as it comes."""
    now, total = None, {}

    def finished() -> dict:
        if total["state"] == USER:
            add_text("assistant:")
            total["letters"].append("I")
            total["cost"] += INSERT
        gaps = total["high"] - total["low"] + 1 - total["turns"] if total["turns"] else 0
        return total | {"conv_id": now, "gaps": gaps, "audit": "".join(total["letters"]),
                        "repaired_sha256": total["digest"].hexdigest()}

    def add_text(text: str) -> None:
        total["digest"].update(("\n" * total["any"] + text).encode())
        total["any"] = True

    for row in rows:
        if not total or row["conv_id"] != now:
            if total:
                yield finished()
            now = row["conv_id"]
            total = {"digest": hashlib.sha256(), "any": False, "letters": [], "low": None, "high": None, "tail": None,
                     **dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal", "cost"), 0)}
        for name in ("turns", "blank", "duplicate", "truncated", "illegal", "cost"):
            total[name] += row[name]
        if row["turns"]:
            total["turns"] -= row["low"] == total["high"]
            total["low"] = row["low"] if total["low"] is None else total["low"]
            total["high"] = row["high"]
        if row["head"] is not None:
            total["illegal"] += total["tail"] is not None and total["tail"] + row["head"] not in ("su", "ua", "au")
            total["tail"] = row["tail"]
        if row["repaired"] is not None:
            add_text(row["repaired"])
        total["letters"].append(row["letters"])
        total["state"] = row["state"]
    if total:
        yield finished()


def repair(turns: DataFrame, ids: DataFrame | None = None, run_steps: int = RUN_STEPS) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken in the order of turn, nulls first, then role and text.  A turn
    is ``blank`` if it has no word, else ``duplicate`` if an earlier one has its
    role and text, else ``truncated`` if it doesn't end in ``.``, ``!`` or ``?``.
    ``gaps`` counts the turn numbers that are missing between the first and the
    last, ``illegal`` the neighbours whose roles may not follow each other (roles
    are told by their first letter).

    ``cost`` and ``audit`` are those of the edits: Keep (free), Rerole (1), Delete
    (2; blank and duplicate turns must go) and Insert (5: a turn without text); a
    truncated turn that stays costs 5 more.  ``repaired_sha256`` is the digest of
    the repaired turns as lines of ``role:text``.

    A null role or text is empty.  Exact repeats of a row are turns of their own.
    Rows without a conv_id are one conversation.  ``ids`` may name conversations
    (conv_id) that get a row even if they have no turns: zeros, an empty audit and
    the digest of an empty text.  Other columns are ignored.  ``run_steps`` bounds the
    turns that a task solves at once.
    """
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                        F.lit(1).alias("copies"))
    if ids is not None:
        rows = rows.union(ids.select(F.col("conv_id").cast("bigint"), F.lit(None).cast("bigint"), F.lit(""), F.lit(""),
                                     F.lit(0)))
    order = ["conv_id", "turn", "role", "text"]
    # Equal turns travel as one row, however many there are.
    rows = stored(rows.groupBy(*order).agg(F.sum("copies").alias("copies"))
                  .withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)))
    said = rows.where("copies > 0").groupBy("conv_id", "digest").agg(
        F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1").select(
        F.col("conv_id").alias("said_in"), F.col("digest").alias("said"), "first")
    marked = rows.join(said, F.col("conv_id").eqNullSafe(F.col("said_in")) & (F.col("digest") == F.col("said")), "left")
    marked = marked.select(*order, "copies", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeat"))
    runs = stored(_arrow(marked.repartitionByRange(*order).sortWithinPartitions(*order), _RUN,
                         partial(_cut, run_steps=run_steps)))

    place = ["conv_id", "part", "run"]
    states = _arrow(runs.select(*place, "ways").repartition("conv_id").sortWithinPartitions(*place),
                    "part int, run int, before int, after int", _decide)
    pieces = _arrow(runs.drop("ways").join(states, ["part", "run"]), _PIECE, _spell)
    return _arrow(pieces.repartition("conv_id").sortWithinPartitions(*place), _RESULT, _join)
