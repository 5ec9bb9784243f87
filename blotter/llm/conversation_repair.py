"""Repairing the structure of conversations with as few edits as possible.

A conversation is sound if an optional system turn comes first and user and
assistant take turns after it, the assistant last. Broken ones are repaired by
deleting turns, giving them another role and inserting empty ones. Of the
cheapest repairs, the one whose edits spell the least word is taken, so the
result never depends on chance.

One integer holds both criteria: its high digits are the cost, and below them
each edit has a digit of fixed width, the first edit highest, zeros after the
last. Comparing two integers then compares costs first and the edits letter by
letter next. The search goes from the end of a conversation to its start. An
edit in front moves the digits of the later ones down by one place, which
keeps their order, so the plain minimum at each turn and state is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"
# What may follow the start, a system turn, a user turn and an assistant turn, and which state it leads to.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
SOUND_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT = 3
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3


class Turn(NamedTuple):
    """What a repair needs to know of a turn: the first letter of its role, and its first fault."""

    initial: str
    fault: str


def faults(roles: Sequence[str], texts: Sequence[str]) -> list[Turn]:
    """Each turn's first fault: blank, duplicate (as an earlier turn), truncated (no end mark), or none."""
    seen, out = set(), []
    for role, text in zip(roles, texts):
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(Turn(role[:1], fault))
    return out


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost of a repair, and its edits in order: Delete, Insert, Keep, Rerole."""
    # At most two insertions in a row make sense: a third would repeat a state.
    width = DIGIT * (3 * len(turns) + 2)
    top, digits = width - DIGIT, (1 << width) - 1
    never = 1 << (width + 64)

    def first(edit: int, later: int, more: int = 0) -> int:
        """The weight of an edit followed by later ones."""
        return (((later >> width) + COSTS[edit] + more) << width) | (edit << top) | ((later & digits) >> DIGIT)

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):
            best = [min([best[state], *(first(INSERT, best[NEXT[state][r]]) for r in ROLES if r in NEXT[state])]) for state in range(4)]
        return best

    best = with_insertions([0, never, never, 0])
    for turn in reversed(turns):
        more = TRUNCATED_COST if turn.fault == "truncated" else 0
        weights = [[first(DELETE, later)] for later in best]
        if turn.fault not in ("blank", "duplicate"):
            for state, follows in enumerate(NEXT):
                if turn.initial in follows:
                    weights[state].append(first(KEEP, best[follows[turn.initial]], more))
                weights[state] += [first(REROLE, best[follows[r]], more) for r in ROLES if r in follows]
        best = with_insertions([min(w) for w in weights])
    edits = [LETTERS[(best[START] >> at) & 7] for at in range(top, -1, -DIGIT)]
    return best[START] >> width, "".join(edits).rstrip()


def apply_edits(edits: str, roles: Sequence[str], texts: Sequence[str]) -> list[tuple[str, str]]:
    """The repaired turns as (role, text)."""
    left, out, state = iter(zip(roles, texts)), [], START
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit != "K":
            # Only one role that can be given fits at each place.
            role = ROLES[next(r for r in ROLES if r in NEXT[state])]
        state = NEXT[state][role[:1]]
        out.append((role, text))
    return out


def _gaps(numbers: Sequence[int | None]) -> int:
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


MEASURES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
REPAIRED = pa.struct([*((name, pa.int64()) for name in MEASURES), ("audit", pa.string()), ("repaired", TURNS)])


def repair(numbers: Sequence[int | None], roles: Sequence[str], texts: Sequence[str]) -> dict:
    """The fields of ``REPAIRED`` for one conversation."""
    turns = faults(roles, texts)
    found = [t.fault for t in turns]
    cost, audit = cheapest_edits(turns)
    return {
        "gaps": _gaps(numbers),
        **{fault: found.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a.initial + b.initial not in SOUND_PAIRS for a, b in zip(turns, turns[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(audit, roles, texts)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of the columns ``conv_id, turn, role, text``: what was wrong, and the conversation repaired.

    - ``gaps``: turn numbers missing between the first and the last one.
    - ``blank``, ``duplicate``, ``truncated``: turns by their first fault.
    - ``illegal``: neighbouring turns whose roles don't follow each other.
    - ``cost``, ``audit``: the cheapest edits, one letter each.
    - ``repaired``: the turns after them.

    Turns go by number, those without one first, and by role and text on
    ties. A NULL role or text counts as one space. Rows with a NULL
    ``conv_id`` are one conversation. Other columns are left out. A repaired
    conversation is one value, so each must fit in a task's memory.
    """
    blank = F.lit(" ")
    row = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    @F.arrow_udf(f"struct<{' long, '.join(MEASURES)} long, audit string, repaired array<struct<role string, text string>>>")
    def repaired(numbers: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.Array:
        made = [repair(*conversation) for conversation in zip(numbers.to_pylist(), roles.to_pylist(), texts.to_pylist())]
        return pa.array(made, REPAIRED)

    return grouped.select("conv_id", repaired("turns.turn", "turns.role", "turns.text").alias("r")).select("conv_id", "r.*")
