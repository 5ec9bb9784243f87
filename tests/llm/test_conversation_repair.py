import random
import re

import pytest

from blotter.llm.conversation_repair import Turn, apply_edits, cheapest_edits, repair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns):
    """All repairs with at most two insertions between turns, as (cost, edits)."""
    found = []

    def go(k, cost, edits, out, inserted):
        if k == len(turns) and SOUND.fullmatch(out):
            found.append((cost, edits))
        if inserted < 2:
            for r in "ua":
                go(k, cost + 3, edits + "I", out + r, inserted + 1)
        if k < len(turns):
            turn = turns[k]
            more = 3 * (turn.fault == "truncated")
            go(k + 1, cost + 4, edits + "D", out, 0)
            if turn.fault not in ("blank", "duplicate"):
                go(k + 1, cost + more, edits + "K", out + (turn.initial or "-"), 0)
                for r in "ua":
                    go(k + 1, cost + 3 + more, edits + "R", out + r, 0)

    go(0, 0, "", "", 0)
    return found


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_and_least_of_all_repairs(seed):
    rng = random.Random(seed)
    turns = [Turn(rng.choice(["u", "a", "u", "a", "s", "t", ""]), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
    assert cheapest_edits(turns) == min(every_repair(turns))


def test_edits_give_a_sound_conversation():
    rng = random.Random(5)
    for _ in range(200):
        roles = [rng.choice(["user", "assistant", "system", "tool"]) for _ in range(rng.randint(0, 30))]
        made = repair(range(len(roles)), roles, [f"Made-up turn {k}." for k in range(len(roles))])
        assert SOUND.fullmatch("".join(t["role"][0] for t in made["repaired"]))


def test_long_conversation():
    made = repair(range(3000), ["user"] * 3000, [f"{k}." for k in range(3000)])
    assert (made["cost"], made["audit"]) == (4500, "KR" * 1500)


def test_inserted_turn_is_empty():
    assert apply_edits("KI", ["user"], ["Hi."]) == [("user", "Hi."), ("assistant", "")]


def test_odd_rows(spark):
    # Made-up turns: a missing number, a repeated row, a blank text, no end mark, NULLs.
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 0, "user", "Hi.", "y"), (1, 3, "assistant", "Yes", "x"), (1, 4, "user", " \t", "x"),
        (2, None, None, None, "x"), (None, 1, "user", "A?", "x"), (None, 2, "assistant", "B!", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in repair_conversations(turns).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 1, 11, "KDKD")
    assert [tuple(t) for t in one.repaired] == [("user", "Hi."), ("assistant", "Yes")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 1, "D", [])
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert repair_conversations(turns.limit(0)).collect() == []
