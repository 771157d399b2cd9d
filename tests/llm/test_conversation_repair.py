"""Structure repair against a search through all lists of edits."""

import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from pipecleaner.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, id string, letter int"
GOOD = re.compile(r"(s?(ua)+)?")


def faults(turns):
    """First fault of each (role, text)."""
    found = []
    for i, (role, text) in enumerate(turns):
        end = text.strip(" \t\n\v\f\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in turns[:i] else "" if end in ".!?" else "truncated")
    return found


def cheapest(turns):
    """Cost, letters and repaired turns, trying edits in order of cost and letters."""
    found = faults(turns)
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, done, kept = heapq.heappop(heap)
        roles = "".join(role[:1] for role, _ in kept)
        if done == len(turns) and GOOD.fullmatch(roles):
            return cost, audit, list(kept)
        if not GOOD.fullmatch(roles) and not GOOD.fullmatch(roles + "a") and not GOOD.fullmatch(roles + "ua"):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", done, (*kept, (role, ""))))
        if done < len(turns):
            role, text = turns[done]
            heapq.heappush(heap, (cost + 3, audit + "D", done + 1, kept))
            if found[done] not in ("blank", "duplicate"):
                more = found[done] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", done + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", done + 1, (*kept, (new, text))))


def repaired(frame):
    rows = repair_conversations(frame).collect()
    return {row.conv_id: row for row in rows}, len(rows)


def test_repairs_are_the_cheapest(spark):
    # made-up turns: few texts, so that they often repeat
    pick = random.Random(3)
    rows = []
    for conversation in range(120):
        for turn in range(pick.randrange(1, 7)):
            role = pick.choice(["user", "assistant", "system", "tool", None, "user", "assistant"])
            text = pick.choice(["Yes.", "No!", "why", " \n", None, f"Turn {turn}?", "Long " * 3 + "end."])
            rows.append((conversation, pick.choice([turn, turn, turn, 2, None]), role, text, "x", 1))
    rows += [(500, 0, "user", "cut short", "x", 1)] * 3 + [(500, 1, "assistant", "Yes.", "x", 1)]
    found, number = repaired(spark.createDataFrame(rows, SCHEMA))
    assert number == len(found) == 121 and found[500].audit == "KDDK"
    for conversation, row in found.items():
        of = sorted((t is not None, t or 0, r or " ", x or " ") for c, t, r, x, *_ in rows if c == conversation)
        turns = [(role, text) for *_, role, text in of]
        cost, audit, kept = cheapest(turns)
        assert (row.cost, row.audit, [tuple(t) for t in row.turns]) == (cost, audit, kept)
        assert [row.blank, row.duplicate, row.truncated] == [faults(turns).count(f) for f in ("blank", "duplicate", "truncated")]
        initials = [role[0] for role, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {t for known, t, *_ in of if known}
        assert (row.first_turn, row.last_turn, row.distinct_turns) == (
            min(numbers, default=None), max(numbers, default=None), len(numbers),
        )


@pytest.mark.parametrize("partitions", [2, 9])
def test_a_conversation_in_many_tasks(spark, partitions):
    # made up: one conversation holds most turns, and many of its turns share a number
    rows = [(7, i // 3, ("user", "assistant", "user", "system")[i * i % 4], f"Turn {i * 7 % 350}{'.' * (i % 5)}", "x", 1) for i in range(500)]
    rows += [(c, 0, "user", "Hello.", "x", 1) for c in range(20)] + [(None, None, None, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    kept = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        whole, _ = repaired(frame)
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        split, _ = repaired(frame)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", kept)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert split == whole and len(whole) == 21
    assert GOOD.fullmatch("".join(turn.role[0] for turn in split[7].turns))


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_conversations(spark.createDataFrame([(1, 1, "user", "x " * 500_000 + ".", "x", 1)], SCHEMA)).select(
        F.col("audit")
    ).first().audit == "KI"
