"""Conversation repair against trying out every edit. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from vitalis.llm.conversation_repair import Turn, fault, repair, repair_turns, summarise_repairs

INSERTED = [(), ("user",), ("assistant",), ("user", "user"), ("user", "assistant"), ("assistant", "user"), ("assistant", "assistant")]


def cheapest(turns: list[Turn]) -> tuple[int, str, list[str]]:
    """Cost, edits and repaired lines of the best of all repairs with up to two insertions at a place."""
    best = None
    choices = []
    for t in turns:
        options = [("D", 3, None)]
        if fault(t) in (None, "truncated"):
            extra = fault(t) == "truncated"
            options += [("K", extra, t.role), ("R", 2 + extra, "user"), ("R", 2 + extra, "assistant")]
        choices.append(options)
    for gaps in product(INSERTED, repeat=len(turns) + 1):
        for chosen in product(*choices):
            cost, audit, lines = 0, "", []
            for i, gap in enumerate(gaps):
                cost, audit, lines = cost + 2 * len(gap), audit + "I" * len(gap), lines + [f"{role}:" for role in gap]
                if i < len(turns):
                    kind, price, role = chosen[i]
                    cost, audit = cost + price, audit + kind
                    if role is not None:
                        lines.append(f"{role}:{turns[i].text}")
            if re.fullmatch("(s?(ua)+)?", "".join(x[0] for x in lines)) and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, lines)
    return best


def random_turns(rng: random.Random, n: int) -> list[Turn]:
    roles, texts = ["user", "assistant", "system", "tool", "user", "assistant"], ["Fine.", "and so", " ", "Well!", "No?\n"]
    turns: list[Turn] = []
    for i in range(n):
        role, text = rng.choice(roles), rng.choice(texts)
        turns.append(Turn(i, role, text, any((t.role, t.text) == (role, text) for t in turns)))
    return turns


def test_cheapest_edits():
    rng = random.Random(5)
    for n in [0, 1] * 20 + [2] * 60 + [3] * 4:
        turns = random_turns(rng, n)
        edits = list(repair((t, fault(t)) for t in turns))
        lines = [f"{e.role}:{e.text}" for e in edits if e.kind != "D"]
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits), lines) == cheapest(turns), turns


def test_settled_edits_leave_memory():
    """The first edits come long before the last turn is read."""
    read = 0

    def turns():
        nonlocal read
        for read in range(100_000):
            yield Turn(read, ("user", "assistant")[read % 2], f"Turn {read}.", False), None

    edits = repair(turns())
    for step, edit in zip(range(1000), edits):
        assert edit.kind == "K" and read <= step + 10


def test_summaries_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello there.", "x"), (1, 1, "assistant", "Good day.", "x"), (1, 1, "assistant", "Good day.", "x"),
        (1, 5, "user", "Bye", "x"),
        (2, None, None, None, "x"), (2, None, "user", "", "x"),
        (3, 7, "assistant", "Alone.", "x"),
        (4, 0, "user", "Long. " * 100_000, "x"), (4, 1, "assistant", "Yes.", "x"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(3)
    got = {r.conv_id: r for r in summarise_repairs(turns).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (3, 0, 1, 1, 1, 6, "KKDD", digest("user:Hello there.", "assistant:Good day."))
    assert tuple(got[2])[1:] == (0, 2, 0, 0, 1, 6, "DD", digest())
    assert tuple(got[3])[1:] == (0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Alone."))
    assert got[4].audit == "KK" and got[4].cost == 0
    edits = sorted((r.conv_id, r.step, r.edit) for r in repair_turns(turns).collect())
    assert [e for c, _, e in edits if c == 1] == list("KKDD") and len(edits) == 10
    empty = turns.filter("conv_id < 0")
    assert summarise_repairs(empty).count() == 0 and repair_turns(empty).count() == 0
