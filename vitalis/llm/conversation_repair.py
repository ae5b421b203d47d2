"""Repair the turn structure of conversations: an optional system turn, then user and assistant
in alternation.

A turn is kept, given another role, or deleted; missing turns are inserted without text. The
cheapest repair is a Viterbi path over four states (the role that came last). Paths live in a
tree of back pointers. Once all surviving paths share an ancestor, everything up to it is
settled: its edits are handed out and its turns forgotten, so memory holds the unsettled tail of
one conversation, not the conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What may follow each state; a repaired conversation ends where it started or after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
ROLES = {"u": "user", "a": "assistant"}
ENDS = (START, ASSISTANT)

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

WHITE_SPACE = " \t\n\v\f\r"
BATCH_ROWS = 4096


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool  # role and text occurred earlier in the conversation


class Edit(NamedTuple):
    kind: str  # initial of keep, rerole, delete or insert
    turn: int | None
    role: str
    text: str
    cost: int


def fault(turn: Turn) -> str | None:
    """The first fault of a turn: ``blank``, ``duplicate`` or ``truncated``."""
    last = turn.text.rstrip(WHITE_SPACE)[-1:]
    if not last:
        return "blank"
    if turn.repeated:
        return "duplicate"
    return None if last in ".!?" else "truncated"


class Move(NamedTuple):
    before: int
    after: int
    cost: int
    edits: str
    roles: tuple[str | None, ...]  # of each edit; None leaves the turn's own


def _insertions(state: int) -> Iterator[Move]:
    """Nothing, or the inserted turns that lead to another state."""
    yield Move(state, state, 0, "", ())
    at, roles = state, ()
    for _ in range(2):  # two turns reach user and assistant from anywhere
        initial = "a" if at == USER else "u"
        at, roles = FOLLOWS[at][initial], (*roles, ROLES[initial])
        yield Move(state, at, INSERT * len(roles), "I" * len(roles), roles)


@lru_cache(maxsize=None)
def moves(initial: str, fault: str | None) -> list[Move]:
    """The cheapest way over one turn between each two states; of equals the first in ASCII order."""
    best: dict[tuple[int, int], Move] = {}

    def offer(m: Move, after: int, cost: int, edit: str, role: str | None) -> None:
        new = Move(m.before, after, m.cost + cost, m.edits + edit, (*m.roles, role))
        old = best.get((m.before, after))
        if old is None or (new.cost, new.edits) < (old.cost, old.edits):
            best[m.before, after] = new

    for state in FOLLOWS:
        for m in _insertions(state):
            offer(m, m.after, DELETE, "D", None)
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            for follows, after in FOLLOWS[m.after].items():
                if follows == initial:
                    offer(m, after, extra, "K", None)
                if follows in ROLES:
                    offer(m, after, REROLE + extra, "R", ROLES[follows])
    return list(best.values())


#: How much more a path may cost than one that ends in another state before it can't win any more:
#: ``(state, other state, most)``. A lone assistant turn allows all that a system turn allows.
HOPELESS = ((START, ASSISTANT, DELETE), (SYSTEM, ASSISTANT, 0), (USER, ASSISTANT, INSERT), (ASSISTANT, USER, INSERT))


class Node:
    """Edits of one turn on a path; ``children`` counts the references to it."""

    __slots__ = ("parent", "children", "edits")

    def __init__(self, parent: Node | None, edits: list[Edit]):
        self.parent, self.edits, self.children = parent, edits, []
        if parent is not None:
            parent.children.append(self)


def _release(node: Node, alive: set[int]) -> None:
    while node.parent is not None and not node.children and id(node) not in alive:
        node.parent.children.remove(node)
        node = node.parent


def repair(turns: Iterable[tuple[Turn, str | None]]) -> Iterator[Edit]:
    """Edits of the cheapest repair of a conversation, given in order with the turns' faults.

    Equal costs go to the edits whose initials come first in ASCII order. Two paths are never
    compared letter by letter: of the survivors of a turn none is a prefix of another, so their
    order and the letters added since decide.
    """
    root = Node(None, [])
    survivors = {START: (0, 0, root)}  # state: cost, place in the order of all paths, last node
    for turn, wrong in turns:
        found: dict[int, tuple] = {}
        for m in moves(turn.role[:1], wrong):
            if m.before in survivors:
                cost, place, node = survivors[m.before]
                offer = (cost + m.cost, place, m.edits)
                if m.after not in found or offer < found[m.after][0]:
                    found[m.after] = (offer, node, m)
        for state, other, most in HOPELESS:
            if state in found and other in found and found[state][0][0] > found[other][0][0] + most:
                del found[state]
        places = {state: i for i, state in enumerate(sorted(found, key=lambda s: found[s][0][1:]))}
        extra = TRUNCATED if wrong == "truncated" else 0
        old = [node for _, _, node in survivors.values()]
        survivors = {}
        for state, ((cost, _, _), node, m) in found.items():
            edits = [
                Edit("I", None, role, "", INSERT)
                if kind == "I"
                else Edit(kind, turn.turn, role or turn.role, turn.text, COSTS[kind] + extra * (kind != "D"))
                for kind, role in zip(m.edits, m.roles)
            ]
            survivors[state] = (cost, places[state], Node(node, edits))
        alive = {id(node) for _, _, node in survivors.values()}
        for node in old:
            _release(node, alive)
        while len(root.children) == 1 and id(root) not in alive:
            root = root.children[0]
            root.parent = None
            yield from root.edits
            root.edits = []
    ends = []
    for state, (cost, place, node) in survivors.items():
        for m in _insertions(state):
            if m.after in ENDS:
                ends.append((cost + m.cost, place, m.edits, m.roles, node))
    _, _, _, roles, node = min(ends, key=lambda e: e[:3])
    tail = []
    while node is not None:
        tail.append(node.edits)
        node = node.parent
    for edits in reversed(tail):
        yield from edits
    yield from (Edit("I", None, role, "", INSERT) for role in roles)


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one task, sorted, with repeated ones marked."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    own = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    # The window needs no shuffle of its own: equal texts of a conversation already share a task.
    marked = own.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text")


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Turn(*row[1:]) for row in own)


def _batched(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == BATCH_ROWS or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _apply(turns: DataFrame, rows: Callable[[object, Iterator[Turn]], Iterator[tuple]], columns: dict[str, pa.DataType]) -> DataFrame:
    ordered = _in_order(turns)
    ddl = ", ".join([f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"] + [f"{c} {t}" for c, t in columns.items()])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"bigint": pa.int64(), "string": pa.string()}
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type)] + [(c, types[t]) for c, t in columns.items()])

        def all_batches() -> Iterator[pa.RecordBatch]:
            yield first
            yield from batches

        yield from _batched((row for conv_id, own in _conversations(all_batches()) for row in rows(conv_id, own)), schema)

    return ordered.mapInArrow(work, ddl)


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation: ``conv_id``, ``step`` (from 0), ``edit``, ``turn``, ``role``, ``text``.

    ``edit`` is ``K`` (keep), ``R`` (other role), ``D`` (delete) or ``I`` (insert). Turns are taken
    by ``turn`` (nulls first), then role and text. Null roles and texts count as empty, and a turn
    without a known role can only be given one or go. Other columns are ignored.
    """

    def rows(conv_id: object, own: Iterator[Turn]) -> Iterator[tuple]:
        for step, edit in enumerate(repair((turn, fault(turn)) for turn in own)):
            yield (conv_id, step, *edit[:4])

    return _apply(turns, rows, {"step": "bigint", "edit": "string", "turn": "bigint", "role": "string", "text": "string"})


SUMMARY = {
    "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
    "cost": "bigint", "audit": "string", "repaired_sha256": "string",
}


def summarise_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and its repair.

    ``gaps`` counts turn numbers missing between the first and the last, ``blank``, ``duplicate``
    and ``truncated`` the turns by their first fault, ``illegal`` the neighbours whose roles may not
    follow each other. ``audit`` holds the initials of all edits; the digest covers the repaired
    turns as ``role:text`` lines.
    """

    def rows(conv_id: object, own: Iterator[Turn]) -> Iterator[tuple]:
        counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        first = last = before = None
        numbers = 0

        def judged() -> Iterator[tuple[Turn, str | None]]:
            nonlocal first, last, before, numbers
            for turn in own:
                if turn.turn is not None and turn.turn != last:
                    first, last, numbers = turn.turn if first is None else first, turn.turn, numbers + 1
                if before is not None and before + turn.role[:1] not in ("su", "ua", "au"):
                    counts["illegal"] += 1
                before = turn.role[:1]
                wrong = fault(turn)
                if wrong:
                    counts[wrong] += 1
                yield turn, wrong

        audit, digest, cost, kept = [], hashlib.sha256(), 0, False
        for edit in repair(judged()):
            audit.append(edit.kind)
            cost += edit.cost
            if edit.kind != "D":
                digest.update(("\n" * kept + f"{edit.role}:{edit.text}").encode())
                kept = True
        gaps = last - first + 1 - numbers if numbers else 0
        yield (conv_id, gaps, *counts.values(), cost, "".join(audit), digest.hexdigest())

    return _apply(turns, rows, SUMMARY)
