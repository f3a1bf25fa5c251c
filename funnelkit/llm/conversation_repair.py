"""Repair of chat conversations whose turns were lost, emptied, cut off, repeated or mislabelled.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. The cheapest way to get there is found by depth-first branch and bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

WHITE_SPACE = " \t\n\v\f\r"
DELETE, INSERT, RETRUNCATED, REROLE = 4, 3, 3, 3
# The initial of the last kept role, and the initial of the role that must follow. "" is the start.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

REPAIRS = """conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long,
             cost long, audit string, repaired array<struct<role:string,text:string>>"""


def _edits(last: str, initial: str, fault: str) -> list[tuple[str, int, str]]:
    """The edits open to a row after a turn of role ``last``: letter, cost, and the last role then."""
    edits = [("D", DELETE, last)]
    if fault not in ("blank", "duplicate"):
        extra = RETRUNCATED if fault == "truncated" else 0
        if initial == FOLLOWS[last] or (last, initial) == ("", "s"):
            edits.append(("K", extra, initial))
        edits.append(("R", REROLE + extra, FOLLOWS[last]))
    return edits


def _least_costs(rows: Sequence[tuple[str, str]]) -> list[dict[str, int]]:
    """For each row and last role, a lower bound (here an exact one) on the cost of all edits from there."""
    bounds = [{last: 0 if last in ENDS else INSERT * (2 if last == "s" else 1) for last in FOLLOWS}]
    for initial, fault in reversed(rows):
        after = bounds[-1]
        costs = {last: min(cost + after[new] for _, cost, new in _edits(last, initial, fault)) for last in FOLLOWS}
        for _ in range(2):
            costs = {last: min(cost, INSERT + costs[FOLLOWS[last]]) for last, cost in costs.items()}
        bounds.append(costs)
    return bounds[::-1]


def cheapest_edits(rows: Sequence[tuple[str, str]]) -> tuple[int, str]:
    """The least cost of a repair and its edits' letters; of equally cheap repairs, the ASCII-least letters.

    ``rows`` holds each turn's role initial and its fault ("" if none). K keeps a turn, R gives it
    the role that is due, D deletes it, I inserts an empty turn of the role that is due.

    Branches wait on a stack. A node is a row and the last role kept; a prefix that reaches a node
    no cheaper than an earlier one is dropped, as is one whose cost and bound together don't beat
    the best whole repair. Of equally promising branches the ASCII-least is tried first, so what is
    dropped at equal cost can only have greater letters.
    """
    bounds = _least_costs(rows)
    best_cost, best = float("inf"), None
    seen: dict[tuple[int, str], int] = {}
    stack = [(0, "", 0, None)]
    while stack:
        at, last, cost, path = stack.pop()
        if cost + bounds[at][last] >= best_cost or seen.get((at, last), best_cost) <= cost:
            continue
        seen[at, last] = cost
        if at == len(rows) and last in ENDS:
            best_cost, best = cost, path
            continue
        branches = [("I", INSERT, FOLLOWS[last], at)]
        if at < len(rows):
            branches += [(letter, extra, new, at + 1) for letter, extra, new in _edits(last, *rows[at])]
        branches.sort(key=lambda b: (b[1] + bounds[b[3]][b[2]], b[0]), reverse=True)
        stack += [(row, new, cost + extra, (path, letter)) for letter, extra, new, row in branches]
    letters = []
    while best is not None:
        best, letter = best
        letters.append(letter)
    return best_cost, "".join(reversed(letters))


def _repair(turns: list[int | None], roles: list[str], texts: list[str]) -> tuple:
    """The report of one conversation, its turns given in order."""
    faults, seen = [], set()
    for role, text in zip(roles, texts, strict=True):
        end = text.rstrip(WHITE_SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    known = {t for t in turns if t is not None}
    initials = [role[:1] for role in roles]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits(list(zip(initials, faults, strict=True)))
    repaired, rows = [], zip(roles, texts, strict=True)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            due = FOLLOWS[repaired[-1]["role"][:1] if repaired else ""]
            repaired.append({"role": role if edit == "K" else ROLES[due], "text": text})
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, repaired


def repair_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (conv_id, turn, role, text), with faults, repair and turns after it.

    Turns are read in order of ``turn``, null first; turns of one number in order of role and text.
    A null role or text counts as one space. ``gaps`` counts the turn numbers missing between the
    first and the last. A turn's first fault counts: ``blank`` text, ``duplicate`` of an earlier turn
    with the same role and text, or ``truncated`` text that doesn't end in a full stop, question or
    exclamation mark. ``illegal`` counts neighbouring turns whose roles can't follow each other.
    ``cost`` and ``audit`` are those of ``cheapest_edits``. Rows without a conv_id form one
    conversation. Other columns are ignored; an empty table gives an empty one.

    A conversation is a unit, like a document: its turns are sorted into one task, which holds one
    conversation at a time.
    """
    schema = REPAIRS.format(rows.schema["conv_id"].dataType.simpleString())
    names = [c.strip().split(" ")[0] for c in schema.replace("\n", " ").split(",")[:8]] + ["repaired"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, done = None, ([], [], []), []
        kind = None

        def full() -> pa.RecordBatch:
            columns = list(zip(*done, strict=True))
            arrays = [pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]), pa.array(columns[7], pa.string()),
                      pa.array(columns[8], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            kind = batch.column(0).type
            for conversation, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if parts[0] and conversation != key:
                    done.append((key, *_repair(*parts)))
                    parts = ([], [], [])
                key = conversation
                for part, value in zip(parts, (turn, " " if role is None else role, " " if text is None else text), strict=True):
                    part.append(value)
            if len(done) >= 1000:
                yield full()
        if parts[0]:
            done.append((key, *_repair(*parts)))
        if done:
            yield full()

    ordered = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair, schema)
