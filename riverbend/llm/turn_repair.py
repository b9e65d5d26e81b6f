"""Finding and repairing faults in the structure of conversations.

A conversation should hold an optional system turn and then user and assistant
turns in pairs.  Its cheapest repair is a shortest path: states are the role
spoken last, and each edit is an edge.  A path's weight is one whole number.
Its high digits add up the cost, and its low digits spell the edits' letters
from the left, with zeros after the last one.  So the smaller number is the
cheaper repair, and of equally cheap ones that with the first audit text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
#: An edit's letter is its digit's place here; 0 stands for no letter.
LETTERS = " DIKR"
DELETE, INSERT, KEEP, REROLE = range(1, 5)
DIGIT_BITS = 3
COSTS = {DELETE: 4, INSERT: 3, KEEP: 0, REROLE: 3}
TRUNCATED_COST = 3
#: Role initials that may follow the initial spoken last; a conversation may end at "" or "a".
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired array<struct<role:string,text:string>>")


def turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate of an earlier turn, or truncated (no end mark)."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITE)
        fault = "blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated"
        seen.add(turn)
        faults.append(fault)
    return faults


def cheapest_edits(initials: list[str], faults: list[str | None]) -> tuple[int, str]:
    """Cost and audit text of the cheapest edits that put turns with these role initials and faults in order."""
    digits = 3 * len(initials) + 2  # at most two insertions before each turn and after the last
    width = digits * DIGIT_BITS
    best = {"": (0, 0)}  # by role spoken last: weight, letters so far

    def offer(into: dict, said: str, path: tuple[int, int], edit: int, extra: int = 0) -> None:
        weight, letters = path
        letters += 1
        weight += ((COSTS[edit] + extra) << width) + (edit << (digits - letters) * DIGIT_BITS)
        if said not in into or weight < into[said][0]:
            into[said] = weight, letters

    def with_insertions(paths: dict) -> dict:
        for _ in range(2):  # a third insertion would lead back to where the first one did
            for said, path in list(paths.items()):
                offer(paths, MAY_FOLLOW[said][-1], path, INSERT)
        return paths

    for initial, fault in zip(initials, faults):
        after: dict[str, tuple[int, int]] = {}
        for said, path in with_insertions(best).items():
            offer(after, said, path, DELETE)
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_COST if fault else 0
                offer(after, MAY_FOLLOW[said][-1], path, REROLE, extra)
                if initial and initial in MAY_FOLLOW[said]:
                    offer(after, initial, path, KEEP, extra)
        best = after
    paths = with_insertions(best)
    weight = min(paths[said][0] for said in ("", "a") if said in paths)
    audit = (LETTERS[weight >> place & 7] for place in range(width - DIGIT_BITS, -1, -DIGIT_BITS))
    return weight >> width, "".join(audit).rstrip()


def apply_edits(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns that are left after the edits of ``audit``; inserted ones have an empty text."""
    rest, said, out = iter(turns), "", []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        if letter in "IR":
            role = ROLES[MAY_FOLLOW[said][-1]]
        out.append((role, text))
        said = role[:1]
    return out


def examine(conv_id: int, rows: list[tuple[int | None, str, str]]) -> dict:
    """One conversation's row of ``repair_conversations`` from its (turn, role, text) in order."""
    turns = [(role, text) for _, role, text in rows]
    faults, initials = turn_faults(turns), [role[:1] for role, _ in turns]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = cheapest_edits(initials, faults)
    return {
        "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_edits(turns, audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Returns for each conv_id: gaps (missing turn numbers), the number of turns
    whose first fault is blank, duplicate or truncated, illegal (neighbours
    whose roles may not follow each other), cost, audit (a letter for each
    edit: Delete, Insert, Keep, Rerole) and the repaired turns.

    Turns are taken by number, those without one first; rows alike in it by
    role and text.  A null role or text is empty.  Rows with a null conv_id are
    one conversation; an empty table gives no rows.  Other columns are ignored.
    A conversation becomes one row, so it must fit in one.
    """
    turn = F.struct(F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def examined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["conv_id"].to_pylist(), batch["turns"])
            out = [examine(conv_id, [tuple(t.values()) for t in found.as_py()]) for conv_id, found in rows]
            yield pa.RecordBatch.from_pylist(out, schema)

    turn_type = pa.struct([("role", pa.string()), ("text", pa.string())])
    longs = ("conv_id", "gaps", *FAULTS, "illegal", "cost")
    schema = pa.schema([*((name, pa.int64()) for name in longs), ("audit", pa.string()), ("repaired", pa.list_(turn_type))])
    return gathered.mapInArrow(examined, REPAIRED)
