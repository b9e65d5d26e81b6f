"""Repairs of conversations against a search over all edits."""

from __future__ import annotations

import itertools
import random
import re

from riverbend.llm import turn_repair


def all_repairs(turns, faults):
    """(cost, audit) of every way to edit ``turns`` with up to one insertion at each place, or two at the ends."""
    def go(i, roles, cost, audit, inserted):
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, audit
        if inserted < 2:
            for role in "ua":
                yield from go(i, roles + role, cost + 3, audit + "I", inserted + 1)
        if i < len(turns):
            extra = 3 * (faults[i] == "truncated")
            yield from go(i + 1, roles, cost + 4, audit + "D", 0)
            if faults[i] in (None, "truncated"):
                yield from go(i + 1, roles + (turns[i][0][:1] or "?"), cost + extra, audit + "K", 0)
                for role in "ua":
                    yield from go(i + 1, roles + role, cost + 3 + extra, audit + "R", 0)

    return go(0, "", 0, "", 0)


def test_cheapest_of_all_repairs():
    texts = ["Made up.", "Made up?", "cut off", " \n"]
    cases = [c for n in range(3) for c in itertools.product(itertools.product(("system", "user", "assistant", ""), texts), repeat=n)]
    rng = random.Random(11)
    cases += [[(rng.choice(("system", "user", "assistant", "tool")), rng.choice([*texts, f"{rng.random()}."])) for _ in range(3)]
              for _ in range(12)]
    for turns in cases:
        faults = turn_repair.turn_faults(list(turns))
        found = turn_repair.cheapest_edits([role[:1] for role, _ in turns], faults)
        assert found == min(all_repairs(turns, faults)), turns
        left = turn_repair.apply_edits(list(turns), found[1])
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))


def test_worked_example(spark):
    rows = [(1, 0, "user", "Made up?"), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "assistant", "Cut off"),
            (2, None, None, None), (3, 0, "system", "Rules."), (3, 2, "user", "A question?")]
    found = turn_repair.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    rows = {r.conv_id: tuple(r)[1:-1] for r in found.collect()}
    # conversation 1 drops the repeat and the cut-off turn: an inserted user turn would cost 3 + 3 for the latter
    assert rows == {1: (2, 0, 1, 1, 2, 8, "KKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (1, 0, 0, 0, 0, 3, "KKI")}
    texts = {r.conv_id: [tuple(t) for t in r.repaired] for r in found.collect()}
    assert texts == {1: [("user", "Made up?"), ("assistant", "Yes.")], 2: [],
                     3: [("system", "Rules."), ("user", "A question?"), ("assistant", "")]}


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string, cost string, repaired int"
    assert turn_repair.repair_conversations(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 3, "user", "Über 世界?", "x", 1), (None, None, "user", "long " * 40_000, None, None)] + [(7, 1, "user", "Same.", "", 0)] * 700
    found = {r.conv_id: r for r in turn_repair.repair_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert found[7].duplicate == 699 and found[7].audit == "K" + "D" * 699 + "I"
    assert found[None].truncated == 1 and len(found[None].audit) >= 2
