"""Conversation repair against a search over all edits. All turns are made up for
these tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from varzea.llm import dialogues

SOUND = re.compile(r"(s?(ua)+)?")
COLUMNS = "conv_id long, turn long, role string, text string"


def faults_of(turns):
    seen, faults = set(), []
    for role, text in turns:
        shown = text.rstrip(" \t\n\x0b\f\r")
        if not shown:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def every_repair(turns):
    """(cost, audit, repaired turns) of all ways to edit, with up to three
    insertions between any two turns."""
    options = []
    for (role, text), fault in zip(turns, faults_of(turns)):
        more = 3 if fault == "truncated" else 0
        ways = [(4, "D", [])]
        if fault not in ("blank", "duplicate"):
            ways += [(more, "K", [(role, text)]), *((3 + more, "R", [(r, text)]) for r in ("user", "assistant"))]
        options.append(ways)
    gap = [(3 * n, "I" * n, [(r, "") for r in roles]) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    for steps in itertools.product(gap, *itertools.chain.from_iterable((ways, gap) for ways in options)):
        yield sum(s[0] for s in steps), "".join(s[1] for s in steps), [t for s in steps for t in s[2]]


def least_repair(turns):
    sound = ((c, a, t) for c, a, t in every_repair(turns) if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in t)))
    return min(sound, key=lambda x: x[:2])


ODD = {
    1: [("user", "Hello."), ("assistant", "Hi.")],
    2: [("assistant", "Hi"), ("assistant", "Hi")],
    3: [("system", "Be kind."), ("tool", "42."), ("user", " \n")],
    4: [(" ", "No role."), ("user", "Why?"), ("user", "Why")],
    5: [("system", "Be kind.")],
    6: [("user", "")],
    7: [("", "No role at all."), ("assistant", "Yes.")],
}


def test_repairs_are_the_cheapest_of_all(spark):
    draw = np.random.default_rng(5)
    roles, texts = ["system", "user", "assistant", "tool"], ["Yes.", "No", "", "Go on!"]
    cases = dict(ODD)
    for n in range(10, 40):
        cases[n] = [(roles[draw.integers(4)], texts[draw.integers(4)]) for _ in range(1 + n % 3)]
    rows = [(n, i, role, text) for n, turns in cases.items() for i, (role, text) in enumerate(turns)]
    found = {r["conv_id"]: r for r in dialogues.repair_report(spark.createDataFrame(rows, COLUMNS)).collect()}
    for n, turns in cases.items():
        cost, audit, repaired = least_repair(turns)
        assert (found[n]["cost"], found[n]["audit"]) == (cost, audit), turns
        written = "\n".join(f"{r}:{t}" for r, t in repaired)
        assert found[n]["repaired_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        faults = faults_of(turns)
        assert [found[n][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]


@pytest.mark.parametrize("turns", [17, 400])
def test_long_conversations_split_anywhere(turns):
    """Cells joined turn by turn equal those joined bottom-up."""
    draw = np.random.default_rng(turns)
    kinds = "".join(draw.choice(list("suaxSUAX."), turns))
    cells = dialogues.turn_cells(kinds[0])
    for kind in kinds[1:]:
        cells = dialogues.joined(cells, dialogues.turn_cells(kind))
    assert dialogues.least_repair(kinds) == min(cells[0][end] for end in dialogues.ENDS)


def test_odd_rows(spark):
    """Nulls, ties, a long text, extra columns with clashing names, no rows."""
    rows = [
        (1, None, None, None), (1, 0, "user", "A" * 300_000 + "."), (1, 5, "assistant", "B."), (1, 5, "assistant", "B."),
        (None, 0, "user", "No id."), (None, 1, "assistant", "None."), (2, None, "user", "Only."),
    ]
    given = spark.createDataFrame(rows, COLUMNS).selectExpr("*", "'x' AS audit", "1 AS place", "2 AS content")
    found = {r["conv_id"]: r for r in dialogues.repair_report(given).collect()}
    assert set(found) == {1, 2, None}
    assert (found[1]["gaps"], found[1]["blank"], found[1]["duplicate"], found[1]["audit"]) == (4, 1, 1, "DKKD")
    assert (found[None]["cost"], found[None]["audit"]) == (0, "KK")
    assert (found[2]["gaps"], found[2]["audit"]) == (0, "KI")
    assert dialogues.repair_report(given.limit(0)).count() == 0
