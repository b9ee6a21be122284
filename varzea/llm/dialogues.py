"""Repair of conversation structure at least cost.

A sound conversation has an optional system turn, then pairs of a user's and an
assistant's turn. Turns may be lost, empty, repeated, cut off or under the wrong
role. The repair finds the cheapest edits that lead to a sound one: keep a turn,
give it another role, delete it, or insert an empty turn.

The search is weighted interval parsing (CYK). Roles lead from one place in a
conversation to the next, and the grammar has a symbol for each pair of places:

* ``(p, q)`` spans one turn, if an edit of it leads from ``p`` to ``q``;
* ``(p, q)`` becomes ``(p, r) (r, q)``, for every place ``r`` between.

So all rules are in Chomsky normal form. A span has one cell for each symbol,
with the least cost and, among equals, the least audit: the initials of its
edits in order. Insertions take no turn, so every cell is closed under them
before spans are joined. Spans are combined bottom-up by length: 1, 2, 4 and so
on. As the symbols tell how a span begins and ends, any place to split it gives
the same cells, and one is enough. The work grows with the number of turns, not
with its cube.

Cells are exact. Edits of one cost never have audits of which one begins with the
other, so the least of joined audits is made of the least of both parts.

Parsing sees roles, faults and checksums only. The texts of a conversation are
then edited as a stream, so their size doesn't matter. A task holds about 100
bytes for each turn of its longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea.llm.tables import BLANKS
from varzea.workspace import stored

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

# Places in a conversation, and the role initials that lead from one to the next.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
ENDS = (START, AFTER_ASSISTANT)
LEGAL_PAIRS = ("su", "ua", "au")
WRITTEN_ROLES = {"u": "user", "a": "assistant"}

# The kind of a turn as one letter: the initial of its role, ``x`` for an unknown
# one, in upper case if the text is truncated; ``.`` for a turn that must go.
MUST_GO = "."
UNKNOWN = "x"
CACHED_TURNS = 16

Cells = dict[int, dict[int, tuple[int, str]]]

REPAIRS = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
)
REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"


def _better(cells: Cells, p: int, q: int, cell: tuple[int, str]) -> None:
    row = cells.setdefault(p, {})
    if q not in row or cell < row[q]:
        row[q] = cell


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken as one."""
    cells: Cells = {}
    for p, middle in left.items():
        for r, (cost, audit) in middle.items():
            for q, (more, rest) in right[r].items():
                _better(cells, p, q, (cost + more, audit + rest))
    return cells


def _insertions() -> Cells:
    """Cells of the empty span: any number of insertions between two turns."""
    step: Cells = {p: {p: (0, "")} for p in range(4)}
    for (p, initial), q in NEXT.items():
        if initial in WRITTEN_ROLES:
            _better(step, p, q, (COSTS[INSERT], INSERT))
    closed = joined(step, step)
    while (further := joined(closed, step)) != closed:
        closed = further
    return closed


INSERTED = _insertions()


@lru_cache(maxsize=None)
def turn_cells(kind: str) -> Cells:
    """Cells of a single turn, with insertions on both sides."""
    cells: Cells = {p: {p: (COSTS[DELETE], DELETE)} for p in range(4)}
    if kind != MUST_GO:
        fault = TRUNCATED_COST if kind.isupper() else 0
        for (p, initial), q in NEXT.items():
            if initial == kind.lower():
                _better(cells, p, q, (COSTS[KEEP] + fault, KEEP))
            if initial in WRITTEN_ROLES:
                _better(cells, p, q, (COSTS[REROLE] + fault, REROLE))
    return joined(joined(INSERTED, cells), INSERTED)


def least_repair(kinds: str) -> tuple[int, str]:
    """The least cost and audit for a conversation with turns of these kinds."""
    spans = [turn_cells(kind) for kind in kinds] or [INSERTED]
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return min(spans[0][START][end] for end in ENDS if end in spans[0][START])


_short_repair = lru_cache(maxsize=100_000)(least_repair)


class _Conversation:
    """What the parser keeps of one conversation while its turns pass by."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.numbers = [None, None, 0]  # first and last turn number, distinct ones
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.seen: set[bytes] = set()
        self.kinds: list[str] = []
        self.illegal = 0
        self.previous = None

    def add(self, turn: int | None, initial: str, ending: str, content: bytes) -> None:
        if turn is not None and turn != self.numbers[1]:
            first, _, distinct = self.numbers
            self.numbers = [turn if first is None else first, turn, distinct + 1]
        if self.previous is not None and self.previous + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.previous = initial
        fault = None
        if not ending:
            fault = "blank"
        elif content in self.seen:
            fault = "duplicate"
        elif ending not in ".!?":
            fault = "truncated"
        self.seen.add(content)
        if fault:
            self.faults[fault] += 1
        kind = initial if initial in ("s", "u", "a") else UNKNOWN
        if fault in ("blank", "duplicate"):
            kind = MUST_GO
        self.kinds.append(kind.upper() if fault else kind)

    def row(self) -> tuple:
        first, last, distinct = self.numbers
        gaps = 0 if first is None else last - first + 1 - distinct
        kinds = "".join(self.kinds)
        cost, audit = (_short_repair if len(kinds) <= CACHED_TURNS else least_repair)(kinds)
        return self.conv_id, gaps, *self.faults.values(), self.illegal, cost, audit


def _batch(rows: list[tuple], names_and_types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names_and_types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, names_and_types.values())], list(names_and_types))


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with a null role or text as one blank, and a checksum of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    return conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), content.alias("content"), text.alias("text")
    )


def repair_plans(conversations: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    Takes turns (``conv_id``, ``turn``, ``role``, ``text``) and returns, for each
    conversation: ``gaps`` (turn numbers missing between the first and the last),
    turns by first fault (``blank``, ``duplicate`` of an earlier one, ``truncated``
    before a final ``.``, ``!`` or ``?``), ``illegal`` neighbours by role, and the
    ``cost`` and ``audit`` of the repair.

    Turns are ordered by ``turn``, nulls first; ties by role, then by checksum of
    the text, so that repeated rows are neighbours. A null role or text reads as
    one blank. Rows without ``conv_id`` form one conversation."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    types = dict.fromkeys(names, pa.int64()) | {"audit": pa.string()}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or conv_id != current.conv_id:
                    if current:
                        done.append(current.row())
                    current = _Conversation(conv_id)
                current.add(*turn)
            yield _batch(done, types)
        if current:
            yield _batch([current.row()], types)

    turns = _turns(conversations)
    marks = turns.select(
        "conv_id",
        "turn",
        F.substring("role", 1, 1).alias("initial"),
        F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("ending"),
        "content",
        "role",
    )
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content")
    return ordered.drop("role").mapInArrow(stream, REPAIRS)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its repair, in order.

    ``plans`` is the output of :func:`repair_plans` for the same turns.
    ``place`` numbers a conversation's turns from 0; ``edit`` is the initial of the
    edit that a turn comes from. Each plan travels ahead of its turns, which are
    edited one by one as they pass."""
    types = {"conv_id": pa.int64(), "place": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, with_system = "", 0, 0, 0
        for batch in batches:
            rows = []
            for conv_id, is_turn, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if not is_turn:
                    audit, at, place = text, 0, 0
                    with_system = (len(audit) - audit.count(DELETE)) % 2
                else:
                    edit, at = audit[at], at + 1
                    if edit != DELETE:
                        written = role if edit == KEEP else ("user", "assistant")[(place - with_system) % 2]
                        rows.append((conv_id, place, edit, written, text))
                        place += 1
                while at < len(audit) and audit[at] == INSERT:
                    rows.append((conv_id, place, INSERT, ("user", "assistant")[(place - with_system) % 2], ""))
                    at, place = at + 1, place + 1
            yield _batch(rows, types)

    ahead = plans.select(
        "conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.lit(b"").alias("content"), F.col("audit").alias("text"),
    )
    both = ahead.unionByName(_turns(conversations).withColumn("is_turn", F.lit(1)))
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "content")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(stream, REPAIRED)


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """SHA-256 of every conversation: its turns as ``role:text``, joined by line
    breaks. Takes turns as :func:`repaired_turns` returns them, each conversation
    in order and in one partition."""
    types = {"conv_id": pa.int64(), "sha256": pa.string()}

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if current:
                        done.append((current[0], current[1].hexdigest()))
                    current = (conv_id, hashlib.sha256())
                else:
                    current[1].update(b"\n")
                current[1].update(f"{role}:{text}".encode())
            yield _batch(done, types)
        if current:
            yield _batch([(current[0], current[1].hexdigest())], types)

    return turns.select("conv_id", "place", "role", "text").mapInArrow(stream, "conv_id bigint, sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with the checksum of its
    repaired turns in ``repaired_sha256``."""
    plans = stored(repair_plans(conversations), "dialogue-repairs")
    checksums = conversation_checksums(repaired_turns(conversations, plans)).withColumnRenamed("conv_id", "of")
    found = plans.join(checksums, F.col("conv_id").eqNullSafe(F.col("of")), "left")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select(*plans.columns, F.coalesce("sha256", nothing).alias("repaired_sha256"))
