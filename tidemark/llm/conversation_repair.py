"""Cheapest repair of damaged dialogues, found while they stream by.

A dialogue should be an optional system turn and then pairs of a user and an assistant turn.  The edits
that get there are the cheapest path through the states of that pattern.  For each state one survivor is
kept, as a chain of back pointers with counts of their users.  As soon as all survivors share a step,
that step is settled and written, so memory holds only what is still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
TURNS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

# What a survivor (row) pays at most to go on like another (column).  One that is dearer than
# another by more than this can never win.
CATCH_UP = ((0, 0, 5, 0), (12, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))

BLANK, DUPLICATE, CUT_OFF = "blank", "duplicate", "truncated"

# Output rows that a task gathers before it hands them on, and the characters in them.
ROWS, CHARS = 500, 3_000_000


class Step:
    """One edit of a survivor; ``users`` counts the next steps and survivors that lead back to it."""

    __slots__ = ("before", "edit", "row", "role", "depth", "users")

    def __init__(self, before: Step | None, edit: str, row: tuple | None, role: str | None):
        self.before, self.edit, self.row, self.role = before, edit, row, role
        self.depth, self.users = before.depth + 1 if before else 0, 0


def inserts(state: int) -> Iterator[tuple[str, int]]:
    """Turns to insert after a state, up to two, as the state that they lead to."""
    roles = ""
    for _ in range(3):
        yield roles, state
        role = "a" if state == 2 else "u"
        roles, state = roles + role, TURNS[state][role]


def is_less(first: tuple[Step, str], second: tuple[Step, str]) -> bool:
    """Whether the first of two paths, a step and later edits, comes first in ASCII order.

    Both are followed back to the step that they share.  Neither begins with the whole other one, as
    paths of equal cost to one state never do.
    """
    (a, a_edits), (b, b_edits) = first, second
    a_back, b_back = [], []
    while a is not b:
        if a.depth >= b.depth:
            a_back.append(a.edit)
            a = a.before
        else:
            b_back.append(b.edit)
            b = b.before
    return "".join(reversed(a_back)) + a_edits < "".join(reversed(b_back)) + b_edits


class Repair:
    """The survivors of one dialogue."""

    def __init__(self):
        self.root = Step(None, "", None, None)
        self.root.users = 1
        self.survivors = {0: (0, self.root)}

    def choose(self, options: Iterator[tuple[int, int, Step, str, str]], row: tuple | None) -> None:
        """Keep the best of the options (state, cost, step before, edits, roles) for each state."""
        best = {}
        for state, cost, before, edits, roles in options:
            held = best.get(state)
            if held is None or cost < held[0] or cost == held[0] and is_less((before, edits), held[1:3]):
                best[state] = cost, before, edits, roles
        old, self.survivors = self.survivors, {}
        for state, (cost, step, edits, roles) in best.items():
            if any(cost > other[0] + CATCH_UP[rival][state] for rival, other in best.items()):
                continue
            for edit, role in zip(edits, roles):
                step.users += 1
                step = Step(step, edit, None if edit == "I" else row, role)
            step.users += 1
            self.survivors[state] = cost, step
        for _, step in old.values():
            step.users -= 1
            while not step.users and step is not self.root:
                step = step.before
                step.users -= 1

    def take(self, row: tuple, initial: str, fault: str | None) -> None:
        """Go on by one turn of the dialogue."""
        def options() -> Iterator[tuple[int, int, Step, str, str]]:
            for start, (paid, before) in self.survivors.items():
                for roles, state in inserts(start):
                    cost, edits = paid + INSERT * len(roles), "I" * len(roles)
                    yield state, cost + DELETE, before, edits + "D", roles + " "
                    if fault in (BLANK, DUPLICATE):
                        continue
                    cost += TRUNCATED if fault == CUT_OFF else 0
                    for role, after in TURNS[state].items():
                        if role == initial:
                            yield after, cost + KEEP, before, edits + "K", roles + role
                        elif role in ROLES:
                            yield after, cost + REROLE, before, edits + "R", roles + role

        self.choose(options(), row)

    def finish(self) -> None:
        """Complete the dialogue and leave the cheapest survivor alone."""
        def options() -> Iterator[tuple[int, int, Step, str, str]]:
            for start, (paid, before) in self.survivors.items():
                for roles, state in inserts(start):
                    if state in COMPLETE:
                        yield 0, paid + INSERT * len(roles), before, "I" * len(roles), roles

        self.choose(options(), None)

    def settled(self) -> list[Step]:
        """The steps that all survivors have come to share since the last call, in order."""
        if self.root.users > 1:
            return []
        step, path = next(iter(self.survivors.values()))[1], []
        while step is not self.root:
            path.append(step)
            step = step.before
        done = []
        while path and self.root.users == 1:
            self.root = path.pop()
            self.root.before = None
            done.append(self.root)
        return done


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, edit, fault, turn, role, text, new_role): the edits of every dialogue, in order.

    The rows of a dialogue lie next to each other in one partition.  Its turns are taken in the order
    of ``turn``, null first, then role and text.  A turn is ``blank`` (null and empty texts too),
    ``duplicate`` (its role and text have been seen), ``truncated`` (it does not end in ``.``, ``!`` or ``?``)
    or has no ``fault``.  The edits are K (keep, free), R (give the role user or assistant, 1), D (delete, 2;
    the only way for blank and duplicate turns) and I (insert an empty turn, 5); a truncated turn that stays
    costs 5 more.  The cheapest edits are taken, the first in ASCII order among equals.  Roles count by
    their first letter; one without a role is given one or goes.  ``new_role`` is null for deleted turns;
    ``turn`` and ``role`` are null for inserted ones.  Rows without a conv_id are one dialogue.  Other
    columns are ignored.

    A dialogue is worked on by one task, in memory that does not grow with its length but for
    stretches that stay undecided.
    """
    source = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    text = F.coalesce("text", F.lit(""))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(~text.rlike(r"[^ \t-\r]"), BLANK).when(seen, DUPLICATE).when(~text.rlike(r"[.!?][ \t-\r]*\z"), CUT_OFF)
    rows = (source.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    names = ["edit", "fault", "turn", "role", "text", "new_role"]
    schema = StructType([source.schema["conv_id"]] + [StructField(x, LongType() if x == "turn" else StringType()) for x in names])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair, current, out, chars = None, None, [], 0

        def write(steps: list[Step]) -> None:
            nonlocal chars
            for step in steps:
                turn, role, text, fault = step.row or (None, None, "", None)
                new_role = role if step.edit == "K" else ROLES.get(step.role)
                out.append((current, step.edit, fault, turn, role, text, new_role))
                chars += len(text or "")
                step.row = None

        def written() -> pa.RecordBatch:
            nonlocal chars
            columns = list(zip(*out)) or [()] * len(arrow)
            out.clear()
            chars = 0
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            for conversation, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conversation != current:
                    if repair:
                        repair.finish()
                        write(repair.settled())
                    repair, current = Repair(), conversation
                repair.take((turn, role, text, fault), (role or " ")[0], fault)
                write(repair.settled())
                if len(out) >= ROWS or chars >= CHARS:
                    yield written()
        if repair:
            repair.finish()
            write(repair.settled())
        yield written()

    return rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(run, schema)


class Summary:
    """What one dialogue needed, gathered edit by edit."""

    def __init__(self):
        self.counts = dict.fromkeys((BLANK, DUPLICATE, CUT_OFF), 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.text = [], hashlib.sha256()
        self.begun = False

    def add(self, edit: str, fault: str | None, turn: int | None, role: str | None, text: str | None, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (TRUNCATED if fault == CUT_OFF and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            initial = (role or " ")[0]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != "D":
            self.text.update(f"{chr(10) if self.begun else ''}{new_role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """One row for every conv_id of ``expected``: what its dialogue in ``conversations`` needs.

    ``gaps`` counts the numbers missing between its first and last turn; ``blank``, ``duplicate`` and
    ``truncated`` its turns by fault; ``illegal`` neighbours that do not follow each other in a sound
    dialogue.  ``cost`` and ``audit`` are the price and the letters of the edits, and ``repaired_sha256`` is
    the hash of the repaired dialogue, ``role:text`` in lines.  A dialogue that has lost all its turns has
    zeros, no edits and the hash of an empty text.
    """
    edits = repair_conversations(conversations)
    names = ["gaps", BLANK, DUPLICATE, CUT_OFF, "illegal", "cost", "audit", "repaired_sha256"]
    schema = StructType([edits.schema["conv_id"]] + [StructField(x, StringType() if x in names[-2:] else LongType()) for x in names])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, current = None, None
        for batch in batches:
            done = []
            for conversation, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if summary is None or conversation != current:
                    if summary:
                        done.append((current, *summary.row()))
                    summary, current = Summary(), conversation
                summary.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), arrow)], schema=arrow)
        if summary:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((current, *summary.row()), arrow)], schema=arrow)

    found = edits.mapInArrow(run, schema).withColumnRenamed("conv_id", "found_id")
    every = expected.select("conv_id").distinct()
    nothing = dict(zip(names, Summary().row()))
    return (every.join(found, every["conv_id"].eqNullSafe(found["found_id"]), "left")
            .select("conv_id", *[F.coalesce(F.col(x), F.lit(nothing[x])).cast(schema[x].dataType).alias(x) for x in names]))
