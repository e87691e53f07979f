"""Repair the structure of chat conversations at the lowest cost.

A sound conversation has an optional system turn and then pairs of a user turn and an
assistant turn. Blank and repeated turns have to go; others can stay, change their role or
go, and empty turns can be put in. The cheapest edits are the lightest derivation of a
sound conversation (see ``deduction``).

Spark deals the turns out by conversation and sorts them; each conversation is then read
as a stream. Edits that all cheap repairs share are applied as soon as they are certain, so
a very long conversation is never held as a whole: what stays of a turn is one letter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dayloom.llm.batches import prepare_workers
from dayloom.llm.deduction import Deduction, lightest

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
WHITE_SPACE = " \t\n\v\f\r"
STEP_TURNS = 128

#: What a repaired conversation ends with so far, and what may follow.
NOTHING, SYSTEM, ASKED, ANSWERED = range(4)
FOLLOWS = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): ASKED, (SYSTEM, "u"): ASKED,
           (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
SOUND_ENDS = (NOTHING, ANSWERED)
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Two inserted turns and one deleted turn lead from any state to what any other allows.
CATCH_UP = 2 * COST[INSERT] + COST[DELETE]

#: Code of a turn: its initial in lower case, or in upper case if its text is truncated.
MUST_GO, OTHER = "-", "o"


@lru_cache(maxsize=1 << 15)
def advance(so_far: tuple[tuple[int, int, str], ...], turns: str,
            last: bool) -> tuple[tuple[int, int, str], ...]:
    """Cheapest edits up to the end of ``turns`` (one code each), per state reached.

    ``so_far`` and the result hold (state, cost, edits). States that cost too much to be
    part of a cheapest repair are left out. With ``last``, the one result is the cheapest
    repair that ends soundly; of equally cheap ones that with the smallest letters.
    """
    n = len(turns)
    steps = [Deduction((("state", i, state),), ("state", i, after), COST[INSERT], INSERT)
             for i in range(n + 1) for (state, role), after in FOLLOWS.items() if role in ROLES]
    for i, code in enumerate(turns):
        extra = TRUNCATED_COST * code.isupper()
        steps += [Deduction((("state", i, state), ("turn", i)), ("state", i + 1, state),
                            COST[DELETE], DELETE) for state in range(4)]
        if code != MUST_GO:
            steps += [Deduction((("state", i, state), ("turn", i)), ("state", i + 1, after),
                                COST[edit] + extra, edit)
                      for (state, role), after in FOLLOWS.items() for edit in (KEEP, REROLE)
                      if (role in ROLES if edit == REROLE else role == code.lower())]
    axioms = {("turn", i): (0, "") for i in range(n)}
    axioms |= {("state", 0, state): (cost, edits) for state, cost, edits in so_far}
    if last:
        steps += [Deduction((("state", n, state),), ("sound",), 0, "") for state in SOUND_ENDS]
        return ((ANSWERED, *lightest(axioms, steps, [("sound",)])[("sound",)]),)
    ends = lightest(axioms, steps, [("state", n, state) for state in range(4)], CATCH_UP)
    return tuple(sorted((item[2], *value) for item, value in ends.items()))


class Repair:
    """One conversation, read turn by turn."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.turns: list[int] = []  # smallest, largest, latest turn number
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before = None
        self.codes: list[str] = []
        self.open: list[tuple[str, str]] = []  # turns whose edit is not certain yet
        self.paths: tuple[tuple[int, int, str], ...] = ((NOTHING, 0, ""),)
        self.cost, self.audit = 0, []
        self.state, self.digest, self.lines = NOTHING, hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None:
            if not self.turns or turn != self.turns[1]:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]
        initial = role[:1]
        if self.before is not None and self.before + initial not in LEGAL_PAIRS:
            self.illegal += 1
        self.before = initial
        words = text.rstrip(WHITE_SPACE)
        code = initial if initial in ("s", "u", "a") else OTHER
        if not words:
            self.blank, code = self.blank + 1, MUST_GO
        elif repeated:
            self.duplicate, code = self.duplicate + 1, MUST_GO
        elif words[-1] not in ".!?":
            self.truncated, code = self.truncated + 1, code.upper()
        self.codes.append(code)
        self.open.append((role, text))
        if len(self.codes) == STEP_TURNS:
            self.step(last=False)

    def step(self, last: bool) -> None:
        """Find the cheapest edits so far and apply those that all of them begin with."""
        paths = advance(self.paths, "".join(self.codes), last)
        self.codes = []
        least = min(cost for _, cost, _ in paths)
        certain = commonprefix([edits for _, _, edits in paths])
        self.paths = tuple((state, cost - least, edits[len(certain):])
                           for state, cost, edits in paths)
        self.cost += least
        self.audit.append(certain)
        used = 0
        for edit in certain:
            role, text = (None, "") if edit == INSERT else self.open[used]
            used += edit != INSERT
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ROLES["a" if self.state == ASKED else "u"]
            self.state = FOLLOWS[self.state, role[0]]
            self.digest.update(("\n" * (self.lines > 0) + f"{role}:{text}").encode())
            self.lines += 1
        del self.open[:used]

    def result(self) -> tuple:
        self.step(last=True)
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal,
                self.cost, "".join(self.audit), self.digest.hexdigest())


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns are taken by number, those without one first; equal numbers by role and text. A
    null role or text counts as one space, and turns with a null ``conv_id`` form one
    conversation. ``conversations`` (``conv_id``) names conversations that get a row even
    if they have no turns.

    Columns: ``gaps`` (missing turn numbers), ``blank``, ``duplicate`` and ``truncated``
    (turns by their first fault), ``illegal`` (neighbours whose roles do not follow each
    other), ``cost``, ``audit`` (a letter per edit: Keep, Rerole, Delete, Insert) and
    ``repaired_sha256``, the hash of the repaired turns as ``role:text`` lines.
    """
    prepare_workers(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"), F.lit(True).alias("real"))
    if conversations is not None:
        nothing = F.lit(None)
        rows = rows.unionAll(conversations.select("conv_id").distinct().select(
            "conv_id", nothing.cast("long"), nothing.cast("string"), nothing.cast("string"),
            F.lit(False)))
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    order = ["conv_id", "turn", "role", "text", "nth"]
    rows = (rows.repartition("conv_id").withColumn("nth", F.row_number().over(alike))
            .sortWithinPartitions(*order))

    schema = T.StructType([
        T.StructField("conv_id", turns.schema["conv_id"].dataType),
        *(T.StructField(name, T.LongType()) for name in COUNTS),
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv_id, turn, role, text, real, nth in zip(*(
                    batch.column(c).to_pylist() for c in (
                        "conv_id", "turn", "role", "text", "real", "nth"))):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Repair(conv_id)
                if real:
                    current.add(turn, role, text, nth > 1)
            if done:
                yield _batch(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if current is not None:
            yield _batch([current.result()], kind)

    return rows.mapInArrow(repair, schema)


def _batch(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * len(COUNTS), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows), types)],
        ["conv_id", *COUNTS, "audit", "repaired_sha256"])
