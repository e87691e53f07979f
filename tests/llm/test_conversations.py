"""Conversation repair against trying all edits, on turns made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from dayloom.llm import conversations as C
from dayloom.llm.deduction import Deduction, lightest

SOUND, POSSIBLE = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")
SCHEMA = "conv_id long, turn long, role string, text string, nth string"


def test_lightest_derivation_with_two_premises():
    steps = [Deduction(("a", "x"), "b", 2, "1"), Deduction(("a",), "c", 1, "2"),
             Deduction(("c", "x"), "b", 1, "0"), Deduction(("b",), "goal", 0, "!")]
    assert lightest({"a": (0, ""), "x": (0, "")}, steps, ["goal"]) == {"goal": (2, "1!")}
    assert lightest({"a": (0, "")}, steps, ["goal"]) == {}


def in_order(rows: list[tuple]) -> list[tuple]:
    """Turns as the repair reads them: nulls as one space, sorted by number."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))


def plain(rows: list[tuple]) -> tuple:
    """Faults and cheapest repair of turns in order, by going through all short edits."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = re.findall(r"[^\x20\x09-\x0D]", text)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen
                      else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    paths: dict = {(): (0, "")}
    for i in range(len(rows) + 1):
        for _ in range(2):
            for out, (cost, audit) in list(paths.items()):
                for role in ("user", "assistant"):
                    offer(paths, (*out, (role, "")), cost + 2, audit + "I")
        if i == len(rows):
            break
        _, role, text = rows[i]
        after: dict = {}
        for out, (cost, audit) in paths.items():
            offer(after, out, cost + 3, audit + "D")
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                offer(after, (*out, (role, text)), cost + cut, audit + "K")
                for new in ("user", "assistant"):
                    offer(after, (*out, (new, text)), cost + 2 + cut, audit + "R")
        paths = {o: v for o, v in after.items()
                 if v[0] <= 3 * len(rows) and POSSIBLE.fullmatch("".join(r[:1] or "-" for r, _ in o))}
    (cost, audit), out = min((v, o) for o, v in paths.items()
                             if SOUND.fullmatch("".join(r[:1] or "-" for r, _ in o)))
    turns = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def offer(paths: dict, out: tuple, cost: int, audit: str) -> None:
    if out not in paths or (cost, audit) < paths[out]:
        paths[out] = cost, audit


def made_up(rng: np.random.Generator) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "No!", "and then", " \t", "", None, "Why? ", "é.", "Well"]
    return [(None if rng.random() < 0.1 else int(rng.integers(0, 9)),
             roles[rng.integers(len(roles))], texts[rng.integers(len(texts))])
            for _ in range(rng.integers(1, 6))]


@pytest.mark.parametrize("turns_a_step", [1, 2, 128])
def test_repairs_equal_trying_all_edits(monkeypatch, turns_a_step):
    monkeypatch.setattr(C, "STEP_TURNS", turns_a_step)
    rng = np.random.default_rng(turns_a_step)
    for rows in (in_order(made_up(rng)) for _ in range(200)):
        repair, seen = C.Repair(1), set()
        for turn, role, text in rows:
            repair.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        assert repair.result()[1:] == plain(rows), rows


def test_conversations_of_a_table(spark):
    rng = np.random.default_rng(9)
    talks = {i: made_up(rng) for i in range(100)}
    talks[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    turns = spark.createDataFrame([(i, *row, "n") for i, rows in talks.items() for row in rows],
                                  SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in [*talks, 999, 999]], "conv_id long")
    rows = C.repair_conversations(turns, ids).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows) == len(talks) + 1
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    for i, own in talks.items():
        assert found[i] == plain(in_order(own)), own


def test_a_long_conversation_is_not_held_as_a_whole():
    repair, longest = C.Repair(1), 0
    for i in range(20_000):
        role = "user" if i % 7 == 3 else ("user", "assistant")[i % 2]
        repair.add(i, role, f"Line {i}" + "." * (i % 5 > 0), False)
        longest = max(longest, len(repair.open))
    assert longest <= 3 * C.STEP_TURNS
    row = repair.result()
    assert len(row[7]) >= 20_000 and row[4] == 4_000


def test_no_turns_at_all(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert C.repair_conversations(empty).collect() == []
    assert C.repair_conversations(empty, empty).collect() == []
