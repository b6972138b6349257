"""Conversation repair against trying all edits."""

import hashlib
import itertools
import random
import re

import pytest

from tablekit.llm.repair import Repair, repair_report

SPACE = " \t\n\v\f\r"


def cheapest(turns):
    """The cheapest edits, first in ASCII order, of ``(initial, must_go, cut_off)`` by trying all sequences."""
    found = {("", ""): 0}  # roles so far, edits so far

    def insert():
        for (roles, edits), cost in list(found.items()):
            for _ in range(3):
                role = "a" if roles[-1:] == "u" else "u"
                roles, edits, cost = roles + role, edits + "I", cost + 5
                found[roles, edits] = min(cost, found.get((roles, edits), cost))

    insert()
    for initial, must_go, cut_off in turns:
        before, found = found, {}
        for (roles, edits), cost in before.items():
            options = [(roles, "D", 2)]
            if not must_go:
                options += [(roles + initial, "K", 5 * cut_off), (roles + "u", "R", 1 + 5 * cut_off), (roles + "a", "R", 1 + 5 * cut_off)]
            for r, e, c in options:
                if re.fullmatch("s?(ua)*u?", r):
                    key = r, edits + e
                    found[key] = min(cost + c, found.get(key, cost + c))
        insert()
    done = [(cost, edits) for (roles, edits), cost in found.items() if re.fullmatch("(s?(ua)+)?", roles)]
    return min(done)


def repaired(turns):
    repair = Repair()
    letters = b"".join([repair.add(*turn) for turn in turns] + [repair.finish()])
    return repair.best[""][0], letters.decode().replace("J", "K")


def test_cheapest_edits_of_short_conversations():
    kinds = list(itertools.product(["s", "u", "a", " ", "x"], [False], [False, True])) + [("u", True, False)]
    for n in range(3):
        for turns in itertools.product(kinds, repeat=n):
            assert repaired(turns) == cheapest(turns), turns
    rng = random.Random(2)
    for _ in range(150):
        turns = rng.choices(kinds, weights=rng.choices([1, 5], k=len(kinds)), k=rng.randint(3, 5))
        assert repaired(turns) == cheapest(turns), turns


@pytest.mark.parametrize("kinds", [["u", "a"], ["s"], ["x", "u"], ["", "a", "u"]])
def test_decided_edits_do_not_pile_up(kinds):
    repair, out, rng = Repair(), 0, random.Random(1)
    for _ in range(20_000):
        out += len(repair.add(rng.choice(kinds), rng.random() < 0.1, rng.random() < 0.1))
        runs = {id(run): run for _, edits in repair.best.values() for run in edits.line()}
        assert len(runs) <= 7
    assert sum(len(run.letters) for run in runs.values()) <= 40_000
    assert len(kinds) == 1 or out > 19_000


def report(rows):
    """The plain version of the whole report for one conversation; ``rows`` are its ``(turn, role, text)``."""
    rows = sorted(((t, r or " ", " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    initials = [r[:1] for _, r, _ in rows]
    cost, audit = repaired([(i, f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)])
    numbers, lines, at, last = {t for t, _, _ in rows if t is not None}, [], iter(rows), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(at)
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "user" else "user"
        last = role
        lines.append(f"{role}:{text}")
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_report(spark):
    rng = random.Random(9)
    # Made-up conversations with nulls, repeated rows, gaps and one long text.
    texts = ["Hello there.", "What now?", "Cut of", "", " \t", None, "Yes!", "Ä ö.", "x" * 100_000 + "."]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "user", "assistant", "system", None]), rng.choice(texts))
            for conv in [None, *range(40)] for _ in range(rng.randint(1, 12))]
    table = spark.createDataFrame([(*r, 0) for r in rows + rows[:3]], "conv_id long, turn long, role string, text string, position int")
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table.repartition(5)).collect()}
    want = {conv: report([r[1:] for r in rows + rows[:3] if r[0] == conv]) for conv in {r[0] for r in rows}}
    assert found == want
    assert repair_report(table.filter("false")).count() == 0
