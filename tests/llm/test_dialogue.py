"""Conversation repair against a search through every possible edit.  All conversations are made up for the test."""

import random
import re
from hashlib import sha256

import pytest

from marquee.llm import dialogue

TEXTS = ["Yes.", "No", "", "Why?", "Go!", "Wait", "\t ", "Fine. "]


def faults(rows):
    seen = []
    for role, text in rows:
        body = text.rstrip(" \t\n\x0b\x0c\r")
        yield "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.append((role, text))


def every_repair(rows, found, added=0):
    """Cost, edits and result of each sequence of edits, with at most three added turns in a row."""
    if added < 3:
        for role in ("user", "assistant"):
            for cost, edits, lines in every_repair(rows, found, added + 1) if added < 1 or rows else []:
                yield cost + 3, "I" + edits, [f"{role}:", *lines]
    if not rows:
        yield 0, "", []
        return
    (role, text), fault = rows[0], found[0]
    rest = list(every_repair(rows[1:], found[1:]))
    yield from ((cost + 4, "D" + edits, lines) for cost, edits, lines in rest)
    if fault not in ("blank", "duplicate"):
        extra = 3 if fault else 0
        for edit, price, name in (("K", 0, role), ("R", 3, "user"), ("R", 3, "assistant")):
            yield from ((cost + price + extra, edit + edits, [f"{name}:{text}", *lines]) for cost, edits, lines in rest)


def cheapest(rows):
    legal = (r for r in every_repair(rows, list(faults(rows))) if re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in r[2])))
    return min(legal, key=lambda r: r[:2])


@pytest.mark.parametrize("block", [1, 2, 256])
def test_lightest_repair_equals_brute_force(block, monkeypatch):
    monkeypatch.setattr(dialogue, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(60):
        rows = [(rng.choice(["user", "user", "assistant", "system", "tool"]), rng.choice(TEXTS)) for _ in range(rng.randrange(4))]
        given = iter([(role[:1], fault) for (role, _), fault in zip(rows, faults(rows))])
        assert dialogue.lightest_repair(given) == cheapest(rows)[:2]


def test_report(spark):
    rng = random.Random(1)
    talks = {i: [(rng.choice(["user", "assistant", "system"]), rng.choice(TEXTS)) for _ in range(rng.randrange(1, 4))] for i in range(20)}
    rows = [(i, 2 * k, role, text, "x") for i, talk in talks.items() for k, (role, text) in enumerate(talk)]
    odd = [(None, None, None, None, "x"), (None, 3, "user", "Yes.", "x"), (None, 3, "user", "Yes.", "x")]
    found = dialogue.repair_report(spark.createDataFrame(rows + odd, "conv_id long, turn int, role string, text string, place string"))
    found = {r.conv_id: r for r in found.collect()}
    talks[None] = [(" ", " "), ("user", "Yes."), ("user", "Yes.")]
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        cost, edits, lines = cheapest(talk)
        r, kinds = found[i], list(faults(talk))
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, edits, sha256("\n".join(lines).encode()).hexdigest())
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(kinds.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == (0 if i is None else len(talk) - 1)
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert dialogue.repair_report(empty).count() == 0
