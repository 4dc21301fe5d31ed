"""Conversation repair against an exhaustive search for the cheapest edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from adcast.llm.conversations import audit_conversations, backward, repaired_digests, repaired_turns, stitch, trace

SCHEMA = "conv_id long, turn long, role string, text string, kind string"
WHITE = " \t\n\v\f\r"
NAMES = {"u": "user", "a": "assistant"}


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        body = text.strip(WHITE)
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def cheapest(turns):
    """Lowest cost and least audit by trying every edit at every place."""
    faults = faults_of(turns)

    @lru_cache(None)
    def best(i, last, inserted=0):
        after, options = "a" if last == "u" else "u", []
        if i == len(turns) and last in ("", "a"):
            options.append((0, ""))
        if inserted < 3:
            options.append(("I", 5, best(i, after, inserted + 1)))
        if i < len(turns):
            options.append(("D", 2, best(i + 1, last)))
            if faults[i] not in ("blank", "duplicate"):
                cut_off, initial = 5 * (faults[i] == "truncated"), turns[i][1][:1]
                options.append(("R", 1 + cut_off, best(i + 1, after)))
                if initial == after or (initial, last) == ("s", ""):
                    options.append(("K", cut_off, best(i + 1, initial)))
        return min([o if len(o) == 2 else (o[1] + o[2][0], o[0] + o[2][1]) for o in options], default=(10**6, ""))
    return best(0, "")


def expected(rows):
    turns = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    cost, audit = cheapest(turns)
    faults, initials = faults_of(turns), [r[:1] for _, r, _ in turns]
    numbers = [t for t, _, _ in turns if t is not None]
    last, lines, left = "", [], iter(turns)
    for edit in audit:
        after = "a" if last == "u" else "u"
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit != "D":
            last = role[0] if edit == "K" else after
            lines.append((edit, role if edit == "K" else NAMES[after], text))
    return {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), "cost": cost, "audit": audit}, lines


def conversations():
    pick = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t\n", None, "Yes. \v", "Ünd "]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    made = {i: [(pick.choice([None, *range(8)]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Turn {pick.random()}.")
                for _ in range(pick.choice([1, 3, 8, 20]))] for i in range(60)}
    made[None] = [(1, "user", "Without an id."), (2, "assistant", "Yes.")]
    made[100] = [(5, "user", "The same turn again.")] * 40
    made[101] = [(i, "tool", f"Result {i}.") for i in range(50)]
    made[102] = [(i, "user" if i % 2 else "assistant", "All blank? No."[: 14 * (i == 20)]) for i in range(40)]
    return made


@pytest.mark.parametrize("chunk_bits", [0, 2, 12])
def test_repairs_equal_exhaustive_search(spark, chunk_bits):
    made = conversations()
    turns = spark.createDataFrame([(c, *row, "x") for c, rows in made.items() for row in rows], SCHEMA).repartition(3)
    audits = audit_conversations(turns, chunk_bits=chunk_bits)
    digests = {r.conv_id: r.repaired_sha256 for r in repaired_digests(turns, audits).collect()}
    lines = {c: [] for c in made}
    for r in repaired_turns(turns, audits).orderBy("conv_id", "place").collect():
        assert r.place == len(lines[r.conv_id])
        lines[r.conv_id].append((r.edit, r.role, r.text))
    found = {r.conv_id: r.asDict() for r in audits.collect()}
    assert found.keys() == made.keys() == digests.keys()
    for c, rows in made.items():
        values, repaired = expected(rows)
        assert found[c] == {"conv_id": c, **values}
        assert lines[c] == repaired
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in repaired).encode()).hexdigest()


def test_no_turns(spark):
    turns = spark.createDataFrame([], SCHEMA)
    audits = audit_conversations(turns)
    assert audits.count() == repaired_turns(turns, audits).count() == repaired_digests(turns, audits).count() == 0


@pytest.mark.parametrize("kinds", [12, 4, 1])
def test_stitched_chunks_equal_one_run(kinds):
    """Also where all turns are of a kind whose costs never forget the start."""
    pick = random.Random(kinds)
    turns = bytes(12 - kinds + pick.randrange(kinds) if kinds < 12 else pick.randrange(12) for _ in range(3000))
    chunks = [turns[i:i + 70] for i in range(0, len(turns), 70)]
    assert stitch([(c, backward(c)) for c in chunks]) == trace(turns, backward(turns))
    tools = bytes([3]) * 1001
    assert stitch([(tools[i:i + 10], backward(tools[i:i + 10])) for i in range(0, 1001, 10)]) == trace(tools, backward(tools))
