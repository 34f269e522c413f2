"""Conversation repair against a search over all edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from functools import lru_cache

import pytest

from draftwise.llm import conversation_repair as repair

DUE = {"": ("user", "u"), "s": ("user", "u"), "u": ("assistant", "a"), "a": ("user", "u")}
SCHEMA = "conv_id bigint, turn bigint, role string, text string, id string, marker int"


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        end = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else ""
        seen.add((role, text))
        out.append(fault)
    return out


def cheapest(turns):
    """The cheapest edits from every point on, found by trying all of them."""
    found = faults(turns)

    @lru_cache(maxsize=None)
    def rest(i, place, inserted):
        ways = [(0, "", ())] if i == len(turns) and place in ("", "a") else []
        role, after = DUE[place]

        def add(cost, letter, kept, way):
            if way:
                ways.append((cost + way[0], letter + way[1], kept + way[2]))

        if inserted < 3:
            add(3, "I", ((role, ""),), rest(i, after, inserted + 1))
        if i < len(turns):
            _, own, text = turns[i]
            add(4, "D", (), rest(i + 1, place, 0))
            if found[i] not in ("blank", "duplicate"):
                more = 3 if found[i] else 0
                add(3 + more, "R", ((role, text),), rest(i + 1, after, 0))
                if own[:1] == role[0]:
                    add(more, "K", ((own, text),), rest(i + 1, after, 0))
                elif place == "" and own[:1] == "s":
                    add(more, "K", ((own, text),), rest(i + 1, "s", 0))
        return min(ways, default=None)

    return rest(0, "", 0)


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    found, numbers = faults(turns), {t[0] for t in turns if t[0] is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    cost, audit, kept = cheapest(tuple(turns))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    text = "\n".join(f"{role}:{text}" for role, text in kept)
    counts = tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
    return (gaps, *counts, illegal, cost, audit), kept, hashlib.sha256(text.encode()).hexdigest()


def repaired(spark, conversations):
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    audits = repair.audit_conversations(table).checkpoint()
    turns = repair.repair_conversations(table, audits)
    return (
        {r[0]: tuple(r)[1:] for r in audits.collect()},
        {c: tuple((r.role, r.text) for r in sorted(turns.where(f"conv_id = {c}").collect(), key=lambda r: r.place)) for c in list(conversations)[:5]},
        {r.conv_id: r.sha256 for r in repair.conversation_digests(turns).collect()},
    )


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles = ["system", "user", "assistant", "tool", "", " "]
    texts = ["Yes.", "No!", "And then", " ", "", "Why? ", "ok\n", "a.b"]
    out = {}
    for c in range(300):
        turns = [(rng.choice([None, *range(9)]), rng.choice(roles[: rng.randrange(3, 7)]), rng.choice(texts)) for _ in range(rng.randrange(1, 12))]
        out[c] = turns + turns[:1] * rng.randrange(2)
    out[300] = [(i, "tool", f"call {i}.") for i in range(80)]
    out[301] = [(i, "user" if i % 2 else "assistant", f"{i}!") for i in range(101)]
    return out


def test_equals_a_search_over_all_edits(spark, conversations):
    audits, turns, digests = repaired(spark, conversations)
    nothing = hashlib.sha256(b"").hexdigest()
    for c, rows in conversations.items():
        want, kept, digest = expected(rows)
        assert audits[c] == want, c
        assert digests.get(c, nothing) == digest, c
        assert turns.get(c, kept) == kept, c


def test_long_conversations_write_their_pointers_down(tmp_path):
    pointers, repair_held = repair._Pointers(str(tmp_path / "new")), repair.HELD_POINTERS
    repair.HELD_POINTERS = 10
    try:
        for step in range(35):
            pointers.add(step)
        assert len(list((tmp_path / "new").iterdir())) == 3
        assert list(pointers.backwards()) == list(range(34, -1, -1))
        assert not list((tmp_path / "new").iterdir())
    finally:
        repair.HELD_POINTERS = repair_held


def test_missing_values_and_empty_table(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (1, None, None, "What?"), (1, 3, "user", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.blank, r.cost, r.audit) for r in repair.audit_conversations(table).collect()}
    assert got == {None: (0, 0, "KK"), 1: (1, 8, "DD")}
    empty = repair.audit_conversations(table.limit(0))
    assert empty.count() == 0 and repair.repair_conversations(table.limit(0), empty).count() == 0
