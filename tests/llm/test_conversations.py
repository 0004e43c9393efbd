"""Conversation repair against a search over all edits.  The turns are made up for the test."""

import heapq
import random

import pytest

from quadrat.llm import conversations

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def search(turns):
    """Least cost, then least audit, and the repaired turns; ``turns`` are (role, text, fault)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, tail, done = heapq.heappop(queue)
        if (i, tail) in seen:
            continue
        seen.add((i, tail))
        if i == len(turns) and tail in ("", "a"):
            return cost, audit, list(done)
        role, text, fault = turns[i] if i < len(turns) else ("", "", "end")
        if fault != "end":
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, tail, done))
        for c in FOLLOW[tail]:
            if c in NAMES:
                heapq.heappush(queue, (cost + 2, audit + "I", i, c, (*done, (NAMES[c], ""))))
            if fault in ("", "truncated"):
                more = cost + (fault == "truncated")
                if role[:1] == c:
                    heapq.heappush(queue, (more, audit + "K", i + 1, c, (*done, (role, text))))
                elif c in NAMES:
                    heapq.heappush(queue, (more + 2, audit + "R", i + 1, c, (*done, (NAMES[c], text))))


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        rest = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


@pytest.fixture(scope="module")
def talks():
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why? \n", "and then", " ", "", "\x1c", "Go on.\x0b", *[f"Line {k}." for k in range(30)]]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "User", " "]
    return {k: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for k in range(300)}


def test_audits_and_repairs(spark, talks):
    rows = [(k, 3 * i if i else None, role, text, "x") for k, own in talks.items() for i, (role, text) in enumerate(own)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(4)
    audits = conversations.audit_conversations(turns).checkpoint()
    found = {r.conv_id: r for r in audits.collect()}
    repaired = {}
    for r in conversations.repair_conversations(turns, audits).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == talks.keys()
    for k, own in talks.items():
        fault, r = faults(own), found[k]
        assert (r.cost, r.audit, repaired.get(k, [])) == search([(*t, f) for t, f in zip(own, fault)])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        assert r.gaps == max(0, 2 * (len(own) - 2))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))


def test_nulls_repeats_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(None, 1, "user", "Hi."), (None, 2, None, None), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 9, "assistant", "Ho.")]
    audits = conversations.audit_conversations(spark.createDataFrame(rows, schema))
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.cost, r.audit) for r in audits.collect()} == {
        None: (0, 1, 0, 5, "KDI"), 1: (7, 0, 1, 3, "KDK")}
    none = spark.createDataFrame([], schema)
    assert conversations.audit_conversations(none).isEmpty()
    assert conversations.repair_conversations(none, conversations.audit_conversations(none)).isEmpty()


def test_long_conversation_stays_within_its_band():
    turns = bytes([2, 3] * 1500 + [2, 2 | 8, 3])
    assert conversations.cheapest_repair(turns)[0] == 3
