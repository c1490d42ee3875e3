"""Repair of conversations against a search through all edits."""

import hashlib
import heapq
import random
import re

import pytest

from rillflow.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Least cost, audit and repaired turns: all edits are tried, cheapest and smallest first."""
    faults = faults_of(rows)
    heap, seen = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in out)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, out
        state = (at, len(roles) if len(roles) < 1 else roles[-1])
        if (state, audit) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((state, audit))
        for role in ("user", "assistant"):
            if cost < 60:
                heapq.heappush(heap, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                more = 3 * (faults[at] == "truncated")
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, (*out, (new, text))))


def expected(rows):
    faults = faults_of(rows)
    cost, audit, out = cheapest(rows)
    initials = [role[:1] or "-" for role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() if out else None
    return (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up(rng, n):
    """Invented chat turns, many of them out of order, empty, cut short or said twice."""
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "Why", " ", "", f"So {rng.random()}? \n"])) for _ in range(n)]


@pytest.mark.parametrize("piece_bits", [14, 1])
def test_equals_a_search_through_all_edits(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(conversations, "PIECE_BITS", piece_bits)
    rng = random.Random(6)
    talks = {i: made_up(rng, rng.randrange(1, 7)) for i in range(150)}
    rows = [(i or None, turn * 2, role or None, text or None) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    report, repaired = conversations.repaired_conversations(spark.createDataFrame(rows, SCHEMA))
    digests = {r.conv_id: r.sha256 for r in conversations.conversation_digests(repaired).collect()}
    found = {r.conv_id: (*r[2:], digests.get(r.conv_id)) for r in report.collect()}
    assert found == {i or None: expected(talk) for i, talk in talks.items()}
    assert {r.conv_id: r.gaps for r in report.collect()} == {i or None: len(talk) - 1 for i, talk in talks.items()}


def test_long_conversations_have_the_least_cost():
    rng = random.Random(2)
    letters = ["".join(rng.choices(conversations.LETTERS, k=n)) for n in (1, 2, 900)]
    for word in letters:
        found = conversations.repaired_run([word], None, 0, None)
        assert len(found["audit"].replace("I", "")) == len(word)
        assert len(found["turns"]) == len(found["audit"].replace("D", ""))
        assert found["cost"] == conversations.backward([conversations.moves_of(x) for x in word], conversations.END_COSTS)[0]


def test_missing_numbers_come_first_and_equal_rows_are_duplicates(spark):
    # Made-up turns.
    rows = [(1, 0, "assistant", "Hello."), (1, None, "user", "Hi."), (1, 0, "assistant", "Hello."), (2, None, "user", "Hm"), (2, None, "user", "Hm")]
    report, repaired = conversations.repaired_conversations(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.gaps, r.duplicate, r.audit) for r in report.collect()}
    assert found == {1: (0, 1, "KKD"), 2: (0, 1, "DD")}
    assert [(r.role, r.text) for r in repaired.orderBy("run", "place").collect()] == [("user", "Hi."), ("assistant", "Hello.")]


def test_empty_table(spark):
    report, repaired = conversations.repaired_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversations.conversation_digests(repaired).count() == 0
