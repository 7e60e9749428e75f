"""Conversation repair against a search through all edits, on made-up turns."""

import hashlib
import heapq
import random

import pytest

from areastats.llm.repair import repair, turn_digests

ALLOWED = {("", "u"), ("", "s"), ("s", "u"), ("u", "a"), ("a", "u")}


def faults_of(rows):
    seen, found = set(), []
    for role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows, faults):
    """The least (cost, audit) and its turns, by trying edits in the order of cost and audit."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, turns = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            return cost, audit, turns
        for role in ("user", "assistant"):
            if (last, role[0]) in ALLOWED:
                heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], (*turns, f"{role}:")))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, turns))
            if faults[at] in ("", "truncated"):
                extra = 3 * (faults[at] == "truncated")
                for name, more, edit in ((role, 0, "K"), ("user", 3, "R"), ("assistant", 3, "R")):
                    if (last, name[:1]) in ALLOWED:
                        heapq.heappush(queue, (cost + more + extra, audit + edit, at + 1, name[:1], (*turns, f"{name}:{text}")))


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    numbers = {t for t, *_ in rows if t is not None}
    rows = [r[1:] for r in rows]
    faults = faults_of(rows)
    cost, audit, turns = cheapest(rows, faults)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(turns).encode()).hexdigest() if turns else None


@pytest.mark.parametrize("chunk_bits", [1, 12])
def test_repairs_equal_a_search_through_all_edits(spark, chunk_bits):
    rng = random.Random(chunk_bits)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, "Fine. ", "é.", "done\n"] + [f"Text {i}." for i in range(60)]
    roles = ["user", "assistant"] * 6 + ["system", "tool", None, ""]
    made = {conv: [(rng.choice([i, i, i + 1, None]), rng.choice(roles), rng.choice(texts)) for i in range(rng.choice([1, 2, 5, 9, 60]))] for conv in range(60)}
    made[60] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(300)]
    rows = [(text, conv, *rest, "x") for conv, turns in made.items() for *rest, text in turns]
    df = spark.createDataFrame(rows + [("Left out.", None, 1, "user", "x")], "text string, conv_id long, turn long, role string, place string")
    found = repair(df.repartition(7), chunk_bits)
    digests = {r.conv_id: r.sha256 for r in turn_digests(found.turns).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in found.conversations.collect()}
    assert got == {conv: expected(turns) for conv, turns in made.items()}


def test_empty_table(spark):
    found = repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert found.conversations.collect() == found.turns.collect() == turn_digests(found.turns).collect() == []
