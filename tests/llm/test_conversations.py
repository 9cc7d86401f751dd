"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from workhours.llm import conversation_repair as cr

ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Fine.", "Is it?", "cut off", "  \t", "", None, "Long. " * 30, "Done! \n"]
SPACES = " \t\n\x0b\x0c\r"


def plain_repair(rows):
    """(counts, cost, audit, hash) of one conversation's (turn, role, text) rows by comparing whole edit strings."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACES)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
    moves = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @cache
    def best(i, state, inserts):
        options = []
        if i == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        if inserts < 2:
            for role in ("user", "assistant"):
                if (state, role[0]) in moves:
                    c, s, out = best(i, moves[state, role[0]], inserts + 1)
                    options.append((c + 2, "I" + s, (role + ":", *out)))
        if i < len(rows):
            _, role, text = rows[i]
            c, s, out = best(i + 1, state, 0)
            options.append((c + 3, "D" + s, out))
            if faults[i] not in ("blank", "duplicate"):
                for new, cost, letter in ((role, 0, "K"), ("user", 2, "R"), ("assistant", 2, "R")):
                    if (state, new[:1]) in moves:
                        c, s, out = best(i + 1, moves[state, new[:1]], 0)
                        options.append((c + cost + (faults[i] == "truncated"), letter + s, (f"{new}:{text}", *out)))
        return min(options, key=lambda o: o[:2]) if options else (10**9, "", ())

    cost, audit, out = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
SCHEMA = "conv_id long, turn long, role string, text string, row int, edits string"


def check(spark, rows):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = {r["conv_id"]: tuple(r[c] for c in COLUMNS) for r in cr.report(table).collect()}
    want = {c: plain_repair([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows if r[0] is not None}}
    assert got == want


def test_repairs_are_the_cheapest_and_first_by_initials(spark):
    rng = random.Random(5)
    rows = []
    for conv in range(150):
        for turn in range(rng.randrange(1, 9)):
            rows.append((conv, rng.choice([turn, turn, turn, None, 3]), rng.choice(ROLES[1:3] * 3 + ROLES), rng.choice(TEXTS[:2] * 3 + TEXTS) ))
    check(spark, rows + [(None, 1, "user", "No conversation.")])


def test_a_conversation_that_spans_many_ranges(spark):
    """One conversation holds nearly all rows, so that it is cut into ranges that are repaired apart."""
    rng = random.Random(7)
    long = [(1, t, rng.choice(ROLES[:3] + ROLES[1:3] * 3), f"{t} {rng.choice(['ends.', 'cut', 'ends?'])}") for t in range(160)]
    rows = long + [(0, 0, "user", "Hi.")] + [(2, t, "assistant", f"{t}.") for t in range(40)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert cr._in_order(table).where("conv_id = 1").select("part").distinct().count() > 3
        check(spark, rows)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_no_conversations(spark):
    assert cr.report(spark.createDataFrame([], SCHEMA)).count() == 0
