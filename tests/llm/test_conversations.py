"""Repaired conversations against the cheapest of all edit sequences."""

import hashlib
import random
import re
from functools import lru_cache

from isospark.llm.conversations import repair_conversations, report_repairs

PAIRS = re.compile("(s?(ua)+)?")
LEGAL = {"su", "ua", "au"}


def plain_faults(rows):
    seen = set()
    for _, role, text in rows:
        words = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield fault


def plain_repair(rows, faults):
    """Cost, edits and roles of the best repair, by trying every edit at every row with up to two insertions between."""
    @lru_cache(None)
    def best(i, done, inserted):
        options = []
        if i == len(rows) and PAIRS.fullmatch(done):
            options.append((0, "", ()))

        def add(cost, edit, i, initial, role, inserted=0):
            grown = done + initial
            # What matters of the roles so far is the first and the last few.
            if re.fullmatch("s?(ua)*u?", grown):
                rest = best(i, grown if len(grown) < 4 else grown[:-2], inserted)
                if rest:
                    options.append((cost + rest[0], edit + rest[1], (role, *rest[2])))

        if inserted < 2:
            add(3, "I", i, "u", ("user", ""), inserted + 1)
            add(3, "I", i, "a", ("assistant", ""), inserted + 1)
        if i < len(rows):
            _, role, text = rows[i]
            add(4, "D", i + 1, "", None)
            if faults[i] in (None, "truncated"):
                more = 3 * (faults[i] == "truncated")
                add(3 + more, "R", i + 1, "u", ("user", text))
                add(3 + more, "R", i + 1, "a", ("assistant", text))
                if role:
                    add(more, "K", i + 1, role[0], (role, text))
        return min(options, key=lambda o: o[:2]) if options else None

    return best(0, "", 0)


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    rng = random.Random(5)
    # Made-up turns with odd roles, blanks, repeats and missing endings.
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!  ", "well", " \t", "", None, "Why?", "a.b"]
    talks = {c: [(t, rng.choice(roles), rng.choice(texts)) for t in range(rng.randint(1, 7))] for c in range(150)}
    talks[150] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(40)]
    talks[151] = [(None, "user", "First."), (3, "assistant", "Second."), (9, "user", None)]
    talks[None] = [(0, "assistant", "Alone.")]
    flat = [(c, *r, "x") for c, rows in talks.items() for r in rows]
    rng.shuffle(flat)
    turns = spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, edit string")
    found = {r.conv_id: r for r in report_repairs(repair_conversations(turns)).collect()}
    assert len(found) == len(talks)
    for c, rows in talks.items():
        faults = list(plain_faults(rows))
        cost, audit, kept = plain_repair(rows, tuple(faults))
        initials = [(role or "")[:1] for _, role, _ in rows]
        lines = "\n".join(f"{k[0]}:{k[1]}" for k in kept if k)
        numbers = {t for t, _, _ in rows if t is not None}
        assert found[c].asDict() == {
            "conv_id": c, "gaps": max(numbers) - min(numbers) + 1 - len(numbers), "cost": cost, "audit": audit,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])),
            "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest()}, (rows, found[c])


def test_rows_of_a_repair(spark):
    # A made-up talk that lacks the first question.
    turns = spark.createDataFrame([("a", 1, "assistant", "Hello."), ("a", 2, "user", " ")], "talk string, at int, who string, said string")
    edits = repair_conversations(turns, "talk", "at", "who", "said").collect()
    assert [tuple(e) for e in edits] == [
        ("a", "insert", None, None, "user", "", None, 3),
        ("a", "keep", 1, "assistant", "assistant", "Hello.", None, 0),
        ("a", "delete", 2, "user", "user", " ", "blank", 4)]


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(repair_conversations(turns)).collect() == []
