"""Conversation repair against an exhaustive search over all edits of short conversations."""

import hashlib
import random
import re

import pytest

from martlet.llm import turns

GRAMMAR, BEGINNING = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def all_edits(codes: str, output: str = "", cost: int = 0, audit: str = "", inserted: int = 0):
    """Every way to edit turns, with up to two insertions in a row, that ends in a sound conversation."""
    if not BEGINNING.fullmatch(output):
        return
    if not codes and GRAMMAR.fullmatch(output):
        yield cost, audit
    if inserted < 2:
        for role in "ua":
            yield from all_edits(codes, output + role, cost + 5, audit + "I", inserted + 1)
    if codes:
        turn, rest = codes[0], codes[1:]
        yield from all_edits(rest, output, cost + 2, audit + "D")
        if turn != "x":
            truncated = 5 * turn.isupper()
            if turn.lower() != "o":
                yield from all_edits(rest, output + turn.lower(), cost + truncated, audit + "K")
            for role in "ua":
                yield from all_edits(rest, output + role, cost + truncated + 1, audit + "R")


@pytest.mark.parametrize("segment", [1, 2, 64])
def test_edits_are_the_cheapest_and_sort_first(monkeypatch, segment):
    monkeypatch.setattr(turns, "SEGMENT", segment)
    r = random.Random(segment)
    for codes in ("", "x", "s", "ua", "sua", "uaua", *("".join(r.choices("suaoxSUAO", k=r.randint(1, 5))) for _ in range(150))):
        assert turns.cheapest_edits.__wrapped__(codes) == min(all_edits(codes)), codes


def plain_repair(rows: list[tuple]) -> tuple:
    """Counts, cost, audit and digest of one conversation's (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).hexdigest()))
    codes, seen, counts = "", set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") else "o"
        codes += code if fault is None else code.upper() if fault == "truncated" else "x"
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    numbers = {t for t, *_ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    cost, audit = min(all_edits(codes))
    repaired, rest = [], iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)[1:]
        if edit != "D":
            repaired.append((role if edit == "K" else "assistant" if repaired and repaired[-1][0][0] == "u" else "user", text))
    lines = "\n".join(f"{role}:{text}" for role, text in repaired)
    return gaps, *counts.values(), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


def test_repaired_conversations(spark):
    # Made-up turns: blank, repeated, cut off, without a role, a number or an end.
    r = random.Random(3)
    texts = ["Hello there.", "Is it late?", "Cut off", "", " \n", None, "Yes!", "Done. \n", "Ünïcode ends。", "a" * 100_000 + "."]
    talks = {c: [(r.choice([None, *range(6)]), r.choice(["system", "user", "assistant", "user", "assistant", None, "tool"]), r.choice(texts))
                 for _ in range(r.randint(1, 5))] for c in [None, *range(40)]}
    rows = [(c, *row, 1) for c, talk in talks.items() for row in talk]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int").repartition(5)
    found = {row[0]: tuple(row)[1:] for row in turns.repair_digests(table).collect()}
    assert found == {c: plain_repair(talk) for c, talk in talks.items()}
    assert turns.repair_digests(table.limit(0)).count() == 0


def test_a_long_conversation_streams_by(spark):
    # Made-up turns: one conversation of many, with every tenth turn sent twice.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000) for _ in range(1 + (i % 10 == 0))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    audits = turns.audit_turns(table)
    assert audits.first()["cost"] == 2 * 500
    assert [(t["at"], t["text"]) for t in turns.repair_turns(table, audits).collect()] == [(i, f"Turn {i}.") for i in range(5000)]
