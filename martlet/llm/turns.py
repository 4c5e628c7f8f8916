"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation alternates between user and assistant, after a system
turn at most: its role initials match ``(s?(ua)+)?``. Each conversation is
aligned with the strings of that grammar by edit distance (Wagner and
Fischer). Shorter strings begin longer ones, so one table serves every
length. An incumbent cost bounds how far an alignment can leave the diagonal
(Ukkonen). Among equal costs, the audit that sorts first wins.

One byte for each turn is enough to find the edits. When they are applied,
the texts stream by in order, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import written

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
NEVER = 1 << 60

# Turns that are aligned together. Longer conversations are aligned part by part, from the end.
SEGMENT = 64

# The grammar: the role that comes next in each state, and the state after it.
GRAMMAR = {"paired": ("u", "asked"), "asked": ("a", "paired"), "opened": ("u", "asked"), "unopened": ("s", "opened")}

Plan = tuple[int, str]
# What it takes to end in each state: the missing turns are inserted.
END: dict[str, Plan] = {"paired": (0, ""), "asked": (INSERT, "I"), "opened": (2 * INSERT, "II"), "unopened": (NEVER, "")}

AUDITS = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                    ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def match(turn: str, role: str) -> Plan:
    """Keep a turn in a place of the grammar, or give it the role that it needs there."""
    extra = TRUNCATED if turn.isupper() else 0
    if turn.lower() == role:
        return extra, "K"
    return (NEVER if role == "s" else REROLE + extra), "R"


def aligned(turns: str, state: str, after: dict[str, Plan], incumbent: int = NEVER) -> Plan:
    """The cheapest edits of some turns from a state on, up to the incumbent cost, and the plan of what follows.

    A turn is the initial of its role, in upper case if its text is truncated.
    ``after`` has the plan of all later turns for each state.
    """
    n = len(turns)
    roles, states = [], [state]
    for _ in range(3 * n + 1):
        role, state = GRAMMAR[state]
        roles.append(role)
        states.append(state)
    straight = sum(match(t, r)[0] for t, r in zip(turns, roles)) + after[states[n]][0]
    incumbent = min(incumbent, straight, n * DELETE + after[states[0]][0])
    spare = incumbent - min(cost for cost, _ in after.values())
    if spare < 0:
        return NEVER, ""

    # Column d of row i stands for i turns used and i + d - most_deleted places filled.
    most_deleted, most_inserted = min(spare // DELETE, n), min(spare // INSERT, 2 * n)
    width = most_deleted + most_inserted + 1
    costs = [[NEVER] * (width + 1) for _ in range(n + 1)]
    for i in range(n, -1, -1):
        for d in range(width - 1, max(most_deleted - i, 0) - 1, -1):
            at = i + d - most_deleted
            if i == n:
                costs[i][d] = after[states[at]][0]
            else:
                deleted = costs[i + 1][d - 1] + DELETE if d else NEVER
                inserted = costs[i][d + 1] + INSERT if roles[at] != "s" else NEVER
                costs[i][d] = min(deleted, inserted, costs[i + 1][d] + match(turns[i], roles[at])[0])

    cost, i, d, audit = costs[0][most_deleted], 0, most_deleted, ""
    if cost >= NEVER:
        return NEVER, ""
    while i < n:
        # The letters of the edits differ, so the lowest one at each step leads to the audit that sorts first.
        at = i + d - most_deleted
        if d and costs[i + 1][d - 1] + DELETE == costs[i][d]:
            audit, i, d = audit + "D", i + 1, d - 1
        elif roles[at] != "s" and costs[i][d + 1] + INSERT == costs[i][d]:
            audit, d = audit + "I", d + 1
        else:
            audit, i = audit + match(turns[i], roles[at])[1], i + 1
    return cost, audit + after[states[n + d - most_deleted]][1]


@lru_cache(maxsize=10_000)
def cheapest_edits(turns: str) -> Plan:
    """Cost and audit of the cheapest repair; ``x`` marks turns that have to go."""
    kept, after = turns.replace("x", ""), END
    for start in range(len(kept) // SEGMENT * SEGMENT, -1, -SEGMENT):
        part = kept[start:start + SEGMENT]
        plans = {state: aligned(part, state, after) for state in ("paired", "asked", "opened")}
        # A system turn at the start only counts if it costs no more than doing without.
        after = plans | {"unopened": aligned(part, "unopened", after, plans["paired"][0])}
    cost, audit = min(after["paired"], after["unopened"])

    edits, rest = [], iter(turns)
    turn = next(rest, None)
    for edit in audit:
        while turn == "x":
            edits.append("D")
            turn = next(rest, None)
        edits.append(edit)
        if edit != "I":
            turn = next(rest, None)
    edits.extend("D" for _ in turns[len(edits) - edits.count("I"):])
    return cost + DELETE * turns.count("x"), "".join(edits)


def conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Sorted rows by conversation, whatever batches they come in."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, itemgetter(0))


def audited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Counts, cost and audit of each conversation, from number, role initial and fault of its turns."""
    for conv_id, turns in conversations(batches):
        codes, faults, illegal, before = bytearray(), dict.fromkeys(("blank", "duplicate", "truncated", None), 0), 0, None
        distinct, first, last = 0, None, None
        for _, number, initial, fault in turns:
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            faults[fault] += 1
            role = initial if initial in ("s", "u", "a") else "o"
            codes += (role if fault is None else role.upper() if fault == "truncated" else "x").encode()
            if number is not None and number != last:
                distinct, first, last = distinct + 1, number if first is None else first, number
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *cheapest_edits(codes.decode())


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The repaired turns of each conversation, whose first row holds its audit."""
    for conv_id, rows in conversations(batches):
        (_, _, _, audit), at, role = next(rows), 0, ""
        for edit in audit:
            _, found, text, _ = (conv_id, None, "", None) if edit == "I" else next(rows)
            if edit != "D":
                role = found if edit == "K" else "assistant" if role.startswith("u") else "user"
                yield conv_id, at, role, text, edit
                at += 1


def digested(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """A digest of the repaired turns of each conversation."""
    for conv_id, turns in conversations(batches):
        digest = hashlib.sha256()
        for _, at, role, text, _ in turns:
            digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def map_rows(df: DataFrame, compute: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], schema: pa.Schema,
             most_rows: int = 1000, most_chars: int = 8 << 20) -> DataFrame:
    """``mapInArrow`` with a function that yields single rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, chars = [], 0
        for row in compute(batches):
            ready.append(row)
            chars += sum(len(v) for v in row if isinstance(v, str))
            if len(ready) >= most_rows or chars >= most_chars:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)
                ready, chars = [], 0
        if ready:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*ready), schema)], schema=schema)

    return df.mapInArrow(run, ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema))


def numbered(turns: DataFrame) -> DataFrame:
    """The columns that count, nulls read as a space, and a digest of each text."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text")) \
        .withColumn("digest", F.sha2("text", 256))


def audit_turns(turns: DataFrame) -> DataFrame:
    """Per conversation: counts of its faults, and cost and audit of its cheapest repair.

    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    do not follow each other. A turn is blank, else a duplicate of an earlier
    one, else truncated if it does not end with a full stop, question or
    exclamation mark. ``audit`` has a letter for each edit in order: K(eep),
    R(erole) to user or assistant, D(elete) and I(nsert) an empty turn. Blank
    and duplicate turns are deleted; truncated ones cost as much as an insertion
    if they stay.

    Turns stand in order of ``turn`` (null first), then role and text digest.
    Null roles and texts count as a space; rows without ``conv_id`` are one
    conversation. Other columns are ignored.
    """
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn"))
    # Texts are judged where they are; only their digests travel.
    marks = (numbered(turns).select("conv_id", "turn", "role", "digest", fault.alias("fault")).withColumn("copy", copy)
             .withColumn("fault", F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe("blank"), "duplicate").otherwise(F.col("fault"))))
    ordered = marks.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", "copy")
    return map_rows(ordered.select("conv_id", "turn", F.substring("role", 1, 1), "fault"), audited, AUDITS)


def repair_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`audit_turns`, numbered from 0, each with its edit.

    Rows of a conversation stay together, in order.
    """
    heads = audits.select("conv_id", F.lit(0).alias("kind"), "audit")
    rows = heads.unionByName(numbered(turns).withColumn("kind", F.lit(1)), allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "digest")
    return map_rows(ordered.select("conv_id", "role", "text", "audit"), edited, REPAIRED)


def repair_digests(turns: DataFrame) -> DataFrame:
    """Per conversation: what :func:`audit_turns` found, and a digest of the repaired turns as ``role:text`` lines."""
    audits = written(audit_turns(turns), "turn-audits")
    digests = map_rows(repair_turns(turns, audits), digested, DIGESTS)
    found = audits.alias("a").join(digests.alias("d"), F.col("a.conv_id").eqNullSafe(F.col("d.conv_id")), "left")
    return found.select("a.*", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
