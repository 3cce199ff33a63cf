"""Repair conversations whose turns break the order of roles, at the least cost of edits.

A sound conversation is an optional system turn and then pairs of a user and an assistant turn, or nothing
at all. A generalised LR parser reads the turns. Its stacks share their lower parts, every turn may also be
deleted, given another role or preceded by an inserted turn, and of stacks with equal tops only the one with
the smallest (cost, audit) goes on. The audit names the edits by their initials: K(eep), R(erole), D(elete)
and I(nsert).

Turns are dealt out in their order over all conversations and read in segments of bounded length. A segment
is parsed from every stack top that may stand before it, and segments are then chained, so a conversation of
any length is spread over tasks. Of a whole conversation, only its audit ends up in one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from contentmill.llm.components import stored

#: A segment ends after so many turns (identical ones count once) or characters.
SEGMENT, SEGMENT_CHARS = 2000, 1 << 22
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
#: Initials of roles that may follow each other.
ORDERS = ("su", "ua", "au")
WHITE_SPACE = " \t\n\x0b\f\r"

# The parser of: conversation = [s] [pairs], pairs = [pairs] u a. Reading a role goes to a new state. A state
# in COMPLETE ends a pair, whose states leave the stack and make way for the one that PAIRS names.
SHIFT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
COMPLETE, PAIRS, ACCEPTED = {3: 2, 6: 3}, {0: 4, 1: 4}, (0, 4)

_FAULTS = ("blank", "duplicate", "truncated")
_SEGMENTS = """part int, seq int, turns bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    distinct_turns bigint, low bigint, high bigint, first_role string, last_role string,
    moves array<struct<entry: int, top: int, cost: bigint, audit: string>>,
    rows array<struct<role: string, text: string, copies: bigint>>"""
_CHOSEN = """part int, seq int, entry int, edits string, turns bigint, gaps bigint, blank bigint, duplicate bigint,
    truncated bigint, illegal bigint, cost bigint, audit string"""


def push(stack: tuple, role: str) -> tuple | None:
    """The stack (state, stack below) after reading a role, or None if the grammar has no such turn there."""
    state = SHIFT[stack[0]].get(role)
    if state is None:
        return None
    stack = (state, stack)
    if state in COMPLETE:
        for _ in range(COMPLETE[state]):
            stack = stack[1]
        stack = (PAIRS[stack[0]], stack)
    return stack


def _stack(top: int) -> tuple:
    """A stack with this top; what lies deeper makes no difference to the edits."""
    start = (0, None)
    return {0: start, 1: (1, start), 2: (2, start), 4: (4, start), 5: (5, (4, start))}[top]


def _offer(tops: dict, stack: tuple, cost: int, audit: str) -> bool:
    """Keep the better of two stacks with equal tops."""
    known = tops.get(stack[0])
    if known and known[:2] <= (cost, audit):
        return False
    tops[stack[0]] = (cost, audit, stack)
    return True


def with_insertions(tops: dict) -> dict:
    """The stacks, and those that inserted turns lead to."""
    tops, todo = dict(tops), list(tops.values())
    while todo:
        cost, audit, stack = todo.pop()
        for role in ROLES:
            onward = push(stack, role)
            if onward and _offer(tops, onward, cost + INSERT, audit + "I"):
                todo.append(tops[onward[0]])
    return tops


def read_turn(tops: dict, role: str, removed: bool, truncated: bool) -> dict:
    """The stacks after one more turn."""
    after: dict = {}
    extra = TRUNCATED if truncated else 0
    for cost, audit, stack in with_insertions(tops).values():
        _offer(after, stack, cost + DELETE, audit + "D")
        if removed:
            continue
        for new in {role[:1], *ROLES}:
            onward = push(stack, new)
            if onward:
                edit, price = ("K", 0) if new == role[:1] else ("R", REROLE)
                _offer(after, onward, cost + price + extra, audit + edit)
    return after


def finish(tops: dict) -> tuple[int, str]:
    """Cost and audit of the best stack that ends a sound conversation."""
    return min((c, a) for top, (c, a, _) in with_insertions(tops).items() if top in ACCEPTED)


def repaired(entry: int, edits: str, rows: list[dict]) -> list[dict]:
    """The turns that a segment keeps, with their edits, when it is entered with this stack top."""
    stack, out = _stack(entry), []
    turns = ((r["role"], r["text"]) for r in rows for _ in range(r["copies"]))
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[r] for r in ROLES if push(stack, r))
        stack = push(stack, role[:1])
        out.append({"edit": edit, "role": role, "text": text})
    return out


def _parse(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[dict]:
    """Segments of the sorted turns of one task."""
    rows = (r for b in batches for r in b.to_pylist())
    for number, (conv, turns) in enumerate(groupby(rows, lambda r: r["conv_id"])):
        for seq, part in enumerate(_pieces(turns, length)):
            # What stands before a segment is known only where its conversation begins in this task.
            entries = (0, 1, 2, 4, 5) if number == 0 or seq else (0,)
            yield {"conv_id": conv, "part": part[0]["part"], "seq": seq, **_segment(part, entries)}


def _pieces(turns: Iterator[dict], length: int) -> Iterator[list[dict]]:
    piece, size = [], 0
    for row in turns:
        piece.append(row)
        size += len(row["text"])
        if len(piece) == length or size > SEGMENT_CHARS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


def _segment(rows: list[dict], entries: tuple[int, ...]) -> dict:
    """Faults of some consecutive turns, and the best edits from each entry to each stack top behind them."""
    faults = dict.fromkeys(_FAULTS, 0)
    tops = {e: {e: (0, "", _stack(e))} for e in entries}
    for r in rows:
        fault, further = r["fault"], r["copies"] - 1
        if fault:
            faults[fault] += 1
        faults["blank" if fault == "blank" else "duplicate"] += further
        for e in entries:
            after = read_turn(tops[e], r["role"], fault in ("blank", "duplicate"), fault == "truncated")
            tops[e] = {t: (c + DELETE * further, a + "D" * further, stack) for t, (c, a, stack) in after.items()}
    initials, numbers = [r["role"][:1] for r in rows], [r["turn"] for r in rows if r["turn"] is not None]
    return faults | {
        "turns": sum(r["copies"] for r in rows),
        # Copies follow each other, and no role may follow itself.
        "illegal": sum(r["copies"] - 1 for r in rows) + sum(a + b not in ORDERS for a, b in pairwise(initials)),
        "distinct_turns": len(set(numbers)), "low": min(numbers, default=None), "high": max(numbers, default=None),
        "first_role": initials[0], "last_role": initials[-1],
        "moves": [{"entry": e, "top": t, "cost": c, "audit": a} for e in entries for t, (c, a, _) in tops[e].items()],
        "rows": [{"role": r["role"], "text": r["text"], "copies": r["copies"]} for r in rows],
    }


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chain the segments of each conversation: the edits of each, and with the last one the whole result."""
    rows = (r for b in batches for r in b.to_pylist())
    for conv, segments in groupby(rows, lambda r: r["conv_id"]):
        tops, seen, before = {0: (0, "", ())}, [], None
        total = dict.fromkeys(("turns", *_FAULTS, "illegal", "distinct_turns"), 0)
        for s in segments:
            after: dict = {}
            for m in s["moves"]:
                if m["entry"] in tops:
                    cost, audit, path = tops[m["entry"]]
                    new = (cost + m["cost"], audit + m["audit"], (path, m["entry"], m["audit"]))
                    after[m["top"]] = min(after.get(m["top"], new), new, key=lambda x: x[:2])
            tops = after
            for name in total:
                total[name] += s[name]
            if before:
                total["illegal"] += before["last_role"] + s["first_role"] not in ORDERS
                total["distinct_turns"] -= s["low"] is not None and before["high"] == s["low"]
            seen.append((s["part"], s["seq"], s["low"], s["high"]))
            before = s
        ends = [(*finish({t: (c, a, _stack(t))}), len(a), path) for t, (c, a, path) in tops.items()]
        cost, audit, length, path = min(ends, key=lambda e: e[:2])
        numbers = [n for *_, low, high in seen if low is not None for n in (low, high)]
        gaps = numbers[-1] - numbers[0] + 1 - total["distinct_turns"] if numbers else 0
        result = total | {"gaps": gaps, "cost": cost, "audit": audit}
        added = audit[length:]  # turns inserted at the end
        for part, seq, *_ in reversed(seen):
            path, entry, edits = path
            yield {"conv_id": conv, "part": part, "seq": seq, "entry": entry, "edits": edits + added, **result}
            result, added = {}, ""


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for b in batches:
        for r in b.to_pylist():
            yield r | {"kept": repaired(r["entry"], r["edits"], r["rows"])}


def _mapped(frame: DataFrame, step, columns: str) -> DataFrame:
    """Rows that step makes of the frame's batches: conv_id and these columns."""
    schema = T.StructType([frame.schema["conv_id"], *T.StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, size = [], 0
        for row in step(batches):
            some.append(row)
            size += 100 + sum(len(r["text"]) for r in row.get("rows") or ())
            if size > SEGMENT_CHARS:
                yield pa.RecordBatch.from_pylist(some, arrow)
                some, size = [], 0
        yield pa.RecordBatch.from_pylist(some, arrow)

    return frame.mapInArrow(run, schema)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct turns with their number of copies and the first copy's fault."""
    text = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = turns.select("conv_id", F.col("turn").cast("bigint"), text("role"), text("text"))
    key = F.unhex(F.md5(F.concat(F.char_length("role"), F.lit(":"), "role", "text")))
    # Only texts that come back in a later turn have to be looked up.
    again = rows.groupBy(F.col("conv_id").alias("_conv"), key.alias("_key")).agg(
        F.min(F.struct("turn")).alias("_first"), F.max(F.struct("turn")).alias("_last")).where("_first != _last")
    distinct = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    joined = distinct.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (key == F.col("_key")), "left")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(end == "", "blank").when(F.struct("turn") > F.col("_first"), "duplicate")
             .when(~F.right(end, F.lit(1)).isin(*".!?"), "truncated"))
    return joined.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def repair(turns: DataFrame, segment: int = SEGMENT) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the repaired turns.

    Reads conv_id, turn, role and text; other columns are ignored. Turns come in the order of turn (nulls
    first), then role and text. A null role or text counts as one space, and rows without conv_id form one
    conversation. A turn is blank (white space only), else duplicate (role and text came before), else
    truncated (does not end in . ! or ?), or has no fault. Blank and duplicate turns have to go.

    The first frame has a row per conversation: conv_id, turns, gaps (numbers missing between its lowest and
    highest turn), blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost and audit. The second has its kept turns in pieces: conv_id, piece and kept, an array of edit, role
    and text. Both are empty for an empty table.
    """
    order = ["conv_id", "turn", "role", "text"]
    # A beginning of the text deals turns out in the same order as the whole text would.
    dealt = _with_faults(turns).repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(64)))
    dealt = dealt.sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    segments = stored(_mapped(dealt, partial(_parse, length=segment), _SEGMENTS), "segments")
    by_conversation = segments.drop("rows").repartition("conv_id").sortWithinPartitions("conv_id", "part", "seq")
    chosen = stored(_mapped(by_conversation, _choose, _CHOSEN), "edits")
    found = chosen.where("audit is not null").select(
        "conv_id", "turns", "gaps", *_FAULTS, "illegal", "cost", "audit")
    edits = chosen.select("part", "seq", F.col("conv_id").alias("_conv"), "entry", "edits")
    same = ["part", "seq"]
    parts = segments.select("conv_id", "part", "seq", "rows").join(
        edits, [segments[c] == edits[c] for c in same] + [segments["conv_id"].eqNullSafe(F.col("_conv"))])
    parts = parts.select("conv_id", F.struct(*[segments[c] for c in same]).alias("piece"), "entry", "edits", "rows")
    kept = _mapped(parts, _edit, "piece struct<part: int, seq: int>, kept array<struct<edit: string, role: string, text: string>>")
    return found, kept


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of every conversation, and the SHA-256 of its repaired turns as role:text lines."""
    found, kept = repair(turns)
    lines = F.transform("kept", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    pieces = kept.where("size(kept) > 0").select(F.col("conv_id").alias("_conv"), F.struct("piece", F.array_join(lines, "\n").alias("lines")).alias("p"))
    whole = pieces.groupBy("_conv").agg(F.array_join(F.array_sort(F.collect_list("p"))["lines"], "\n").alias("repaired"))
    joined = found.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv")), "left")
    digest = F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256")
    return joined.select("conv_id", "gaps", *_FAULTS, "illegal", "cost", "audit", digest)
