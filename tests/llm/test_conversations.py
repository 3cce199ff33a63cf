"""Conversation repair against a search through all edits, on small made-up conversations."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest

from contentmill.llm.conversations import repair, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost string"
SOUND = re.compile("(s?(ua)+)?")


def made_up_turns():
    """Invented chat turns with deliberate faults: blanks, repeats, cut-off ends, odd roles, ties and nulls."""
    rnd, rows = random.Random(3), []
    for conv in range(60):
        for i in range(rnd.randint(1, 4)):
            role = rnd.choice(["user", "user", "assistant", "assistant", "system", "tool", None])
            text = rnd.choice(["Yes.", "No!", "Why? ", "and then", " \n", "", None, f"Part {i}.", f"Part {i}"])
            rows.append((conv, rnd.choice([i, i, 2 * i, 0, None]), role, text))
    rows += [rows[0], rows[5], rows[5]]
    return [*rows, (None, 1, "user", "No id."), (None, 2, "assistant", "Nor here.")]


def by_search(rows):
    """The result of one conversation by trying all edits, with at most one turn inserted in each place."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, faults = set(), []
    for *_, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add((role, text))
    initials = [r[2][:1] for r in rows]
    best = None
    options = []
    for role, fault in zip(initials, faults, strict=True):
        keeps = [("K", role, 0), *(("R", r, 3) for r in "ua")] if fault in (None, "truncated") else []
        edits = [(a, r, c + 3 * (fault == "truncated")) for a, r, c in keeps] + [("D", "", 4)]
        options.append([(i + a, j + r, c + 3 * len(i)) for a, r, c in edits for i, j in [("", ""), ("I", "u"), ("I", "a")]])
    for way in product(*options, [("", "", 0), ("I", "u", 3), ("I", "a", 3)]):
        if SOUND.fullmatch("".join(w[1] for w in way)):
            found = (sum(w[2] for w in way), "".join(w[0] for w in way), "".join(w[1] for w in way))
            best = min(best or found, found)
    cost, audit, roles = best
    texts, roles, kept = iter(rows), iter(roles), []
    for edit in audit:
        row = None if edit == "I" else next(texts)
        if edit != "D":
            initial = next(roles)
            role = row[2] if edit == "K" else {"u": "user", "a": "assistant"}[initial]
            kept.append((edit, role, row[3] if row else ""))
    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (len(rows), gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), kept


@pytest.mark.parametrize("segment", [1, 2, 2000])
def test_cheapest_repair(spark, segment):
    rows, by_id = made_up_turns(), defaultdict(list)
    for conv, *turn in rows:
        by_id[conv].append(tuple(turn))
    expected = {conv: by_search(turns) for conv, turns in by_id.items()}
    found, kept = repair(spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(5), segment)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {c: e[0] for c, e in expected.items()}
    turns = defaultdict(list)
    for conv, _, piece in sorted(kept.collect(), key=lambda r: r["piece"]):
        turns[conv] += [tuple(t) for t in piece]
    assert dict(turns) == {c: e[1] for c, e in expected.items()}


def test_long_conversation_is_split(spark):
    # Invented turns: one conversation far longer than a segment, with a cut-off turn and a repeated one.
    texts = [f"Line {i}." for i in range(3000)]
    texts[1500], texts[2001] = "cut off", "Line 1."
    rows = [(1, i, ("user", "assistant")[i % 2], t, "", "") for i, t in enumerate(texts)]
    found, kept = repair(spark.createDataFrame(rows, SCHEMA), 100)
    row = found.first()
    assert (row["duplicate"], row["truncated"], row["cost"]) == (1, 1, 10)
    assert row["audit"] == "K" * 2001 + "DI" + "K" * 998
    assert kept.selectExpr("sum(size(kept))", "count(*)").first()[0] == 3000 and kept.count() >= 30


def test_empty_table(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).collect() == []
