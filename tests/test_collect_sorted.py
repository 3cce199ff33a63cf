"""Sorted per-group lists built from presorted value ranges equal a plain per-group sort."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from contentmill.operators.reshape import collect_sorted


def _brute(rows):
    out = {}
    for g, v, name in rows:
        out.setdefault(g, []).append((v, name))
    return {g: sorted(items) for g, items in out.items()}


def test_hot_group_with_repeats_and_negative_values(spark):
    rnd = random.Random(3)
    # One group holds most rows; values repeat and span negative and positive ranges.
    rows = [(0 if rnd.random() < 0.7 else rnd.randint(1, 5), rnd.randint(-300, 300), rnd.choice("abc"))
            for _ in range(3000)]
    rows += [(9, 17, "x"), (9, 17, "x")]
    df = spark.createDataFrame(rows, "g long, v long, name string").repartition(7)
    got = collect_sorted(df, "g", F.struct("v", "name"), "v", "items", chunk_bits=3)
    result = {r["g"]: [tuple(e) for e in r["items"]] for r in got.collect()}
    assert result == _brute(rows)


def test_scalar_elements(spark):
    rows = [(1, v, "") for v in [5, 1, 1, 1 << 20, 3, -(1 << 40)]] + [(2, 7, "")]
    df = spark.createDataFrame(rows, "g long, v long, name string")
    got = collect_sorted(df, "g", F.col("v"), "v", "ids", chunk_bits=1)
    assert {r["g"]: r["ids"] for r in got.collect()} == {1: [-(1 << 40), 1, 1, 3, 5, 1 << 20], 2: [7]}
