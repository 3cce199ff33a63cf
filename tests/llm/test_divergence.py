"""The audit of sources against a term-by-term version, on small made-up documents."""

import random
import re
from collections import Counter, defaultdict

from contentmill.llm import divergence
from contentmill.llm.divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, part string, value string"


def term_by_term(rows):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
             for _, text, lang, source, *_ in rows]
    out = []
    for lang in {t[0] for t in texts}:
        docs, counts = Counter(), defaultdict(Counter)
        for _, source, words in (t for t in texts if t[0] == lang):
            docs.update(set(words))
            counts[source].update(words)
        kept = sorted(w for w, n in docs.items() if n >= 10)
        counts = {s: {w: c[w] for w in kept} for s, c in counts.items()}
        everything = {w: sum(c[w] for c in counts.values()) for w in kept}
        share = lambda c: {w: 1 + 10**9 * (n + 2) // (sum(c.values()) + 2 * len(kept)) for w, n in c.items()}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        q, shares = share(everything), {s: share(c) for s, c in counts.items()}
        for s, p in shares.items():
            pairs = [(sum(price(p[w], other[w]) for w in kept), o) for o, other in shares.items() if o != s]
            terms = [(price(p[w], q[w]), w) for w in kept if counts[s][w] and p[w] > q[w]]
            for part, found, top in (("pair", pairs, None), ("term", terms, 10)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:top], 1)]
    return sorted(out)


def made_up_documents():
    rnd = random.Random(4)
    words = ["".join(rnd.choice(["Ka", "lo", "mé", "ст", "x"]) for _ in range(rnd.randint(1, 3))) for _ in range(120)]
    rows = []
    for i in range(300):
        source = rnd.choice(["a", "b", "B", "é", "c", None])
        drawn = rnd.choices(words, [1 / (1 + (j * (2 + len(source or ""))) % 97) for j in range(len(words))], k=rnd.randint(0, 60))
        rows.append((i, rnd.choice([" ", "-", "\n7", "\x7f"]).join(drawn), rnd.choice(["xx", "xx", "yy", None]), source, "p", "v"))
    rows += [rows[7]] * 12
    return [*rows, (900, None, "xx", "silent", "", ""), (901, "", "zz", "alone", "", ""), (902, "one", "ww", "s", "", ""), (903, "two", "ww", "t", "", "")]


def test_same_as_term_by_term(spark):
    rows = made_up_documents()
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == term_by_term(rows)


def test_blocks_add_up(monkeypatch):
    """Sums don't depend on how columns are split into blocks."""
    import numpy as np
    import pandas as pd
    rnd = np.random.default_rng(1)
    terms = pd.DataFrame({"term": np.repeat([f"t{i}" for i in range(50)], 6), "source": list("abcdef") * 50, "n": rnd.integers(1, 9, 300)})
    terms["p"] = terms["n"] * 1000 + 5
    groups = pd.DataFrame({"source": list("gfedcba"), "p_none": 5})
    whole = divergence._differences(("x", 0), terms[::2], groups)
    monkeypatch.setattr(divergence, "COLUMNS", 10)
    assert whole.equals(divergence._differences(("x", 0), terms[::2], groups))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []
