"""The text operators against plain row-by-row versions, on small made-up documents with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from contentmill.llm import bpe, decontaminate, language, minhash, pii, quality, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ITEM_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, label string, hits string"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts():
    """Invented texts: copies, near copies, shared passages, ties, blanks, nulls and one long text."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice(["ba", "Do", "ri", "né", "st", "ul"]) for _ in range(rnd.randint(1, 4))) for _ in range(400)]
    draw = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    passage, out = draw(70), [None, "", " \n\t ", "one", "One two\x0bthree", "x" * 3000, "a\x1cb c d  e "]
    for i in range(40):
        words = draw(rnd.randint(5, 160))
        out.append(" ".join(words))
        if i % 4 == 0:
            out += [out[-1]] * 2
        if i % 5 == 0:
            words[len(words) // 2] = "changed"
            out.append("\n".join(words))
        if i % 6 == 0:
            out.append(" ".join(draw(9) + passage[i:] + passage + draw(4)))
    return [*out, " ".join(draw(9000))]


@pytest.fixture(scope="module")
def rows():
    texts = made_up_texts()
    ids = random.Random(6).sample(range(1000), len(texts))
    named = list(zip(ids, texts, strict=True))
    return [*named, named[9], (None, "no id here"), (None, texts[12])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names clash with those that operators make."""
    return spark.createDataFrame([(i, t, "s", "l", "h") for i, t in rows], SCHEMA).repartition(3)


def same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(expected, key=str)


def test_bpe_ids_equal_those_of_the_tokenizer_library(docs, rows):
    import tiktoken

    with open(bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    other = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    sha = lambda b: hashlib.sha256(b).hexdigest()
    ids = [(i, other.encode_ordinary(t or ""), t or "") for i, t in rows]
    same(bpe.round_trip(docs), [(i, len(x), sha(" ".join(map(str, x)).encode()), sha(t.encode())) for i, x, t in ids])


def test_bpe_remembers_each_word_once_and_minds_odd_spaces():
    with open(bpe.default_ranks(), "rb") as lines:
        coder = bpe.Encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})
    words = [a + b + c for a in "bdfgklmnpr" for b in "aeiou" for c in "bdfgklmnpr"]
    coder.encode(pa.array([" ".join(["first", *words]), " ".join(["first", *reversed(words)])]))
    assert coder.filled <= len(words) + 3  # and the first word, once for each text
    # Made up: spaces before white space or the end don't begin a piece.
    texts = ["a b  c", "a b ", " a", "a \n b", "a\u00a0 \u3000b c", "", None, "it's 5, ok?! x"]
    ids, ends = coder.encode(pa.array(texts))
    for text, a, b in zip(texts, ends, ends[1:], strict=False):
        pieces = coder.pattern.findall(text or "")
        coder.learn(pieces)
        expected = [i for p in pieces for i in coder.ids[coder.ends[coder.known[p]] : coder.ends[coder.known[p] + 1]]]
        assert ids[a:b].tolist() == expected and coder.decode(ids[a:b])[0].tobytes() == (text or "").encode()


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = []
    for i, t in rows:
        w = WORD.findall(fold(t))
        sets.append((i, {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    group = {i: i for i, _ in sets}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    same(minhash.near_duplicates(docs), [(i, len(a), group[i], i is None or i == group[i]) for i, a in sets])


def test_near_copies_are_found_among_documents_of_one_template(spark):
    # Invented texts: any two are 70 % alike, and each near copy is 75 % like the text before it.
    words = lambda name, n: [f"{name}{k}" for k in range(n)]
    texts = {i: words("template", 169) + words(f"own{i}x", 35) for i in range(400)}
    for i in range(100, 300, 2):
        texts[i + 1] = texts[i][:176] + words(f"end{i}x", 28)
    found = minhash.near_duplicates(spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.where("not kept").collect()} == {i + 1: i for i in range(100, 300, 2)}


def test_repeated_passages_equal_a_scan_of_all_windows(docs, rows):
    first = {}
    for i, t in rows:
        w = WORD.findall(t or "")
        for k in range(len(w) - 49 if i is not None else 0):
            key = tuple(w[k : k + 50])
            first[key] = min(first.get(key, i), i)
    expected = []
    for i, t in rows:
        w = WORD.findall(t or "")
        gone = {k + d for k in range(len(w) - 49) if i is not None and first[tuple(w[k : k + 50])] < i for d in range(50)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    assert any(e[2] for e in expected)
    same(substrings.remove_repeats(docs), expected)


@pytest.mark.parametrize("block", [decontaminate.BLOCK_CHARS, 60])
def test_benchmark_passages_equal_a_scan_of_all_windows(spark, docs, rows, block):
    texts = [t for _, t in rows if t and len(t) > 200]
    items = [(7, texts[3][20:150]), (70, texts[3][20:150].upper()), (8, "ONE, two"), (9, None), (None, texts[4]), (10, "?!"), (7, texts[5][:90])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, t in items:
        w = ITEM_WORD.findall(fold(t))
        for k in range(max(1, len(w) - 9) if w and item is not None else 0):
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)
    expected = []
    for i, t in rows:
        w, hit, found = ITEM_WORD.findall(fold(t)), set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if (items_here := windows.get(tuple(w[k : k + n]))) is not None:
                    hit |= set(range(k, k + n))
                    found |= items_here
        expected.append((i, len(w), len(hit), sorted(found)))
    assert any(e[2] for e in expected)
    found = decontaminate.find_passages(docs, benchmark, block_chars=block)
    got = [(r.doc_id, r.n_words, sum(h.end - h.first for h in r.hits), sorted(set(r["items"]))) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_no_benchmark_finds_nothing(spark, docs, rows):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert not decontaminate.contamination(docs, empty).where("contaminated or n_words is null").count()


def test_base_scores_equal_counted_tokens(docs, rows):
    away = lambda i: i is None or zlib.crc32(str(i).encode()) % 7 == 2
    counts, end = Counter(), object()
    for i, t in rows:
        if not away(i):
            counts.update([*WORD.findall(fold(t)), end])
    n, v = sum(counts.values()), len(counts)
    got = language.score_language(docs).collect()
    expected = []
    for i, t in rows:
        w = [*WORD.findall(fold(t)), end]
        expected.append((i, away(i), len(w), sum(counts[x] > 0 for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + v + 1)) for x in w), 5)))
    assert sorted([(*r[:5], round(r.base_score, 5)) for r in got], key=str) == sorted(expected, key=str)
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_model_predicts_held_out_text_better_than_token_frequencies(spark, data_dir):
    got = language.score_language(spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")).where("held_out")
    score, base = got.selectExpr("sum(score)", "sum(base_score)").first()
    assert score > base


def test_kinds_of_text_are_found_among_all_texts(spark):
    """Of 2,000 made-up texts, the last by the hash of their id are in another script."""
    ids = [r.id for r in spark.range(2000).orderBy(F.xxhash64("id"), "id").collect()]
    rows = [(i, "город и река" if n >= 1600 else f"a town and river {i}") for n, i in enumerate(ids)]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string"))
    assert model.kinds[:, 0xD0].max() > 0.5


def test_words_are_counted_alike_in_small_ranges(monkeypatch):
    """Two made-up blocks of 8 texts, with the hashes of their words in order."""
    rng, rows = np.random.default_rng(1), []
    for block in range(2):
        words = np.sort(rng.integers(1, 1 << 63, 300, np.uint64)[rng.integers(0, 300, 900)] if block else np.arange(900, dtype=np.uint64) << np.uint64(50))
        rows.append({"block": block, "words": words.tobytes(), "texts": rng.integers(0, 8, 900).astype(np.int32).tobytes(),
                     "times": rng.integers(1, 4, 900).astype(np.int32).tobytes(), "taught": bytes([0b11011110]), "about": None})
    whole = language._count_words(pa.Table.from_pylist(rows))
    monkeypatch.setattr(language, "AT_ONCE", 50)
    parts = language._count_words(pa.Table.from_pylist(rows))
    assert parts.select(["seen", "distinct", "total"]) == whole.select(["seen", "distinct", "total"])
    for x, y in zip(parts.column("sums").to_pylist(), whole.column("sums").to_pylist(), strict=True):
        assert np.allclose(np.frombuffer(x), np.frombuffer(y))


def test_pieces_of_a_large_text_block_are_found_in_little_memory():
    """Four megabytes of made-up words in 2,000 texts, held at 25 times their size at most."""
    rng = np.random.default_rng(3)
    vocabulary = np.array(["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(5000)])
    texts = [" ".join(rng.choice(vocabulary, 299)) for _ in range(2000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "trial": [False] * 2000})
    tracemalloc.start()
    with np.errstate(over="ignore"):
        found = list(language._distinct(iter([batch]), np.ones((1, 256)), lambda *_: None))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(int(times.sum()) for *_, times in found) == 2000 * 299 + 2000
    assert peak < 25 * batch.column("text").nbytes


def test_word_order_counts(spark):
    """Held-out texts of made-up words, each mostly followed by the same one, score worse when shuffled."""
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnop", k=6)) for _ in range(300)]
    rows, twins = [], {}
    for i in range(600):
        at, text = rnd.randrange(300), []
        for _ in range(60):
            text.append(vocabulary[at])
            at = (at * 7 + 1) % 300 if rnd.random() < 0.9 else rnd.randrange(300)
        rows.append((i, " ".join(text)))
        if zlib.crc32(str(i).encode()) % 7 == 2:
            twin = next(n for n in range(10_000 * (i + 1), 10_000 * (i + 2)) if zlib.crc32(str(n).encode()) % 7 == 2)
            twins[i] = twin
            rows.append((twin, " ".join(rnd.sample(text, 60))))
    score = {r.doc_id: r.score for r in language.score_language(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(score[i] > score[twin] for i, twin in twins.items())
    assert sum(score[i] for i in twins) > 0.8 * sum(score[twin] for twin in twins.values())


def test_texts_to_compare_are_picked_without_moving_the_others(spark):
    texts = spark.range(20_000).selectExpr("id as doc_id", "concat('text ', id) as text")
    wanted = spark.range(0, 20_000, 100).select(F.col("id").alias("doc_id"))
    packed = minhash._packed(texts, wanted)
    assert "Exchange" not in packed._jdf.queryExecution().toString()
    ids = [r.doc_id for r in packed.select("doc_id").collect()]
    assert set(range(0, 20_000, 100)) <= set(ids) and len(ids) == len(set(ids)) < 1000


# Made-up addresses and numbers; none belongs to anyone.
PERSONAL = [
    "a@b.c%d@e.f, a@b@c.de x@y. \U0001f600 q@r.st.uv",
    "1.2.3.4.5.6.7.8 300.1.1.1 01.02.03.004",
    "4111 1111 1111 1111 or 4111-1111-1111-1112, 41111111111111110000000",
    "+1 (988) 555-2485. +49 30 1234567) +1+2 555 123 4567 8 +",
    None, "", "9" * 30_000, "a" * 30_000,
    *(f"Member no: user{n}@mail.example." for n in range(5)), *(f"Member no: user{n}@mail.example, member no: QX-{n}7731." for n in range(2)),
]


def test_personal_data_is_found_by_form_and_by_label(spark):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        twice = sum(int(c) for k, d in enumerate(reversed(digits)) for c in str(int(d) * (1 + k % 2)))
        return {
            "email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 13 <= len(digits) <= 19 and twice % 10 == 0, "phone": 9 <= len(digits) <= 15,
        }[kind]

    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    got = {r.doc_id: r for r in pii.find_spans(docs).collect()}
    for i, text in enumerate(PERSONAL):
        expected = [(k, m.start(), m.end()) for k, f in forms.items() for m in re.finditer(f, text or "") if holds(k, m[0])]
        assert [tuple(s) for s in got[i].base] == expected
    assert len(got[13].spans) == 2 and len(got[13].base) == 1
    masked = {r.doc_id: r.text for r in pii.mask(docs).collect()}
    assert masked[13] == "Member no: [EMAIL], member no: [EMAIL]." and masked[4] is None and masked[5] == ""


def test_identifiers_introduced_by_words_alone(spark):
    # Invented numbers. The seeds have a plus sign; the last texts only have their words in common with them.
    texts = [f"Please call me on +44 20 7946 {i:04d} today or tomorrow" for i in range(4)]
    texts += ["You may call me on 020 7946 0958 today.", "We sold 0123 4567 890 copies in spring", "Fax it to 555-123-9876 today or tomorrow."]
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in found}
    assert spans[4] == [("phone", "020 7946 0958")] and spans[5] == []
    assert spans[6] == [("phone", "555-123-9876")]


def test_very_many_values_in_one_text(spark):
    # Invented readings and addresses.
    texts = ["Readings: 1234" + " 17" * 100_000, " ".join(f"u{i}@example.org" for i in range(50_000))]
    found = {r.doc_id: r for r in pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert len(found[1].base) == 50_000
    assert all(texts[1][s.start : s.end] == f"u{i}@example.org" for i, s in enumerate(found[1].base))
    assert [tuple(s) for s in found[0].base] == [("card", m.start(), m.end()) for m in re.finditer(r"[0-9](\x20?[0-9])+", texts[0]) if len(m[0]) < 30]


def test_quality_separates_held_out_documents(spark, data_dir):
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet")
    scored = quality.score_quality(read("documents"), read("labels")).join(read("labels"), "doc_id")
    right, n = scored.where("held_out").selectExpr("sum(int(predicted = quality))", "count(*)").first()
    assert right >= 0.97 * n


def test_quality_scores_odd_rows(docs, rows, spark):
    labels = spark.createDataFrame([(i, n % 2) for n, (i, _) in enumerate(rows)] + [(rows[0][0], None)], "doc_id long, quality int")
    got = quality.score_quality(docs, labels).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)


def test_toxicity_finds_held_out_documents(spark, data_dir):
    read = lambda t: spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet")
    docs, labels = read("documents"), read("labels").withColumnRenamed("toxic", "grade")
    taught, kept_back = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    model = toxicity.learn(docs, taught, "grade")
    graded = toxicity.grade_toxicity(docs, model).join(kept_back, "doc_id")
    found, toxic, wrong, clean = graded.selectExpr(
        "sum(int(rejected and grade = 1))", "sum(grade)", "sum(int(rejected and grade = 0))", "sum(1 - grade)"
    ).first()
    assert found >= 0.8 * toxic and wrong <= 0.01 * clean


def test_ordinal_grades_keep_their_order():
    rnd = np.random.default_rng(3)
    grades = np.repeat(np.arange(4), 200)
    held = rnd.random((800, 6)) < (grades[:, None] / 3) * 0.8 + 0.1
    row, feature = np.nonzero(held)
    weights, thresholds = toxicity.fit(row, feature, 6, grades)
    assert (np.diff(thresholds) > 0).all() and (weights > 0).all()


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(none).count() == substrings.remove_repeats(none).count() == 0
    assert bpe.round_trip(none).count() == pii.personal_data(none).count() == language.score_language(none).count() == 0
    model = toxicity.learn(none, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.grade_toxicity(none, model).count() == 0


def test_tokenizer_folder_is_named_by_the_environment():
    assert bpe.default_ranks().startswith(os.environ["TOKENIZER_DIR"])


def test_quality_without_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 1), (3, 1)]):
        found = quality.score_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert sorted((r.doc_id, r.score, r.predicted) for r in found.collect()) == [(1, 0.5, 1), (2, 0.5, 1)]
        assert quality.score_quality(docs.limit(0), spark.createDataFrame(labels, "doc_id long, quality int")).count() == 0
