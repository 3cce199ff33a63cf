"""Each stage of the corpus pipeline on small made-up documents."""

import hashlib

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, severity double, rejected string, row string"


LETTERS = str.maketrans("0123456789", "ghijklmnop")


def words(seed, n):
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:6].translate(LETTERS) for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rude = "you filthy rotten scoundrel"  # invented: the words that the made-up labels mark as toxic
    texts = {i: words(i, 40) + (f" {rude}" if i % 4 == 0 else "") for i in range(200)}
    texts |= {300: words(1, 40), 301: words("item", 30), 302: f"{words('mail', 20)} write to jane@example.org now", 303: None, 304: ""}
    rows = [(i, t, "en", "s", None if t is None else len(t), 9.5, "keep", "r") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, words("item", 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect_and_keeps_clean_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = {r.doc_id: r for r in docs.collect()}
    gone = {"toxicity": {i for i in range(200) if i % 4 == 0}, "near duplicates": {300}, "benchmark passages": {301}, "personal data": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        after = {r.doc_id: r for r in kept.collect()}
        assert before.keys() - after.keys() == gone[name]
        changed = {i for i in after if after[i] != before[i]}
        assert changed == ({302} if name == "personal data" else set())
        docs, before = spark.createDataFrame(list(after.values()), docs.schema), after
    assert "[EMAIL]" in before[302].text and before[302].n_chars == len(before[302].text)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in tokens} == before.keys()
    assert {r.doc_id: r.decoded_sha256 for r in tokens}[302] == hashlib.sha256(before[302].text.encode()).hexdigest()


def test_rows_are_judged_by_their_own_text(spark, folder):
    """Rows that share an id, or have none, fall or stay each by itself."""
    rows = [(1, words("a", 40)), (2, words("a", 40)), (2, words("b", 40)), (3, words("item", 30)), (3, words("c", 40)), (None, words("item", 30)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    stages = dict(corpus_pipeline.STAGES)
    left = lambda name: {tuple(r) for r in stages[name](spark, docs, folder).collect()}
    # A row without an id stays alone, so its text counts as no copy.
    assert left("near duplicates") == set(rows) - {rows[1]}
    assert left("benchmark passages") == set(rows) - {rows[3], rows[5]}
