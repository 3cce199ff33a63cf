"""Clean a corpus of documents and tokenise what is left.

Each stage takes the documents that the one before it kept, and all but the last return the columns of
documents. run() writes every stage's result to the shared checkpoint folder and reads it again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentmill.llm import bpe, decontaminate, minhash, pii, toxicity
from contentmill.llm.components import stored
from contentmill.llm.queries import table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected as toxic by a model learnt from the labelled ones."""
    model = toxicity.learn(docs, table(spark, sf_dir, "labels"))
    return docs.where(toxicity.severity("text", model) < toxicity.limit(model))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """docs without the rows whose key of id and text is among the given ones. Ids may repeat or be null."""
    key = F.xxhash64(F.col("doc_id").cast("long"), "text")
    dropped = rows.select(F.col("row").alias("_row")).distinct()
    return docs.withColumn("_row", key).join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and repeated rows once."""
    return _without(docs, minhash.judged_rows(docs).where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    keyed = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("doc_id"), "text")
    found = decontaminate.find_passages(keyed, table(spark, sf_dir, "benchmark")).where("size(hits) > 0")
    return _without(docs, found.select(F.col("doc_id").alias("row")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind, and count the characters anew."""
    masked = pii.mask(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of the remaining texts."""
    return bpe.round_trip(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
