"""Each operator applied to its whole table of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contentmill.llm import bpe, decontaminate, divergence, html_text, language, minhash, pii, quality, secrets, substrings, toxicity, vectors


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document by the mixing model and by word frequencies."""
    return language.score_language(table(spark, source_dir, "documents"))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded to token ids and decoded again."""
    return bpe.round_trip(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fold."""
    return quality.score_quality(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and which one of each group is kept."""
    return minhash.near_duplicates(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one holds."""
    return substrings.repeated_passages(table(spark, source_dir, "documents"))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(table(spark, source_dir, "pages"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    return decontaminate.contamination(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it is rejected as toxic."""
    return toxicity.score_toxicity(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.personal_data(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding, and which one of each group is kept."""
    return vectors.near_vectors(table(spark, source_dir, "embeddings"))


def secret_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passwords, tokens and keys left in every document."""
    return secrets.secret_counts(table(spark, source_dir, "documents"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that each favours."""
    return divergence.audit_sources(table(spark, source_dir, "documents"))
