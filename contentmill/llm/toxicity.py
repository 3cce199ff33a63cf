"""Grade how toxic documents are by cumulative-link ordinal regression on the words they hold.

Features are whole words and word beginnings, which stand for all forms of a stem. All grades share
one weight per feature; ordered thresholds on the weighted sum separate the grades.
The model is fitted to a bounded sample of labelled documents. Only features that separate
grades significantly in the sample get a weight, so long texts don't add up noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.llm.words import PUNCTUATION, pieces, split

#: At most so many labelled documents are fitted, those with the smallest hashes of their id.
SAMPLE = 20_000
#: Standard errors by which the mean grade of a feature's documents must differ from that of all.
SIGNIFICANT = 5.0
#: A document whose expected severity is this share of the highest grade is rejected.
REJECT_FROM = 0.5
#: Bytes of a word's beginning that count as features of their own.
BEGINNINGS = range(4, 10)
STEPS, RATE, DECAY = 400, 0.1, 1e-3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Features:
    """The features with a weight, as sorted hashes."""

    hashes: np.ndarray

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Text and feature numbers of all features that the texts hold, each pair once."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        words, pairs = split(texts, PUNCTUATION), []
        likely = np.zeros(1 << 16, bool)
        likely[self.hashes >> np.uint64(48)] = True
        for hashes, number in words.beginnings(BEGINNINGS):
            some = np.flatnonzero(likely[hashes >> np.uint64(48)])
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            same = self.hashes[at] == hashes[some]
            row = np.searchsorted(words.bounds, number[some[same]], "right") - 1
            pairs.append(row * len(self.hashes) + at[same])
        return np.divmod(np.unique(np.concatenate(pairs)), len(self.hashes))


@dataclass
class OrdinalModel:
    """One weight per feature, and a threshold below each grade but the lowest."""

    features: Features
    weights: np.ndarray
    thresholds: np.ndarray

    def severity(self, texts: pa.Array) -> np.ndarray:
        """Expected grade of each text, counted from 0."""
        row, feature = self.features.find(texts)
        sums = np.bincount(row, self.weights[feature], len(texts))
        return _sigmoid(sums[:, None] - self.thresholds).sum(1)


def fit(row: np.ndarray, feature: np.ndarray, width: int, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds from the (document, feature) pairs and the documents' grades."""
    n, w, top = len(grades), width, int(grades.max(initial=0))
    if not top:
        return np.zeros(w), np.zeros(0)
    # Thresholds start where they give the sample's shares; gaps between them stay positive.
    above = np.array([np.clip((grades >= k).mean(), 1e-4, 1 - 1e-4) for k in range(1, top + 1)])
    start = -np.log(above / (1 - above))
    values = np.concatenate([np.zeros(w), start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    first, second, each = np.zeros_like(values), np.zeros_like(values), np.arange(n)
    cuts_of = lambda v: v[w] + np.concatenate([[0], np.cumsum(np.exp(v[w + 1 :]))])
    for step in range(1, STEPS + 1):
        sums = np.bincount(row, values[feature], n)
        upper = np.ones((n, top + 2))  # chance of each grade or a higher one
        upper[:, 1:-1], upper[:, -1] = _sigmoid(sums[:, None] - cuts_of(values)), 0
        chance = np.maximum(upper[each, grades] - upper[each, grades + 1], 1e-9)
        slope = upper * (1 - upper)
        below, above = slope[each, grades] / chance, slope[each, grades + 1] / chance
        by_cut = np.bincount(grades, below, top + 1)[1:] - np.bincount(grades, above, top + 1)[:-1]
        behind = np.cumsum(by_cut[::-1])[::-1]
        by_weight = np.bincount(feature, (above - below)[row], w)
        gradient = np.concatenate([by_weight, behind[:1], behind[1:] * np.exp(values[w + 1 :])]) / n
        gradient[:w] += DECAY * values[:w]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        values = values - RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return values[:w], cuts_of(values)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature in a few texts: how many of them hold it, and the sum of their grades."""
    for batch in batches:
        for part in pieces(batch, "text"):
            words = split(part.column("text"), PUNCTUATION)
            grades = part.column("grade").to_numpy(zero_copy_only=False)
            pairs = np.concatenate([
                np.stack([h, np.searchsorted(words.bounds, i, "right").astype(np.uint64) - np.uint64(1)], 1)
                for h, i in words.beginnings(BEGINNINGS)
            ])
            pairs = pairs[np.lexsort(pairs.T)]
            pairs = pairs[np.concatenate([[True], (pairs[1:] != pairs[:-1]).any(1)])[: len(pairs)]]
            hashes, at, n = np.unique(pairs[:, 0], return_inverse=True, return_counts=True)
            total = np.bincount(at, grades[pairs[:, 1].astype(np.int64)], len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(n), pa.array(total)], ["feature", "n", "total"])


def _held_features(features: Features):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                row, feature = features.find(part.column("text"))
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(feature))
                yield pa.RecordBatch.from_arrays([part.column("grade"), lists], ["grade", "features"])

    return run


def learn(docs: DataFrame, labels: DataFrame, grade: str = "toxic", sample: int = SAMPLE) -> OrdinalModel:
    """Fit a model to labelled documents. Grades are whole numbers from 0 up; null ones are skipped."""
    chosen = (
        labels.select("doc_id", F.col(grade).cast("int").alias("grade"))
        .where("doc_id is not null and grade >= 0")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample)
    )
    mean, spread = chosen.agg(F.coalesce(F.avg("grade"), F.lit(0.0)), F.coalesce(F.stddev_pop("grade"), F.lit(0.0))).first()
    # The sample has at most `sample` rows of two numbers, so every task can hold it.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text")
    counts = texts.mapInArrow(_feature_counts, "feature long, n long, total double")
    telling = (
        counts.groupBy("feature").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        .where(F.abs(F.col("total") / F.col("n") - mean) * F.sqrt("n") > SIGNIFICANT * max(spread, 1e-9)).select("feature")
    )
    features = Features(np.sort(telling.toArrow().column(0).to_numpy().view(np.uint64)))
    rows = texts.mapInArrow(_held_features(features), "grade int, features array<long>").toArrow().combine_chunks()
    held = rows.column("features").to_pylist()
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    feature = np.array([f for h in held for f in h], np.int64)
    grades = rows.column("grade").to_numpy().astype(np.int64)
    return OrdinalModel(features, *fit(row.astype(np.int64), feature, len(features.hashes), grades))


def severity(text: str, model: OrdinalModel) -> Column:
    """Expected grade of a text column. A null text counts as empty."""

    @F.arrow_udf("double")
    def grades(texts: pa.Array) -> pa.Array:
        parts = pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        return pa.array(np.concatenate([np.zeros(0), *(model.severity(p.column("text")) for p in parts)]))

    return grades(text)


def limit(model: OrdinalModel) -> float:
    """Severity from which texts are rejected."""
    return REJECT_FROM * max(1, len(model.thresholds))


def grade_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """docs with a column severity (expected grade) and a column rejected; a column of either name
    is replaced. A null text counts as empty."""
    return docs.withColumn("severity", severity("text", model)).withColumn("rejected", F.col("severity") >= limit(model))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labelled documents and grade all: doc_id, severity and toxic (rejected)."""
    graded = grade_toxicity(docs.select("doc_id", "text"), learn(docs, labels))
    return graded.select("doc_id", "severity", F.col("rejected").alias("toxic"))
