"""Score documents for quality by a regularised quadratic discriminant of text statistics.

Both classes are Gaussians over transformed statistics of a document, each with its own shrunken
covariance. The score is the posterior of the good class, from the difference of the two log
densities. Means and covariances come from sums that Spark adds up over all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.llm.words import pieces, split

#: Share of the pooled covariance in each class's covariance, and what is added to the diagonal.
SHRINKAGE = 0.2
RIDGE = 1e-3
#: The log density difference is divided by this, since statistics of one text depend on each other.
TEMPERATURE = 2.0
#: Score from which a document counts as good.
GOOD_FROM = 0.3

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*+<=>@[]^_{}~|\\/")] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:?")] = True
_SHOUT = np.zeros(256, bool)
_SHOUT[ord("!")] = True

NAMES = ("words", "word_length", "distinct", "repeated", "symbols", "capitals", "digits", "stops", "shouts", "short_words", "top_word")


def _by_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values of each row."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text. Null and empty texts give the same finite row."""
    words = split(texts, fold=False)
    n = _by_row(np.ones(len(words.starts), np.int8), words.bounds)
    edges = words.offsets
    many, hashes = np.maximum(n, 1), words.hashes()
    lengths = words.ends - words.starts
    letters = np.maximum(_by_row(_LETTER[words.data], edges), 1)
    size = np.maximum(_by_row(lengths, words.bounds), 1)
    row = np.repeat(np.arange(len(n)), n)
    keys = np.sort((row.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    key_row = (keys[new] >> np.uint64(44)).astype(np.int64)
    top = np.zeros(len(n), np.int64)
    np.maximum.at(top, key_row, np.diff(np.concatenate([new, [len(keys)]])))
    same = np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)]
    share = lambda flags, whole: np.sqrt(_by_row(flags[words.data], edges) / whole)
    return np.stack([
        np.log1p(n),
        np.log(size / many + 1),
        np.bincount(key_row, minlength=len(n)) / many,
        np.sqrt(_by_row(same, words.bounds) / many),
        share(_SYMBOLS, size),
        share(_UPPER, letters),
        share(_DIGIT, size),
        share(_STOP, size),
        share(_SHOUT, size),
        np.sqrt(_by_row(lengths <= 3, words.bounds) / many),
        np.log((top + 1) / (many + 10)),
    ], axis=1)


@dataclass
class Discriminant:
    """Two Gaussians; means, inverse Cholesky factors and log determinants by class."""

    means: np.ndarray
    whiten: np.ndarray
    log_dets: np.ndarray
    log_odds: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of class 1, from 0 to 1."""
        density = [-0.5 * (((x - m) @ w.T) ** 2).sum(1) - 0.5 * d for m, w, d in zip(self.means, self.whiten, self.log_dets, strict=True)]
        return 1 / (1 + np.exp(-np.clip((density[1] - density[0]) / TEMPERATURE + self.log_odds, -50, 50)))


def fit(features: DataFrame, label: Column) -> Discriminant:
    """Fit both classes to all rows whose label is 0 or 1. features has an array column x. If a class has no
    rows, nothing tells them apart, and every score is 0.5."""
    d = len(NAMES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    x = [F.col("x")[i] for i in range(d)]
    sums = [F.count("*")] + [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i, j in pairs]
    rows = {r[0]: np.array(r[1:], float) for r in features.groupBy(label.cast("int")).agg(*sums).collect() if r[0] in (0, 1)}
    if len(rows) < 2:
        return Discriminant(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2), 0.0)
    n = np.array([rows[c][0] for c in (0, 1)])
    means = np.array([rows[c][1 : d + 1] / rows[c][0] for c in (0, 1)])
    scatter = np.zeros((2, d, d))
    for c in (0, 1):
        for (i, j), v in zip(pairs, rows[c][d + 1 :], strict=True):
            scatter[c, i, j] = scatter[c, j, i] = v - n[c] * means[c, i] * means[c, j]
    pooled = scatter.sum(0) / n.sum()
    covariance = (1 - SHRINKAGE) * scatter / n[:, None, None] + SHRINKAGE * pooled + RIDGE * np.eye(d)
    factors = np.linalg.cholesky(covariance)
    log_dets = 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(factors), log_dets, float(np.log(n[1] / n[0])))


def _statistics_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            x = statistics(part.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values], ["doc_id", "x"])


def _scores(model: Discriminant):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                scores = model.score(statistics(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return run


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that nothing is learnt from. A null id does."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(True))


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0) -> DataFrame:
    """Score every text for quality, learning from labelled documents outside one fold.

    Reads doc_id and text of docs, doc_id and quality of labels. Returns doc_id, held_out, score
    (0 to 1, higher: better) and predicted (1 from GOOD_FROM up), one row per input row. Null texts
    count as empty. Null labels teach nothing; a document labelled twice counts twice.
    Without labels of both kinds every score is 0.5, and an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    taught = labels.select("doc_id", "quality").where(~held_out(F.col("doc_id"), folds, fold))
    known = texts.where(~held_out(F.col("doc_id"), folds, fold)).mapInArrow(_statistics_of, "doc_id long, x array<double>")
    model = fit(known.join(taught, "doc_id"), F.col("quality"))
    scored = texts.mapInArrow(_scores(model), "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
