"""Find benchmark passages in training documents with an FM-index per shard of documents.

A shard is one Arrow batch of documents. Words that no benchmark passage holds can't be part of a
match, so the index covers only runs of benchmark words. Phrases are searched backwards, all at
once, by ranks in a wavelet matrix; occurrences are located by walking to a sampled position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.llm.words import PUNCTUATION, pieces, split

WINDOW = 10
SAMPLE_EVERY = 8
#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000


class WaveletMatrix:
    """Ranks of symbols below 2**bits in a sequence."""

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self.levels = []
        for shift in range(bits - 1, -1, -1):
            ones = (symbols >> shift) & 1
            counts = np.concatenate([[0], np.cumsum(ones, dtype=np.int64)])
            zeros = len(symbols) - counts[-1]
            self.levels.append((shift, counts, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before position end."""
        begin = np.zeros_like(end)
        for shift, counts, zeros in self.levels:
            one = ((symbol >> shift) & 1).astype(bool)
            begin = np.where(one, zeros + counts[begin], begin - counts[begin])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - begin


class FMIndex:
    """Index of a sequence of symbols from 1 up, in which each 0 ends a run. It must end in 0."""

    def __init__(self, sequence: np.ndarray) -> None:
        stops = sequence == 0
        order = np.where(stops, np.cumsum(stops) - 1, stops.sum() + sequence)
        step = 1
        while True:  # prefix doubling; every stop is unlike any other, so no comparison passes one
            after = np.zeros_like(order)
            after[:-step] = order[step:] + 1
            keys = order * (int(order.max()) + 2) + after
            ordered = np.argsort(keys, kind="stable")
            new = np.concatenate([[0], np.cumsum(np.diff(keys[ordered]) != 0)])
            order[ordered] = new
            if new[-1] == len(new) - 1:
                break
            step *= 2
            if step >= len(order):
                break
        self.suffixes = np.argsort(order)
        before = sequence[self.suffixes - 1]
        self.before = before
        self.first = np.concatenate([[0], np.cumsum(np.bincount(sequence))])
        self.tree = WaveletMatrix(before, max(1, int(sequence.max()).bit_length()))
        self.sampled = (before == 0) | (self.suffixes % SAMPLE_EVERY == 0)
        self.samples = np.where(self.sampled, self.suffixes, -1)
        del self.suffixes

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that begin with each phrase (rows padded at the left)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before))
        width, largest = phrases.shape[1], len(self.first) - 2
        for t in range(width - 1, -1, -1):
            live = np.flatnonzero((width - t <= lengths) & (high > low))
            symbol = phrases[live, t]
            known = symbol <= largest
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self.first[symbol] + self.tree.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.tree.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the sequence the suffixes of these rows begin."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(open_ := np.flatnonzero(~self.sampled[rows])):
            symbol = self.before[rows[open_]]
            rows[open_] = self.first[symbol] + self.tree.rank(symbol, rows[open_])
            steps[open_] += 1
        return self.samples[rows] + steps


class Phrases:
    """Every window of some benchmark items, as numbers of the items' words."""

    def __init__(self, items: list[tuple[int, str]], window: int) -> None:
        ids, texts = [i for i, _ in items], pa.array([t for _, t in items], pa.string())
        words = split(texts, PUNCTUATION)
        self.vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
        rows = []
        for item, a, b in zip(ids, words.bounds, words.bounds[1:], strict=False):
            length = min(window, b - a)
            rows += [(item, (0,) * (window - length) + tuple(numbers[i : i + length] + 1)) for i in range(a, b - length + 1) if length]
        self.windows = np.array(sorted({w for _, w in rows}), np.int64).reshape(-1, window)
        self.lengths = (self.windows > 0).sum(1)
        place = {tuple(w): i for i, w in enumerate(self.windows.tolist())}
        pairs = np.array(sorted({(place[w], item) for item, w in rows}), np.int64).reshape(-1, 2)
        self.items = pairs[:, 1]
        self.item_bounds = np.searchsorted(pairs[:, 0], np.arange(len(self.windows) + 1))
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.vocabulary >> np.uint64(44)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word from 1 up, 0 for words outside the benchmark."""
        out = np.zeros(len(hashes), np.int64)
        likely = np.flatnonzero(self.filter[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        same = self.vocabulary[at] == hashes[likely]
        out[likely[same]] = at[same] + 1
        return out

    def find(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word offsets of the batch's rows; document word, length and number of each occurrence."""
        kept, places, bounds, total = [], [], [np.zeros(1, np.int64)], 0
        for part in pieces(batch, "text"):
            words = split(part.column("text"), PUNCTUATION)
            numbers = self.numbers(words.hashes())
            # A 0 before each row's first word keeps runs within their row.
            numbers = np.insert(numbers, words.bounds[:-1], 0)
            place = np.insert(np.arange(len(words.starts)), words.bounds[:-1], -1) + total
            flags = np.concatenate([[0], (numbers > 0).view(np.int8), [0]])
            begin, end = np.flatnonzero(np.diff(flags) == 1), np.flatnonzero(np.diff(flags) == -1)
            long_ = end - begin >= self.lengths.min()
            keep = np.zeros(len(numbers) + 1, np.int8)
            keep[begin[long_]] += 1
            keep[end[long_]] -= 1
            keep = np.cumsum(keep[:-1]).astype(bool)
            keep[end[long_][end[long_] < len(numbers)]] = True
            kept.append(numbers[keep])
            places.append(place[keep])
            if long_.any() and end[long_][-1] == len(numbers):
                kept.append(np.zeros(1, np.int64))
                places.append(np.zeros(1, np.int64))
            bounds.append(words.bounds[1:] + total)
            total += len(words.starts)
        bounds, none = np.concatenate(bounds), np.zeros(0, np.int64)
        sequence = np.concatenate([none, *kept])
        if not len(sequence):
            return bounds, none, none, none
        index = FMIndex(sequence)
        low, high = index.search(self.windows, self.lengths)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(which))
        return bounds, np.concatenate(places)[index.locate(rows)], self.lengths[which], which


def _merge(texts: int, bounds: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and end of the merged spans; words count from the start of their row."""
    cover = np.zeros(bounds[-1] + 1, np.int64)
    np.add.at(cover, at, 1)
    np.add.at(cover, at + length, -1)
    hit = np.cumsum(cover) > 0
    edge = np.diff(np.concatenate([[False], hit]).astype(np.int8))
    begin, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    row = np.searchsorted(bounds, begin, "right") - 1
    # A span that runs on into the next row is two spans.
    cuts = bounds[1:-1][hit[bounds[1:-1]] & hit[np.maximum(bounds[1:-1] - 1, 0)]] if texts > 1 else begin[:0]
    if len(cuts := np.unique(cuts)):
        begin, end = np.sort(np.concatenate([begin, cuts])), np.sort(np.concatenate([end, cuts]))
        row = np.searchsorted(bounds, begin, "right") - 1
    return row, begin - bounds[row], end - bounds[row]


def _search(phrases: Phrases):
    """Add a block's hit spans and items to those in the rows' columns hits and items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            bounds, at, length, which = phrases.find(batch)
            row = np.searchsorted(bounds, at, "right") - 1
            counts = phrases.item_bounds[which + 1] - phrases.item_bounds[which]
            index = np.repeat(phrases.item_bounds[which] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found = np.unique(np.stack([np.repeat(row, counts), phrases.items[index]], 1), axis=0)
            old = batch.column("items")
            items = [(x.as_py() or []) for x in old]
            for r, item in found.tolist():
                items[r].append(item)
            spans = batch.column("hits").to_pylist()
            if any(spans):
                more = [(r, bounds[r] + s["first"], s["end"] - s["first"]) for r, x in enumerate(spans) for s in x]
                _, a, b = np.array(more, np.int64).T
                at, length = np.concatenate([at, a]), np.concatenate([length, b])
            row, begin, end = _merge(n, bounds, at, length)
            hits = pa.StructArray.from_arrays([pa.array(begin), pa.array(end)], ["first", "end"])
            hits = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(np.diff(bounds)), hits, pa.array(items, pa.list_(pa.int64()))],
                ["doc_id", "text", "n_words", "hits", "items"],
            )

    return run


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Mark the words of each document that lie in a window of benchmark text.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. A window is
    `window` consecutive words of an item; a shorter item is one window. Reads doc_id and text of
    docs, item_id and text of benchmark. Returns doc_id, text, n_words, hits (merged spans of words,
    the end not included) and items (ids of the items found), one row per input row. Null and empty
    texts have no words. Items without words or id find nothing, and repeated items count once.

    Each pass sends the tasks at most block_chars characters of benchmark text (or one item);
    a larger benchmark takes more passes over the same rows, without a shuffle.
    """
    found = docs.select(
        "doc_id", "text", F.lit(-1).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<first: bigint, end: bigint>>)").alias("hits"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    block: list[tuple[int, str]] = []
    size, passes = 0, 0
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    for item, text in items.toLocalIterator():
        if block and size + len(text) > block_chars:
            found, passes, block, size = _pass(found, block, window), passes + 1, [], 0
        block.append((item, text))
        size += len(text)
    if block or not passes:
        found = _pass(found, block, window)
    return found


def _pass(found: DataFrame, block: list[tuple[int, str]], window: int) -> DataFrame:
    phrases = Phrases(block, window)
    if not len(phrases.windows):  # nothing to find, but words are still counted
        phrases = Phrases([(0, "x")], window)
        phrases.vocabulary, phrases.filter = phrases.vocabulary, np.zeros_like(phrases.filter)
    return found.mapInArrow(_search(phrases), found.schema)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: n_words, n_hit (words inside a found window), n_items, items_sha256 (of the
    found item ids, sorted as strings and joined by commas) and contaminated."""
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    names = F.array_sort(F.array_distinct(F.col("items").cast("array<string>")))
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
