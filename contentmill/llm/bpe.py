"""Byte-level BPE: encode texts to token ids and decode ids to bytes.

Pieces of the split pattern are encoded together in padded matrices, one per length class. In
every round each row merges its leftmost pair of lowest rank; finished rows leave the matrix.
Pair ranks come from a hash table over (left id, right id).
"""

from __future__ import annotations

import base64
import functools
import os
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
#: Pieces and runs whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Marks that are a piece of their own after a word.
STOPS = frozenset(".,;:!?)")


class PairTable:
    """Open-addressed hash table from (left id, right id) to the rank of the joined token."""

    def __init__(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        self.bits = max(4, int(len(keys) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NONE, np.int32)
        slots = self._slot(keys)
        while len(keys):
            free = self.keys[slots] == -1
            _, chosen = np.unique(np.where(free, slots, -1 - np.arange(len(slots))), return_index=True)
            chosen = chosen[free[chosen]]
            self.keys[slots[chosen]], self.ranks[slots[chosen]] = keys[chosen], ranks[chosen]
            rest = np.ones(len(keys), bool)
            rest[chosen] = False
            keys, ranks, slots = keys[rest], ranks[rest], (slots[rest] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where there is no such token or an id is negative."""
        keys = (left.astype(np.int64) << 32) | right
        keys[(left < 0) | (right < 0)] = -2
        slots = self._slot(keys)
        found = self.keys[slots]
        out = np.where(found == keys, self.ranks[slots], NONE)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (keys != -2))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slots[open_]]
            same = found == keys[open_]
            out[open_[same]] = self.ranks[slots[open_[same]]]
            open_ = open_[~same & (found != -1)]
        return out


def gather(table: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """table[offsets[i]:offsets[i+1]] for every i of ids, end to end, and where each one ends."""
    begin = offsets[ids]
    lengths = offsets[ids + 1] - begin
    ends = np.cumsum(lengths)
    index = np.repeat(begin - ends + lengths, lengths)
    index += np.arange(len(index))
    return table[index], ends


def raw_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text of a whole array begins, with the end of the last one, and the bytes of all."""
    _, offsets, data = texts.buffers()
    return np.frombuffer(offsets, np.int64)[: len(texts) + 1], np.frombuffer(data, np.uint8)


class Encoder:
    """Encodes and decodes by the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.pattern = regex.compile(pattern)
        self.single = np.full(256, -1, np.int32)
        pairs, merged = [], []
        for token, rank in ranks.items():
            if len(token) == 1:
                self.single[token[0]] = rank
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left << 32) | right)
                    merged.append(rank)
        self.pairs = PairTable(np.array(pairs, np.int64), np.array(merged, np.int32))
        by_id = {rank: token for token, rank in ranks.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        self.forget()

    def forget(self) -> None:
        #: Slots in ids of pieces, and of runs that begin with their only space.
        self.known: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.int32)
        self.ends = np.zeros(1 << 18, np.int64)
        self.filled = 0

    def keep(self, ids: np.ndarray, lengths: list[int] | np.ndarray) -> range:
        """Store ids of new slots end to end; their numbers."""
        start, stops = self.filled, self.ends[self.filled] + np.cumsum(lengths)
        self.filled += len(stops)
        while self.filled >= len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        self.ends[start + 1 : self.filled + 1] = stops
        while self.ends[self.filled] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[start] : self.ends[self.filled]] = ids
        return range(start, self.filled)

    def merge_rows(self, tokens: np.ndarray) -> np.ndarray:
        """Merged ids of each row of a matrix of single-byte ids; both are padded with -1."""
        done = np.full_like(tokens, -1)
        rows = np.arange(len(tokens))
        ranks = self.pairs.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(len(tokens), -1)
        while len(rows):
            at = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            low = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE)
            if (over := low == NONE).any():
                done[rows[over], : tokens.shape[1]] = tokens[over]
                rows, tokens, ranks, at, low = rows[~over], tokens[~over], ranks[~over], at[~over], low[~over]
                if not len(rows):
                    break
            n, each = len(rows), np.arange(len(rows))
            behind = np.arange(tokens.shape[1] - 1) > at[:, None]
            moved = np.full_like(tokens, -1)
            moved[:, :-1] = np.where(behind, tokens[:, 1:], tokens[:, :-1])
            moved[each, at] = low
            moved[:, -1] = -1
            shifted = np.full_like(ranks, NONE)
            shifted[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            right = np.where(at + 1 < tokens.shape[1], moved[each, np.minimum(at + 1, tokens.shape[1] - 1)], -1)
            left = np.where(at > 0, moved[each, np.maximum(at - 1, 0)], -1)
            near = self.pairs.find(np.concatenate([low, left]), np.concatenate([right, low]))
            shifted[each, at] = near[:n]
            has_left = at > 0
            shifted[each[has_left], at[has_left] - 1] = near[n:][has_left]
            tokens, ranks = moved[:, :-1], shifted[:, :-1]
        return done

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Ids of one long piece. A round merges all places of the lowest pair at once, unless that
        makes a pair that would have come first; then it merges only the leftmost."""
        while len(tokens) > 1:
            ranks = self.pairs.find(tokens[:-1], tokens[1:])
            low = ranks.min()
            if low == NONE:
                break
            places = np.flatnonzero(ranks == low)
            run = np.concatenate([[0], np.cumsum(np.diff(places) != 1)])
            places = places[(places - places[np.searchsorted(run, run)]) % 2 == 0]
            merged = tokens.copy()
            merged[places] = low
            merged = np.delete(merged, places + 1)
            if self.pairs.find(merged[:-1], merged[1:]).min(initial=NONE) <= low:
                merged = np.concatenate([tokens[: places[0]], [low], tokens[places[0] + 2 :]]).astype(np.int32)
            tokens = merged
        return tokens

    def learn(self, pieces: list[str]) -> None:
        """Encode the pieces that aren't known yet, by length class."""
        if not (pieces := list(set(pieces).difference(self.known))):
            return
        begin, data = raw_bytes(pa.array(pieces, pa.large_string()))
        lengths, slots = np.diff(begin), np.zeros(len(pieces), np.int64)
        classes = np.ceil(np.log2(np.maximum(lengths, 2)) * 2).astype(int)
        for c in np.unique(classes):
            rows = np.flatnonzero(classes == c)
            width = int(lengths[rows].max())
            if width > 128:
                for r in rows:
                    ids = self.merge_long(self.single[data[begin[r] : begin[r + 1]]])
                    slots[r] = self.keep(ids, [len(ids)])[0]
                continue
            places = np.minimum(begin[rows, None] + np.arange(width), len(data) - 1)
            merged = self.merge_rows(np.where(np.arange(width) < lengths[rows, None], self.single[data[places]], np.int32(-1)))
            held = merged >= 0
            slots[rows] = self.keep(merged[held], held.sum(1))
        self.known.update(zip(pieces, slots.tolist(), strict=True))

    def join(self, pieces: list[str], counts: list[int]) -> range:
        """New slots that hold the ids of so many pieces each; all pieces are known."""
        ids, ends = gather(self.ids, self.ends, np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces)))
        return self.keep(ids, np.diff(np.concatenate([[0], ends])[np.cumsum([0, *counts])]))

    def spaced_slots(self, runs: list[str]) -> np.ndarray:
        """Slots of different runs that begin with a space; -1 where that space may not begin a piece."""
        slots = np.fromiter(map(self.known.get, runs, repeat(-1)), np.int64, len(runs))
        at = np.flatnonzero(slots < 0)
        new = [runs[i] for i in at.tolist()]
        words, several, pieces, counts = [], [], [], []
        for run in new:
            rest = run[1:]
            if rest.isalpha():
                words.append(run)
            elif rest and not rest[0].isspace():
                found = (run[:-1], run[-1]) if run[-1] in STOPS and rest[:-1].isalpha() else self.pattern.findall(run)
                several.append(run)
                pieces += found
                counts.append(len(found))
        self.learn(words + pieces)
        self.known.update(zip(several, self.join(pieces, counts), strict=True))
        slots[at] = np.fromiter(map(self.known.get, new, repeat(-1)), np.int64, len(new))
        return slots

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the offsets of each text's ids; a null has none.

        A space always begins a piece, unless it stands before more white space or the end. So
        where no space does, the text is cut at spaces, and runs seen before need no matching.
        """
        if self.filled > REMEMBERED:
            self.forget()
        texts = pc.fill_null(texts, "")
        runs = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(runs).to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(counts) - counts
        behind = np.ones(counts.sum(), bool)
        behind[first] = False
        tails = runs.flatten().filter(pa.array(behind)).dictionary_encode()
        spaced = pc.binary_join_element_wise("", tails.dictionary, " ")
        slots = np.zeros(len(behind), np.int64)
        slots[behind] = self.spaced_slots(spaced.to_numpy(zero_copy_only=False).tolist())[tails.indices.to_numpy()]
        # Texts with a doubtful space are matched as a whole.
        row = np.repeat(np.arange(len(counts)), counts)
        whole = np.zeros(len(counts), bool)
        whole[row[slots < 0]] = True
        heads = pc.if_else(pa.array(whole), texts, pc.list_element(runs, 0)) if len(texts) else texts
        found = [self.pattern.findall(h) for h in heads.to_pylist()]
        pieces = list(chain.from_iterable(found))
        self.learn(pieces)
        slots[first] = self.join(pieces, list(map(len, found)))
        held = ~(whole[row] & behind)
        ids, ends = gather(self.ids, self.ends, slots[held])
        return ids, np.concatenate([[0], ends])[np.cumsum([0, *np.where(whole, 1, counts)])].astype(np.int64)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all ids end to end, and where each id's bytes end."""
        return gather(self.bytes, self.offsets, ids)


@functools.lru_cache(maxsize=2)
def encoder(rank_file: str) -> Encoder:
    """One encoder per worker and rank file, a text file of base64 token and rank per line."""
    with open(rank_file, "rb") as lines:
        return Encoder({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(text: Column, rank_file: str) -> Column:
    """Token ids of a text, without special tokens; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        coder, values, offsets, last = encoder(rank_file), [], [np.zeros(1, np.int64)], 0
        for a in range(0, len(texts), 1024):
            ids, ends = coder.encode(texts.slice(a, 1024))
            values.append(ids)
            offsets.append(ends[1:] + last)
            last += len(ids)
        values = np.concatenate(values) if values else np.zeros(0, np.int32)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(offsets).astype(np.int32)), pa.array(values.astype(np.int32)))

    return ids_of(text)


def decode(ids: Column, rank_file: str) -> Column:
    """The bytes that token ids stand for; null for null."""

    @F.arrow_udf("binary")
    def bytes_of(lists: pa.Array) -> pa.Array:
        coder, out = encoder(rank_file), []
        for a in range(0, len(lists), 256):
            part = lists.slice(a, 256)
            flat, ends = coder.decode(part.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
            stops = np.concatenate([[0], ends])[np.cumsum([0, *(len(x) if x is not None else 0 for x in part)])]
            data = flat.tobytes()
            out += [data[i:j] if x.is_valid else None for x, i, j in zip(part, stops, stops[1:], strict=False)]
        return pa.array(out, pa.binary())

    return bytes_of(ids)


def round_trip(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Encode every text and decode the ids again.

    Reads doc_id and text; other columns are ignored. Returns doc_id, n_tokens, ids_sha256 (of the
    decimal ids joined by one space) and decoded_sha256 (of the decoded bytes), one row per input
    row. A null text counts as empty.
    """
    rank_file = rank_file or default_ranks()
    coded = docs.select("doc_id", encode(F.col("text"), rank_file).alias("ids"))
    both = coded.select("doc_id", "ids", decode(F.col("ids"), rank_file).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
