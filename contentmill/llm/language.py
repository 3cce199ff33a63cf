"""Score texts by a language model that mixes bit predictors, and by word frequencies.

The model predicts a text bit by bit. Each predictor knows one context: the last bytes, or the word so far.
Its counts of zeros and ones lie in one table that all contexts share by hash. Gated weights mix the
predictions in the logistic domain, and a last table corrects the mix where it has been off. Counts,
weights and corrections come from all training texts: each task refines weights online over its own, and
their mean by the number of pieces is the model's.

Texts fall into a few kinds by the bytes they use, mostly their languages; the kind is predicted first and
is a part of every context. Text is then predicted in pieces, a word with the white space behind it. A
piece's spelling depends on its kind of text alone, so every distinct piece is predicted once per kind.
Pieces that the text has held before become likelier. Last, the one or two pieces before foretell the next:
the piece that followed them most often in training gets a share of the chance, by how often that came true,
there and along the text so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import stored
from contentmill.llm.quality import held_out
from contentmill.llm.words import Words, mix, pieces, spans_hash, split

#: Counters: 2**SLOT_BITS pairs, shared by all contexts.
SLOT_BITS = 22
#: Distinct pieces are learnt from once a task holds so many bytes of them.
HELD = 32 << 20
#: Bytes of text that a task cuts into pieces at once; each takes some 60 bytes of memory meanwhile.
PART = 1 << 20
#: Longer pieces are predicted in parts of so many bytes.
LONGEST = 24
#: Kinds of text, found by clustering.
KINDS = 8
#: Pieces of a text after which its own frequencies count as much as the model.
PATIENCE = 1000
#: Bytes of a word's beginning that are a context as a whole.
BEGINNING = 6
#: Pieces whose chance a worker remembers before it starts anew.
REMEMBERED = 1_500_000
#: The table of counters is added up in so many parts.
CHUNKS = 512
#: Words are counted in ranges of their hash, one for so many bytes of text, and there so many at a time.
RANGE, AT_ONCE = 32 << 20, 1 << 20
#: 2**FOLLOWERS slots hold the most frequent next piece after one or two others, by hash.
FOLLOWERS = 22
#: One in so many training texts isn't used to find followers, but to tell how often they come true.
TRIAL = 10

_CONTEXTS = 4
_SEEDS = (np.arange(1, _CONTEXTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B1)).astype(np.uint32)[:, None]
_GATES, _BUCKETS = 8 * 4, 24
#: The end of a text is a piece of one zero byte, alike for all kinds.
_END, _ONE = np.zeros(1, np.uint8), (np.zeros(1, np.int64), np.ones(1, np.int64), np.zeros(1, np.uint32))


def _profiles(words: Words) -> np.ndarray:
    """Square roots of the shares of each byte in each text."""
    n = len(words.offsets) - 1
    row = np.repeat(np.arange(n) * 256, np.diff(words.offsets))
    counts = np.bincount(row + words.data, minlength=n * 256).reshape(n, 256)
    return np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _clusters(x: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres of up to KINDS clusters of unit vectors that count so many times each, and how much each holds."""
    centres = x[:1]
    while len(centres) < min(KINDS, len(x)):
        centres = np.concatenate([centres, x[[(x @ centres.T).max(1).argmin()]]])
    for _ in range(12):
        nearest = (x @ centres.T).argmax(1)
        for k in np.unique(nearest):
            mean = times[nearest == k] @ x[nearest == k]
            centres[k] = mean / max(np.linalg.norm(mean), 1e-9)
    return centres, np.bincount((x @ centres.T).argmax(1), times, len(centres))


_CENTRES = "part int, centre binary, times double"


def _centres(part: int, x: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    centres, held = _clusters(x, times)
    return pa.RecordBatch.from_arrays([pa.array([part] * len(held), pa.int32()), pa.array([c.tobytes() for c in centres], pa.binary()), pa.array(held, pa.float64())], ["part", "centre", "times"])


def _join_centres(table: pa.Table) -> pa.Table:
    """Clusters of the centres of many clusters."""
    table = table.sort_by([("times", "descending"), ("centre", "ascending")])
    x = np.stack([np.frombuffer(c.as_buffer()) for c in table.column("centre")])
    return pa.Table.from_batches([_centres(table.column("part")[0].as_py(), x, table.column("times").to_numpy())])


def find_kinds(texts: DataFrame) -> np.ndarray:
    """Centres of KINDS clusters of the byte profiles of all texts: first of a few megabytes of texts each, then of
    the centres that these have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                x = _profiles(split(part.column("text")))
                yield _centres(TaskContext.get().partitionId() % 64, x, np.ones(len(x)))

    found = texts.select("text").mapInArrow(run, _CENTRES).groupBy("part").applyInArrow(_join_centres, _CENTRES).toArrow()
    if not found.num_rows:
        return np.zeros((1, 256))
    return np.stack([np.frombuffer(c) for c in _join_centres(found).column("centre").to_pylist()])


def _cuts(texts: pa.Array, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded bytes, and for each piece its start, length, text, hash and kind. Hashes differ by kind."""
    words = split(texts)
    begins = np.zeros(len(words.data), bool)
    begins[words.starts] = begins[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    lengths = np.diff(np.concatenate([starts, [len(words.data)]]))
    if len(lengths) and lengths.max() > LONGEST:
        parts = -(-lengths // LONGEST)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + number * LONGEST
        lengths = np.diff(np.concatenate([starts, [len(words.data)]]))
    row = np.searchsorted(words.offsets, starts, "right") - 1
    kind = (_profiles(words) @ kinds.T).argmax(1).astype(np.uint64)[row]
    hashes = spans_hash(words.values(), starts, starts + lengths) + kind * np.uint64(0x9E3779B97F4A7C15)
    return words.data, starts, lengths, row, hashes, kind.astype(np.uint32)


def _unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where one of each stands, and which of them each key is."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ranked[new], order[new], which


def _bits(context: np.ndarray, byte: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of some bytes: the counters of their contexts, and the bits."""
    byte, node = byte.astype(np.uint32), np.ones(len(byte), np.uint32)
    for shift in range(7, -1, -1):
        slots = (context + node * np.uint32(0x9E3779B1)) * np.uint32(0xC2B2AE35)
        slots ^= slots >> 16
        slots *= np.uint32(0x27D4EB2F)
        slots >>= 32 - SLOT_BITS
        bit = (byte >> shift) & 1
        yield slots, bit
        node = node * 2 + bit


def _bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kind: np.ndarray) -> Iterator[tuple[int, np.ndarray, Iterator]]:
    """For each byte position of pieces, which must come longest first: the position, the bits of the
    beginnings up to it, few of them repeated, and which of them each piece has."""
    before, word = np.zeros((4, len(starts)), np.uint32), np.full(len(starts), 7, np.uint32)
    beginning = mix(kind.astype(np.uint64) + np.uint64(1))
    for at in range(int(lengths.max(initial=0))):
        n = int(np.searchsorted(-lengths, -at, "left"))
        byte = data[starts[:n] + at]
        beginning[:n] = mix(beginning[:n] ^ (byte.astype(np.uint64) + np.uint64(257)))
        if at < BEGINNING:
            _, first, which = _unique(beginning[:n])
        else:  # hardly any are alike
            first = which = np.arange(n)
        one, two, three, four = before[:, first]
        near = one | two << 8
        context = np.stack([near, near | three << 16, near | three << 16 | four << 24, word[first]])
        context = (context + _SEEDS + kind[first] * np.uint32(0x632BE5AB)) * np.uint32(0x85EBCA6B)
        context ^= context >> 15
        yield at, which, _bits(context, byte[first])
        before[1:, :n] = before[:-1, :n].copy()
        before[0, :n] = byte
        if at < BEGINNING:
            word[:n] = (word[:n] ^ byte) * np.uint32(0x01000193) + np.uint32(at)


def _steps(row: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each piece of some texts, its short hash and the slot of the piece before; then that of the two before."""
    short = (mix(hashes) >> np.uint64(36)).astype(np.uint32)
    context = np.zeros(len(row), np.uint64)
    for back in (1, 2):
        same = row[back:] == row[:-back]
        context[back:] = mix(context[back:] * np.uint64(31) + np.where(same, hashes[:-back], np.uint64(back)))
        yield short, (mix(context + np.uint64(back)) >> np.uint64(64 - FOLLOWERS)).astype(np.int64)


def _add_followers(table: np.ndarray, row: np.ndarray, hashes: np.ndarray) -> None:
    """Enter the most frequent piece after each context: its count, up to 15, above the 28 bits of its hash."""
    for short, slot in _steps(row, hashes):
        pairs, times = np.unique(slot.astype(np.uint64) << np.uint64(28) | short, return_counts=True)
        entry = np.minimum(times, 15).astype(np.uint32) << np.uint32(28) | (pairs & np.uint64((1 << 28) - 1)).astype(np.uint32)
        np.maximum.at(table, (pairs >> np.uint64(28)).astype(np.int64), entry)


def _foretold(table: np.ndarray, row: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one and two pieces before: whether the foretold piece came, and a gate made of its count and of
    how many came as foretold just before. Gates 0 to 7 foretell nothing."""
    at = np.arange(len(row))
    for short, slot in _steps(row, hashes):
        entry = table[slot]
        came = (entry > 0) & ((entry & np.uint32((1 << 28) - 1)) == short)
        missed = np.maximum.accumulate(np.where(came, -1, at)) if len(row) else at
        run = at - 1 - np.maximum(np.concatenate([[-1], missed])[: len(row)], np.searchsorted(row, row) - 1)
        yield came, (entry >> np.uint32(28)).astype(np.int64) * 8 + np.minimum(run, 7)


@dataclass
class Mixer:
    """Prediction of each counter in the logistic domain, weights by gate, and corrections."""

    kinds: np.ndarray
    predictions: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray
    followers: np.ndarray
    #: Share of the foretold piece, for one and two pieces before and each gate.
    trust: np.ndarray

    def gate(self, at: int, x: np.ndarray) -> np.ndarray:
        """Which weights hold. Contexts never seen predict exactly 0."""
        return min(at, 7) * 4 + 2 * (x[2] != 0) + (x[3] != 0)

    def mix(self, x: np.ndarray, gate: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip((x * self.weights.T.take(gate, 1)).sum(0), -12, 12)))

    def chance_of_one(self, at: int, x: np.ndarray) -> np.ndarray:
        """The mix with its correction."""
        gate = self.gate(at, x)
        mixed = self.mix(x, gate)
        corrected = self.corrections[gate, (mixed * _BUCKETS).astype(np.int64)]
        return np.clip((mixed + corrected) / 2, 1e-4, 1 - 1e-4)

    def score(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """log10 of each piece's chance."""
        order = np.argsort(-lengths, kind="stable")
        total = np.zeros(len(starts))
        for at, which, bits in _bytes(data, starts[order], lengths[order], kind[order]):
            product = np.float32(1)
            for slots, bit in bits:
                chance = self.chance_of_one(at, self.predictions.take(slots))
                product = product * np.where(bit, chance, 1 - chance)
            total[: len(which)] += np.log10(product)[which]
        out = np.empty_like(total)
        out[order] = total
        return out


def _distinct(batches: Iterator[pa.RecordBatch], kinds: np.ndarray, look: Callable) -> Iterator[tuple]:
    """Distinct pieces of the texts of a task, longest first: bytes, and for each its start, length, kind and number.
    A task with very many of them gives them in several parts. look sees the texts, a few megabytes at a time."""
    found, held = [], 0

    def joined(parts: list[tuple]) -> tuple:
        hashes, data, lengths, kind, times = (np.concatenate(x) for x in zip(*parts, strict=True))
        unique, first, which = _unique(hashes)
        return unique, data, (np.cumsum(lengths) - lengths)[first], lengths[first], kind[first], np.bincount(which, times)

    def one_each(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kind: np.ndarray, times: np.ndarray) -> tuple:
        index = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return hashes, data[index], lengths, kind, times

    def longest_first() -> tuple:
        _, data, starts, lengths, kind, times = joined(found)
        order = np.argsort(-lengths, kind="stable")
        return data, starts[order], lengths[order], kind[order], times[order]

    for batch in batches:
        for block in pieces(batch, "text", 4 << 20):
            seen, parts, rows = [], [], 0
            for part in pieces(block, "text", PART):
                data, starts, lengths, row, hashes, kind = _cuts(part.column("text"), kinds)
                seen.append((part.column("trial").to_numpy(zero_copy_only=False).astype(bool)[row], row + rows, hashes))
                rows += part.num_rows
                unique, first, which = _unique(hashes)
                parts.append(one_each(unique, data, starts[first], lengths[first], kind[first], np.bincount(which, minlength=len(unique))))
            look(*(np.concatenate(x) for x in zip(*seen, strict=True)))
            parts = one_each(*joined(parts))
            found += [parts, (np.zeros(1, np.uint64), _END, _ONE[1], _ONE[2], np.array([rows]))]
            held += len(parts[1]) + 32 * len(parts[0])
            if held > HELD:
                yield longest_first()
                found, held = [], 0
    if found:
        yield longest_first()


def _predictions(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """What each counter says in the logistic domain; one that counted nothing says 0."""
    return np.where(zeros + ones > 0, np.log((ones + 0.3) / (zeros + 0.3)), 0).astype(np.float32)


def _without_one(counts: np.ndarray) -> np.ndarray:
    """Predictions of every counter with one zero less, then with one one less."""
    zeros, ones = counts[::2], counts[1::2]
    return np.stack([_predictions(np.maximum(zeros - 1, 0), ones), _predictions(zeros, np.maximum(ones - 1, 0))], 1).ravel()


class Learner:
    """Weights and corrections, learnt bit by bit over counted pieces. Each bit is predicted as if it had
    not been counted itself."""

    def __init__(self, kinds: np.ndarray, others: np.ndarray, followers: np.ndarray) -> None:
        #: Predictions of every counter without the bit at hand.
        self.others = others
        self.start = np.tile((np.arange(_BUCKETS + 1) + 0.5) / _BUCKETS, (_GATES, 1))
        self.model = Mixer(kinds, np.zeros(0), np.full((_GATES, _CONTEXTS), 0.25, np.float32), self.start, followers, np.zeros((2, 128)))
        self.squares = np.full((_GATES, _CONTEXTS), 1.0)
        self.seen, self.hits = np.zeros((2, _GATES, _BUCKETS + 1))
        #: Foretold pieces that came and all of them, for one and two pieces before, by gate.
        self.came, self.foretold = np.zeros((2, 2, 128))

    def watch(self, trial: np.ndarray, row: np.ndarray, hashes: np.ndarray) -> None:
        """Count how often foretold pieces come in texts that were not used to find them."""
        for back, (came, gate) in enumerate(_foretold(self.model.followers, row[trial], hashes[trial])):
            self.came[back] += np.bincount(gate, came, 128)
            self.foretold[back] += np.bincount(gate, minlength=128)

    def learn(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, kind: np.ndarray, number: np.ndarray) -> None:
        model = self.model
        shuffled = np.random.default_rng(0).permutation(len(starts))
        for part in np.array_split(shuffled, max(1, len(shuffled) // 16384)):
            part = part[np.argsort(-lengths[part], kind="stable")]
            for at, which, bits in _bytes(data, starts[part], lengths[part], kind[part]):
                times = np.bincount(which, number[part[: len(which)]]).astype(np.float32)
                for slots, bit in bits:
                    x = self.others.take(slots * np.uint32(2) + bit)
                    gate = model.gate(at, x)
                    mixed = model.mix(x, gate)
                    slope = np.stack([np.bincount(gate, v, _GATES) for v in times * (bit - mixed) * x], 1)
                    self.squares += slope**2
                    model.weights += (0.3 * slope / np.sqrt(self.squares)).astype(np.float32)
                    bucket = (mixed * _BUCKETS).astype(np.int64) + gate * (_BUCKETS + 1)
                    self.seen += np.bincount(bucket, times, self.seen.size).reshape(self.seen.shape)
                    self.hits += np.bincount(bucket, times * bit, self.seen.size).reshape(self.seen.shape)
            model.corrections = (self.hits + 4 * self.start) / (self.seen + 4)

    def sums(self) -> list[np.ndarray]:
        """What is added up over all tasks; weights count by the bits that they were learnt from."""
        return [self.model.weights * self.seen.sum(1, keepdims=True), self.seen, self.hits, self.came, self.foretold]

    def finish(self, flat: np.ndarray, counts: np.ndarray) -> Mixer:
        """The model by the counts and sums of all tasks."""
        parts = np.split(flat, np.cumsum([x.size for x in self.sums()])[:-1])
        weights, seen, hits, came, foretold = (p.reshape(x.shape) for p, x in zip(parts, self.sums(), strict=True))
        model, steps = self.model, seen.sum(1, keepdims=True)
        model.weights = np.where(steps > 0, weights / np.maximum(steps, 1), 0.25).astype(np.float32)
        model.corrections = ((hits + 4 * self.start) / (seen + 4)).astype(np.float32)
        model.trust = came / (foretold + 2)
        model.predictions = _predictions(counts[::2], counts[1::2])
        return model


def _count_bits(batches: Iterator[pa.RecordBatch], kinds: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of zeros and ones after every context in the texts of a task, in CHUNKS rows."""
    followers, counts = np.zeros(1 << FOLLOWERS, np.uint32), np.zeros(2 << SLOT_BITS, np.float32)
    look = lambda trial, row, hashes: _add_followers(followers, row[~trial], hashes[~trial])
    for data, starts, lengths, kind, times in _distinct(batches, kinds, look):
        for _, which, bits in _bytes(data, starts, lengths, kind):
            weight = np.bincount(which, times[: len(which)]).astype(np.float32)
            for slots, bit in bits:
                np.add.at(counts, (slots * np.uint32(2) + bit).ravel(), np.tile(weight, _CONTEXTS))
    for i, (c, f) in enumerate(zip(np.split(counts, CHUNKS), np.split(followers, CHUNKS), strict=True)):
        yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([c.tobytes()], pa.binary()), pa.array([f.tobytes()], pa.binary())], ["chunk", "counts", "followers"])


def _add_counts(table: pa.Table) -> pa.Table:
    total, most = np.zeros((2 << SLOT_BITS) // CHUNKS), np.zeros((1 << FOLLOWERS) // CHUNKS, np.uint32)
    for c, f in zip(table.column("counts"), table.column("followers"), strict=True):
        total += np.frombuffer(c.as_buffer(), np.float32)
        np.maximum(most, np.frombuffer(f.as_buffer(), np.uint32), out=most)
    return pa.table({
        "chunk": table.column("chunk").slice(0, 1), "counts": pa.array([total.astype(np.float32).tobytes()], pa.binary()),
        "followers": pa.array([most.tobytes()], pa.binary()),
    })


def train(texts: DataFrame) -> Mixer:
    """Train on all rows of doc_id and text. The table of counts has a fixed size."""
    texts = texts.select("text", (F.pmod(F.xxhash64("doc_id", F.lit("trial")), F.lit(TRIAL)) == 0).alias("trial"))
    kinds = find_kinds(texts)
    schema = "chunk int, counts binary, followers binary"
    chunks = texts.mapInArrow(lambda batches: _count_bits(batches, kinds), schema)
    chunks = chunks.groupBy("chunk").applyInArrow(_add_counts, schema).toArrow().sort_by("chunk")
    counts = np.frombuffer(b"".join(chunks.column("counts").to_pylist()) or bytes(8 << SLOT_BITS), np.float32)
    followers = np.frombuffer(b"".join(chunks.column("followers").to_pylist()) or bytes(4 << FOLLOWERS), np.uint32)
    others = _without_one(counts)

    def refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(kinds, others, followers)
        for found in _distinct(batches, kinds, learner.watch):
            learner.learn(*found)
        flat = np.concatenate([x.ravel() for x in learner.sums()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(flat, pa.float64())], ["at", "value"])

    # Decimals add up to the same in any order.
    sums = texts.mapInArrow(refine, "at int, value double").groupBy("at").agg(F.sum(F.col("value").cast("decimal(28,8)")).cast("double").alias("value"))
    learner = Learner(kinds, others, followers)
    flat = np.zeros(sum(x.size for x in learner.sums()))
    rows = sums.toArrow()
    flat[rows.column("at").to_numpy()] = rows.column("value").to_numpy()
    return learner.finish(flat, counts)


class _Scorer:
    """Chances of pieces, remembered by hash."""

    def __init__(self, model: Mixer) -> None:
        self.model = model
        self.hashes, self.scores = np.zeros(0, np.uint64), np.zeros(0)
        self.end = float(model.score(_END, *_ONE)[0])
        #: Pieces that the block holds before the texts at hand, counted up to 2.
        self.before = 0

    def score(self, texts: pa.Array) -> np.ndarray:
        data, starts, lengths, row, hashes, kind = _cuts(texts, self.model.kinds)
        unique, first, where = _unique(hashes)
        if len(self.hashes) > REMEMBERED:
            self.hashes, self.scores = self.hashes[:0], self.scores[:0]
        at = np.searchsorted(self.hashes, unique)
        old = at < len(self.hashes)
        old[old] = self.hashes[at[old]] == unique[old]
        scores = np.zeros(len(unique))
        scores[old] = self.scores[at[old]]
        scores[~old] = self.model.score(data, starts[first[~old]], lengths[first[~old]], kind[first[~old]])
        self.hashes = np.insert(self.hashes, at[~old], unique[~old])
        self.scores = np.insert(self.scores, at[~old], scores[~old])
        # A piece that the text has held before is likelier, the more so the more of it has been read.
        order = np.lexsort((where, row))
        key = row[order] * (len(unique) + 1) + where[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        before = np.empty(len(row), np.int64)
        before[order] = np.arange(len(key)) - np.repeat(first, np.diff(np.concatenate([first, [len(key)]])))
        read = np.arange(len(row)) - np.searchsorted(row, row)
        chance = (before + PATIENCE * 10 ** scores[where]) / (read + PATIENCE)
        skip = self.before
        follows = _foretold(self.model.followers, np.concatenate([np.full(skip, -1), row]), np.concatenate([np.zeros(skip, np.uint64), hashes]))
        for (came, gate), trust in zip(follows, self.model.trust, strict=True):
            share = trust[gate[skip:]]
            chance = (1 - share) * chance + share * came[skip:]
        self.before = min(2, skip + len(row))
        return np.bincount(row, np.log10(np.maximum(chance, 1e-300)), len(texts)) + self.end - np.log10(KINDS)


def _scored(scorer: _Scorer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Score, number of words and bytes of each text, and the hashes of all words."""
    words = split(texts)
    return scorer.score(texts), np.diff(words.bounds), np.diff(words.offsets), words.hashes()


def _score_texts(model: Mixer, buckets: int):
    """Score texts, and deal their words out by hash to be counted over all texts.

    A block is a few megabytes of texts. It gives a row per bucket, with the distinct words of each text
    in that bucket; the first also carries what is known of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, number = _Scorer(model), 0
        for batch in batches:
            for part in pieces(batch, "text", 4 << 20):
                scorer.before = 0
                scores, n, size, keys = (np.concatenate(x) for x in zip(*(_scored(scorer, p.column("text")) for p in pieces(part, "text", PART)), strict=True))
                row = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((row, keys))
                keys, row = keys[order], row[order]
                new = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])])[: len(keys)])
                times = np.diff(np.concatenate([new, [len(keys)]])).astype(np.int32)
                keys, row = keys[new], row[new].astype(np.int32)
                # Buckets are ranges of the hash, in which the words are sorted already.
                cuts = np.searchsorted(keys, np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64))
                taught = part.column("taught").to_numpy(zero_copy_only=False).astype(bool)
                block = (TaskContext.get().partitionId() << 32) + number
                number += 1
                about = [{"doc_id": i, "held_out": not t, "words": int(w), "bytes": int(b), "score": float(s)}
                         for i, t, w, b, s in zip(part.column("doc_id").to_pylist(), taught, n, size, scores, strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(buckets), pa.int32()), pa.array([block] * buckets, pa.int64()),
                    pa.array([x.tobytes() for x in np.split(keys, cuts)], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(row, cuts)], pa.binary()),
                    pa.array([x.tobytes() for x in np.split(times, cuts)], pa.binary()),
                    pa.array([np.packbits(taught).tobytes()] * buckets, pa.binary()),
                    pa.array([about] + [None] * (buckets - 1), pa.list_(_ABOUT)),
                ], ["bucket", "block", "words", "texts", "times", "taught", "about"])

    return run


_ABOUT = pa.struct([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("words", pa.int64()), ("bytes", pa.int64()), ("score", pa.float64())])
_ABOUT_SQL = "array<struct<doc_id: bigint, held_out: boolean, words: bigint, bytes: bigint, score: double>>"


def _count_words(table: pa.Table) -> pa.Table:
    """Count the words of one bucket over all training texts; sum up log counts by text."""
    read = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table.column(name)]
    words, texts, times, taught = read("words", np.uint64), read("texts", np.int32), read("times", np.int32), read("taught", np.uint8)
    flags = [np.unpackbits(t).astype(bool) for t in taught]
    sums, seen = [np.zeros(len(f)) for f in flags], [np.zeros(len(f), np.int32) for f in flags]
    distinct = total = 0
    # The words of each block are in order, so equal ones are in the same part of every block.
    low, high = min((int(w[0]) for w in words if len(w)), default=0), max((int(w[-1]) for w in words if len(w)), default=0)
    parts = sum(map(len, words)) // AT_ONCE + 1
    limits = np.array([low + (high - low) * i // parts for i in range(1, parts)], np.uint64)
    cuts = [[0, *np.searchsorted(w, limits), len(w)] for w in words]
    for part in range(parts):
        some = [(i, *(x[i][c[part] : c[part + 1]] for x in (words, texts, times))) for i, c in enumerate(cuts)]
        known = np.concatenate([w[flags[i][t]] for i, w, t, _ in some])
        unique, where = np.unique(known, return_inverse=True)
        counts = np.bincount(where, np.concatenate([n[flags[i][t]] for i, _, t, n in some]), len(unique)) if len(unique) else np.zeros(0)
        distinct, total = distinct + len(unique), total + int(counts.sum())
        for i, w, t, n in some:
            at = np.minimum(np.searchsorted(unique, w), max(0, len(unique) - 1))
            c = np.where(unique[at] == w, counts[at], 0) if len(unique) else np.zeros(len(w))
            sums[i] += np.bincount(t, n * np.log10(c + 1), len(sums[i]))
            seen[i] += np.bincount(t, n * (c > 0), len(sums[i])).astype(np.int32)
    zeros = [0] * (len(sums) - 1)
    return pa.table({
        "block": table.column("block"), "sums": pa.array([x.tobytes() for x in sums], pa.binary()),
        "seen": pa.array([x.tobytes() for x in seen], pa.binary()), "about": table.column("about"),
        "distinct": pa.array([distinct, *zeros], pa.int64()), "total": pa.array([total, *zeros], pa.int64()),
    })


def _add_blocks(table: pa.Table) -> pa.Table:
    """Sum of the buckets of one block, by text."""
    about = next(a for a in table.column("about").to_pylist() if a is not None)
    sums = np.sum([np.frombuffer(x.as_buffer(), float) for x in table.column("sums")], axis=0)[: len(about)]
    seen = np.sum([np.frombuffer(x.as_buffer(), np.int32) for x in table.column("seen")], axis=0)[: len(about)]
    return pa.Table.from_pylist(about, pa.schema(list(_ABOUT))).append_column("log_counts", pa.array(sums)).append_column("known", pa.array(seen.astype(np.int64)))


def score_language(docs: DataFrame, folds: int = 7, fold: int = 2) -> DataFrame:
    """Score every text by the mixing model and by word frequencies, learning outside one fold.

    A-Z is lower-cased. Tokens are the words of a text and one end. Reads doc_id and text. Returns doc_id,
    held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 chance by token
    frequencies with one added), score (log10 chance by the model) and bits_per_byte, one row per input
    row. Null texts count as empty, and rows without doc_id as held out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", (~held_out(F.col("doc_id"), folds, fold)).alias("taught"))
    model = train(rows.where("taught"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // RANGE))
    dealt = rows.mapInArrow(
        _score_texts(model, buckets),
        f"bucket int, block long, words binary, texts binary, times binary, taught binary, about {_ABOUT_SQL}",
    )
    counted = dealt.groupBy("bucket").applyInArrow(
        _count_words, f"block long, sums binary, seen binary, about {_ABOUT_SQL}, distinct long, total long"
    )
    counted = stored(counted, "word-counts")
    distinct, total = counted.agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))).first()
    ends = rows.where("taught").count()
    total, distinct = total + ends, distinct + (ends > 0)
    schema = "doc_id long, held_out boolean, words long, bytes long, score double, log_counts double, known long"
    summed = counted.select("block", "sums", "seen", "about").groupBy("block").applyInArrow(_add_blocks, schema)
    tokens = F.col("words") + 1
    return summed.select(
        "doc_id", "held_out", tokens.alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + float(np.log10(ends + 1)) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
        "score", (-F.col("score") / float(np.log10(2)) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )
