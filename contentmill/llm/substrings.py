"""Remove passages that an earlier document already holds.

The suffixes of all documents form one tree, of which only the nodes WINDOW words deep matter: a node
that several documents reach is a repeated passage. The tree is built from the top as tables of hashed
prefixes, so that no group of suffixes has to fit into one task:

1. A suffix belongs to the group named by its rarest-looking gram: of all grams in its first WINDOW words
   the one with the smallest hash. This prefix is as long as the gram's place demands. Neighbouring
   suffixes mostly share it, and groups that only one document reaches are leaves.
2. In the other groups, runs of neighbouring suffixes are compared as a whole. A run that an earlier
   document holds as well is repeated.
3. Where a group holds different runs, their suffixes are followed down to WINDOW words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import stored
from contentmill.llm.words import mix, pieces, spans_hash, split

WINDOW = 50
GRAM = 8

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_BLANK = re.compile(rb"[\x20\x09-\x0D]+")


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, word offsets by text, the first word of every window and each window's group."""
    words = split(texts, fold=False)
    hashes = words.hashes()
    grams = np.zeros(max(0, len(hashes) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        grams = grams * _FACTOR + hashes[i : i + len(grams)]
    least, width, wanted = mix(grams), 1, WINDOW - GRAM + 1
    while width < wanted:  # smallest hash of `width` grams in a row
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        width += step
    starts = np.zeros(len(hashes) + 1, np.int8)
    long_ = np.flatnonzero(np.diff(words.bounds) >= WINDOW)
    starts[words.bounds[long_]] += 1
    starts[words.bounds[long_ + 1] - WINDOW + 1] -= 1
    starts = np.flatnonzero(np.cumsum(starts))
    return hashes, words.bounds, starts, least[starts]


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each text, since all of them are dealt out twice."""
    packer = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        packed = [packer.compress((t.as_py() or "").encode()) for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(packed, pa.binary())], ["doc_id", "version", "packed"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with a column text, a few megabytes at a time."""
    opener = zstandard.ZstdDecompressor()
    for batch in batches:
        for part in pieces(batch, "packed", 1 << 19):
            texts = pa.array([opener.decompress(p.as_buffer()).decode() for p in part.column("packed")], pa.string())
            yield part.append_column("text", texts)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The groups that each document's suffixes belong to, each once."""
    for batch in batches:
        for part in pieces(batch, "text"):
            _, bounds, starts, group = _windows(part.column("text"))
            row = np.searchsorted(bounds, starts, "right") - 1
            new = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (row[1:] != row[:-1])])[: len(group)])
            columns = [c.take(pa.array(row[new])) for c in (part.column("doc_id"), part.column("version"))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(group[new].view(np.int64))], ["doc_id", "version", "group"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows of the same group, for the groups listed with each document."""
    for batch in _unpack(batches):
        for part in pieces(batch, "text"):
            hashes, bounds, starts, group = _windows(part.column("text"))
            row = np.searchsorted(bounds, starts, "right") - 1
            shared = part.column("groups")
            shared_row = np.repeat(np.arange(len(shared)), np.diff(shared.offsets.to_numpy()))
            known = shared.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            salt = lambda r: mix(r.astype(np.uint64) + np.uint64(1))
            live = np.isin(group ^ salt(row), known ^ salt(shared_row))
            change = np.concatenate([[True], (group[1:] != group[:-1]) | (row[1:] != row[:-1])])[: len(group)]
            begin = np.flatnonzero(change)
            end = np.concatenate([begin[1:], [len(group)]])[: len(begin)]
            begin, end = begin[live[begin]], end[live[begin]]
            inside = np.zeros(len(group) + 1, np.int64)
            np.add.at(inside, begin, 1)
            np.add.at(inside, end, -1)
            inside = np.flatnonzero(np.cumsum(inside)[:-1])
            nodes = spans_hash(hashes, starts[inside], starts[inside] + WINDOW).view(np.int64)
            run = spans_hash(hashes, starts[begin], starts[end - 1] + WINDOW).view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(end - begin)]).astype(np.int32)
            columns = [c.take(pa.array(row[begin])) for c in (part.column("doc_id"), part.column("version"))]
            first = (starts[begin] - bounds[row[begin]]).astype(np.int32)
            columns += [pa.array(group[begin].view(np.int64)), pa.array(run), pa.array(first), pa.array((end - begin).astype(np.int32))]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(nodes)))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "version", "group", "run", "first", "n", "nodes"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words covered by the repeated windows listed with each document."""
    for batch in _unpack(batches):
        for part in pieces(batch, "text"):
            counts, removed, kept = [], [], []
            for text, repeats in zip(part.column("text"), part.column("repeats"), strict=True):
                words = [w for w in _BLANK.split(text.as_py().encode()) if w]
                counts.append(len(words))
                if repeats.is_valid and len(repeats):
                    first, n = (repeats.values.field(i).to_numpy() for i in (0, 1))
                    cover = np.zeros(len(words) + 1, np.int64)
                    np.add.at(cover, first, 1)
                    np.add.at(cover, first + n + WINDOW - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word covered by WINDOW consecutive words that also stand in a document with a
    smaller doc_id.

    Words are runs without white space. Windows are judged on the input, not on what is left. Reads
    doc_id and text. Returns doc_id, n_words, n_removed and text (kept words, joined by one space), one
    row per input row. Null texts have no words. Rows without doc_id neither lose words nor cost
    others any. Repeated rows are treated alike.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.hash("text").alias("version"))
    unnamed, texts = texts.where("doc_id is null"), texts.where("doc_id is not null")
    key, packed = ["doc_id", "version"], "doc_id long, version int, packed binary"
    groups = stored(texts.mapInArrow(_groups, "doc_id long, version int, group long"), "groups")
    shared = groups.groupBy("group").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    listed = groups.join(shared, "group").groupBy(*key).agg(F.collect_set("group").alias("groups"))
    runs = texts.mapInArrow(_pack, packed).join(listed, key).select(*key, "packed", "groups").mapInArrow(
        _runs, "doc_id long, version int, group long, run long, first int, n int, nodes array<long>"
    )
    runs = stored(runs, "runs")
    earliest = runs.groupBy("group", "run").agg(F.min("doc_id").alias("low"))
    whole = runs.join(earliest, ["group", "run"]).where("low < doc_id").select(*key, "first", "n")
    # Equal windows are in the same group, so a group of equal runs needs no closer look.
    mixed = earliest.groupBy("group").agg(F.min("run").alias("a"), F.max("run").alias("b")).where("a < b").select("group")
    single = runs.join(earliest.join(mixed, "group"), ["group", "run"]).where("low = doc_id")
    single = single.select(*key, "first", F.posexplode("nodes").alias("at", "node"))
    single = single.select(*key, (F.col("first") + F.col("at")).alias("first"), "node")
    reached = single.groupBy("node").agg(F.min("doc_id").alias("low"))
    single = single.join(reached, "node").where("low < doc_id").select(*key, "first", F.lit(1).alias("n"))
    repeats = whole.union(single).groupBy(*key).agg(F.collect_list(F.struct("first", "n")).alias("repeats"))
    schema = "doc_id long, n_words long, n_removed long, text string"
    none = F.expr("cast(null as array<struct<first: int, n: int>>)").alias("repeats")
    judged = texts.mapInArrow(_pack, packed).join(repeats, key, "left").select("doc_id", "packed", "repeats")
    judged = judged.union(unnamed.mapInArrow(_pack, packed).select("doc_id", "packed", none))
    return judged.mapInArrow(_cut, schema)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document: n_words, n_removed and kept_sha256, the digest of the kept text."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
