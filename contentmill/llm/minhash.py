"""Group near-duplicate documents by MinHash with one permutation.

One hash of each shingle puts it into a bin; a bin keeps its smallest hash, and an empty bin copies a
random full one, chosen alike for all documents. Bands of bins are the buckets. A bucket first offers
edges to its first and last document, and every edge is confirmed on the full sets of shingles.

Where such edges fail, as among documents that share a template, the bucket may hold further pairs. Its
documents are then compared by their rarest shingles: two sets that are alike enough must share one of
them, so that every pair of a bucket is linked over confirmed edges or ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import components, stored
from contentmill.llm.words import mix, pieces, split

WORDS = 5
#: Percent of the joint shingles that two linked documents share at least.
SIMILAR = 75
#: At a similarity of 0.75, a pair meets in no bucket with a chance of 2 in a million.
BANDS, ROWS = 48, 5

_BINS = BANDS * ROWS
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_EDGES = np.array([(i << 64) // _BINS for i in range(1, _BINS)], np.uint64)
#: A bitmap of ids has at most so many bits; beyond that, more texts than needed pass it.
_BITS = 1 << 28
#: For each attempt, the bin that an empty bin looks at.
_DONORS = (mix(np.arange(1, 4096 * _BINS + 1, dtype=np.uint64)) % np.uint64(_BINS)).astype(np.int64).reshape(-1, _BINS)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of WORDS words; a shorter text is one shingle."""
    words = split(texts)
    hashes, out = words.hashes(), []
    runs = np.zeros(max(0, len(hashes) - WORDS + 1), np.uint64)
    for i in range(WORDS):
        runs = runs * _FACTOR + hashes[i : i + len(runs)]
    runs = mix(runs)
    for a, b in zip(words.bounds, words.bounds[1:], strict=False):
        if b - a >= WORDS:
            out.append(np.unique(runs[a : b - WORDS + 1]))
        else:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole * _FACTOR + h]))[0]
            out.append(np.array([whole] if b > a else [], np.uint64))
    return out


def bands(shingles: np.ndarray) -> np.ndarray:
    """Bucket keys of a non-empty set of sorted hashes."""
    at = np.concatenate([[0], np.searchsorted(shingles, _EDGES), [len(shingles)]])
    full = at[1:] > at[:-1]
    least = shingles[np.minimum(at[:-1], len(shingles) - 1)]
    empty = np.flatnonzero(~full)
    out, attempt = least.copy(), 0
    while len(empty) and attempt < len(_DONORS):
        donors = _DONORS[attempt, empty]
        given = full[donors]
        out[empty[given]] = least[donors[given]]
        empty, attempt = empty[~given], attempt + 1
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in out.reshape(BANDS, ROWS).T:
        keys = mix(keys * _FACTOR + row)
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            with np.errstate(over="ignore"):
                sets = shingle_sets(part.column("text"))
                keys = [bands(s).view(np.int64) if len(s) else np.zeros(0, np.int64) for s in sets]
                digests = [int(mix(np.array([np.bitwise_xor.reduce(mix(s + _FACTOR)) + np.uint64(len(s))])).view(np.int64)[0]) for s in sets]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)], dtype=np.int32)), pa.array(np.concatenate(keys)))
            columns = [part.column("doc_id"), part.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.int64()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_shingles", "digest", "bands"])


def _packed(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Compressed texts of the wanted ids, and of a few others, with the sizes of their sets.

    A set takes several times the space of its text, so texts are moved and their sets are made where they are
    needed. A bitmap of hashed ids picks the texts where they are read, so the others are not moved at all.
    """
    size = min(_BITS, 1 << (16 * wanted.count() + (1 << 15)).bit_length())
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(size)) + 1
    bits = wanted.groupBy(F.bitmap_bucket_number(slot).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow()
    bitmap = np.zeros((size >> 15, 1 << 12), np.uint8)
    for at, part in zip(bits.column("at").to_pylist(), bits.column("bits").to_pylist(), strict=True):
        bitmap[at - 1] = np.frombuffer(part, np.uint8)
    bitmap = bitmap.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            at = batch.column("slot").to_numpy() - 1
            for part in pieces(batch.filter(pa.array(bitmap[at >> 3] >> (at & 7) & 1 > 0)), "text"):
                with np.errstate(over="ignore"):
                    sizes = [len(s) for s in shingle_sets(part.column("text"))]
                packed = [packer.compress((t.as_py() or "").encode()) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(packed, pa.binary())], ["doc_id", "n", "packed"])

    return texts.select("doc_id", "text", slot.alias("slot")).mapInArrow(run, "doc_id long, n long, packed binary")


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    """Sets of shingles of compressed texts."""
    opener = zstandard.ZstdDecompressor()
    with np.errstate(over="ignore"):
        return shingle_sets(pa.array([opener.decompress(p.as_buffer()).decode() for p in packed], pa.string()))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "packed", 1 << 19):
            sets = _unpack(part.column("packed"))
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)], dtype=np.int32)), pa.array(np.concatenate(sets).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "shingles"])


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Those of the pairs (a, b) with texts x and y whose full sets are at least SIMILAR percent alike."""
    for batch in batches:
        for part in pieces(batch, "x", 1 << 18):
            texts = pa.concat_arrays([part.column("x"), part.column("y")]).dictionary_encode()
            sets = _unpack(texts.dictionary)
            alike = []
            for x, y in texts.indices.to_numpy().reshape(2, -1).T:
                both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
                alike.append(100 * both >= SIMILAR * (len(sets[x]) + len(sets[y]) - both))
            yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _offers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges from the documents of each bucket to its first and last one, from the sorted buckets of one
    task. Documents of the first and last bucket are listed with it instead, as these may go on in other tasks."""
    table = pa.Table.from_batches(batches)
    if not table.num_rows:
        return
    bucket, doc = (table.column(c).to_numpy() for c in ("bucket", "first"))
    outer = (bucket == bucket[0]) | (bucket == bucket[-1])
    here, inner = doc[outer], doc[~outer]
    starts = np.flatnonzero(np.diff(bucket[~outer], prepend=bucket[0]))
    sizes = np.diff(np.append(starts, len(inner)))
    more = np.repeat(sizes > 2, sizes)
    ends = [np.repeat(inner[at], sizes) for at in (starts, starts + sizes - 1)]
    pairs = np.concatenate([np.stack([np.maximum(inner, e), np.minimum(inner, e), more], 1) for e in ends])
    pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
    columns = [np.append(pairs[:, 0], here), np.append(pairs[:, 1], here), np.append(pairs[:, 2] > 0, here < here)]
    keys = pa.array([*[None] * len(pairs), *bucket[outer].tolist()], pa.int64())
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), keys], ["a", "b", "more", "bucket"])


def _bucket_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document of a bucket with its ends, and whether it may hold more than these two.
    Buckets are dealt out by range, so that one with very many documents is split."""
    dealt = buckets.repartitionByRange("bucket", "first").sortWithinPartitions("bucket", "first")
    offers = stored(dealt.mapInArrow(_offers, "a long, b long, more boolean, bucket long"), "offers")
    outer = offers.where("bucket is not null").select("bucket", F.col("a").alias("x"))
    # At most two buckets per task.
    ends = outer.groupBy("bucket").agg(F.min("x").alias("low"), F.max("x").alias("high"), (F.count("*") > 2).alias("more"))
    stars = outer.join(F.broadcast(ends), "bucket").select("x", F.explode(F.array("low", "high")).alias("end"), "more")
    stars = stars.select(F.greatest("x", "end").alias("a"), F.least("x", "end").alias("b"), "more")
    pairs = offers.where("bucket is null").select("a", "b", "more").union(stars)
    return pairs.where("a > b").groupBy("a", "b").agg(F.max("more").alias("more"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose sets are at least SIMILAR percent alike."""
    # Sets of too different sizes can't be, and only the others are moved.
    size = lambda name, n: sets.select(F.col("doc_id").alias(name), F.col("n").alias(n))
    fitting = pairs.join(size("a", "m"), "a").join(size("b", "n"), "b").where(100 * F.least("m", "n") >= SIMILAR * F.greatest("m", "n"))
    fitting = stored(fitting.select("a", "b").distinct(), "fitting")
    needed = stored(fitting.select(F.col("a").alias("doc_id")).union(fitting.select("b")).distinct(), "needed")
    sets = sets.join(needed, "doc_id", "left_semi")
    left = sets.select(F.col("doc_id").alias("a"), F.col("packed").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("packed").alias("y"))
    return fitting.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(_alike, "a long, b long")


def _grouped(rows: DataFrame, groups: DataFrame, node: str, name: str) -> DataFrame:
    """Rows with the group of one of their columns, which is the document itself if it has no links."""
    known = groups.select(F.col("node").alias(node), F.col("component").alias("_known"))
    return rows.join(known, node, "left").withColumn(name, F.coalesce("_known", node)).drop("_known")


def _rare_shingles(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rarest shingles of each set, as many as a set that is alike enough can't all lack.

    Shingles within one group count as rarest, but lead to no other group and are left out. `left` is how
    many shingles of the set come from this one on, so it bounds what two sets share if this is their first.
    """
    sets = sets.select("doc_id", "packed").mapInArrow(_sets, "doc_id long, shingles array<long>")
    rows = _grouped(sets, groups, "doc_id", "component")
    rows = rows.select("doc_id", "component", F.xxhash64("shingles").alias("set"), F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    times = rows.groupBy("shingle").agg(F.count("*").alias("times"), F.min("component").alias("low"), F.max("component").alias("high"))
    shared = rows.join(times.where("low < high").select("shingle", "times"), "shingle")
    ranked = shared.groupBy("doc_id", "set", "size").agg(F.array_sort(F.collect_list(F.struct("times", "shingle"))).alias("ranked"))
    least = F.ceil(F.col("size") * SIMILAR / 100).cast("int")
    first = ranked.where(F.size("ranked") >= least).select("doc_id", "size", F.size("ranked").alias("n"), F.posexplode(F.slice("ranked", F.lit(1), F.size("ranked") - least + 1)))
    return first.select("doc_id", "size", (F.col("n") - F.col("pos")).alias("left"), F.col("col.shingle").alias("shingle"))


def _may_be_alike(x: str, y: str) -> Column:
    return F.expr(f"{100 + SIMILAR} * least({x}.left, {y}.left) >= {SIMILAR} * ({x}.size + {y}.size)")


def _ends(rare: DataFrame) -> DataFrame:
    """Pairs of each document with the first and the last one that has the same rare shingle."""
    one = F.struct("doc_id", "size", "left")
    ends = rare.groupBy("shingle").agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low.doc_id < high.doc_id")
    stars = rare.select("shingle", one.alias("x")).join(ends, "shingle").select("x", F.explode(F.array("low", "high")).alias("y"))
    return _ordered(stars.where(_may_be_alike("x", "y")))


def _across(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs of documents of different groups that share a rare shingle and may be alike enough."""
    rows = _grouped(rare, groups, "doc_id", "component").select("shingle", "component", F.struct("doc_id", "size", "left").alias("x"))
    # The smaller set of a pair can only be alike enough if it has this much left.
    fits = F.max(F.expr(f"{100 + SIMILAR} * x.left >= {2 * SIMILAR} * x.size"))
    found = rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), fits.alias("fits"), F.mode("component").alias("main"))
    # One of the two is outside the shingle's largest group, so that group isn't compared with itself.
    outside = rows.join(found.where("low < high and fits").select("shingle", "main"), "shingle").where("component != main")
    others = rows.select("shingle", F.col("component").alias("other"), F.col("x").alias("y"))
    return _ordered(outside.join(others, "shingle").where((F.col("component") != F.col("other")) & _may_be_alike("x", "y")))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b")).where("a > b").distinct()


def _link(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of documents, from the pairs that buckets offer and all others that these leave open."""
    links = stored(_confirmed(pairs, sets), "links")
    groups = components(links)
    # A bucket of two documents has nothing left to compare.
    pairs = pairs.where("more").select("a", "b")
    apart = _grouped(_grouped(pairs, groups, "a", "of_a"), groups, "b", "of_b").where("of_a != of_b")
    ends = stored(apart.select(F.explode(F.array("a", "b")).alias("a")).distinct(), "ends")
    if ends.isEmpty():
        return groups
    # All documents of a bucket are paired with its ends.
    near = pairs.union(pairs.select("b", "a")).join(ends, "a").select(F.col("b").alias("doc_id")).distinct()
    rare = stored(_rare_shingles(sets.join(near, "doc_id", "left_semi"), groups), "rare-shingles")
    if rare.isEmpty():
        return groups
    links = stored(links.union(_confirmed(_ends(rare), sets)), "links")
    groups = components(links)
    more = stored(_confirmed(stored(_across(rare, groups), "pairs"), sets), "links")
    return groups if more.isEmpty() else components(links.union(more))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of shingles are at least SIMILAR percent alike, directly or over others.

    Words are runs without white space, with A-Z lower-cased. Reads doc_id and text. Returns doc_id,
    n_shingles, component_id (smallest doc_id of the group) and kept (it is the smallest), one row per
    input row. Null, empty and blank texts have no shingles and stay alone, as do rows without
    a doc_id, which are kept and have no component_id. Rows that share a doc_id each belong to the
    group of their own text.
    """
    return judged_rows(docs).drop("row")


def judged_rows(docs: DataFrame) -> DataFrame:
    """What near_duplicates returns, and row: the xxhash64 of doc_id and text, which tells rows apart that
    share a doc_id."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    keyed = texts.withColumn("row", F.xxhash64(*texts.columns))
    signed = stored(keyed.mapInArrow(_signatures, "doc_id long, row long, n_shingles long, digest long, bands array<long>"), "signatures")
    # Equal sets are one node from here on, so copies don't multiply buckets or edges.
    same = signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
    nodes = same.agg(F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"))
    buckets = nodes.select("first", F.explode("bands").alias("bucket"))
    pairs = stored(_bucket_pairs(buckets), "pairs")
    wanted = stored(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
    sets = stored(_packed(texts, wanted), "sets")
    groups = _link(pairs, sets)
    first = same.agg(F.min("doc_id").alias("first")).join(groups, F.col("first") == F.col("node"), "left")
    first = first.select("digest", F.coalesce("component", "first").alias("component"))
    # Rows without shingles get a key of their own, so they don't meet in one task.
    alone = (F.col("n_shingles") == 0) | F.col("doc_id").isNull()
    rows = signed.select("doc_id", "row", "n_shingles", F.when(alone, F.xxhash64("doc_id", F.lit(7))).otherwise(F.col("digest")).alias("digest"), alone.alias("alone"))
    found = rows.join(first, "digest", "left")
    component = F.when(F.col("alone"), F.col("doc_id")).otherwise(F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), "row").select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept"), "row"
    )
