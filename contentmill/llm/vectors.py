"""Link near-duplicate vectors by sorted projection passes.

In each pass all vectors are ordered by the signs of random projections, put one after the other, and
each is compared with its neighbours in that order. Where the whole neighbourhood of a vector is much alike,
a link may lie beyond it, so such vectors go through further passes until these join nothing more. Groups
joined by links of any pass are then compared tile by tile, so that the number of links is exact within a
group, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.llm.components import components, stored

SIMILAR = 0.95
#: A pair at 0.95 shares its first 14 signs in a pass with a chance of 0.22. All vectors go through ROUNDS
#: rounds of PASSES passes; in each, at least NEIGHBOURS on either side are compared.
ROUNDS, PASSES, SIGNS, NEIGHBOURS = 4, 8, 48, 512
#: A vector is crowded if half of those it is compared with are at least this similar.
CROWDED = 0.75
#: Vectors of a group that are compared in one step.
TILE = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows scaled to length 1. They may differ in width, and are padded with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    out = np.zeros((len(column), int(lengths.max(initial=1))))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _project(first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per vector and pass, with the signs of the projections as a whole number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                unit = _matrix(part.column("vector"))
                for number in range(first, first + PASSES):
                    planes = np.random.default_rng(number).standard_normal((unit.shape[1], SIGNS))
                    signs = unit @ planes > 0
                    keys = signs @ (1 << np.arange(SIGNS - 1, -1, -1, dtype=np.int64))
                    step = pa.array(np.full(part.num_rows, number, np.int32))
                    yield pa.RecordBatch.from_arrays([step, pa.array(keys), *part.columns], ["step", "signs", "node", "vector"])

    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each vector with its neighbours in order. Links become at most one edge per vector and
    block, to the smallest node that it reaches there. A crowded vector also gives a row without b."""
    last = None
    for batch in batches:
        for at in range(0, batch.num_rows, NEIGHBOURS):
            part = batch.slice(at, NEIGHBOURS)
            rows = part if last is None else pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
            # A short part is kept with what it follows, so that the next one still sees enough rows.
            last = rows.slice(max(0, rows.num_rows - NEIGHBOURS))
            unit, node, step = _matrix(rows.column("vector")), rows.column("node").to_numpy(), rows.column("step").to_numpy()
            new = slice(rows.num_rows - part.num_rows, None)
            cosine = unit[new] @ unit.T
            if step[0] != step[-1]:
                cosine[step[new, None] != step] = -1
            one, other = np.nonzero(cosine >= SIMILAR)
            one += new.start
            root = node.copy()
            while True:
                low, before = np.minimum(root[one], root[other]), root.copy()
                np.minimum.at(root, one, low)
                np.minimum.at(root, other, low)
                if (root == before).all():
                    break
            linked = root != node
            crowded = node[new][(cosine >= CROWDED).mean(1) >= 0.5] if rows.num_rows > NEIGHBOURS else node[:0]
            a = np.concatenate([node[linked], crowded])
            b = pa.array(np.concatenate([root[linked], crowded]), mask=np.arange(len(a)) >= linked.sum())
            yield pa.RecordBatch.from_arrays([pa.array(a), b], ["a", "b"])


def _groups(nodes: DataFrame) -> DataFrame:
    """Component of every vector that is linked with another: columns node and component."""
    kind = nodes.schema["vector"].dataType.simpleString()
    active, groups, joined, number = nodes.select("node", "vector"), None, 0, 0
    while True:
        passes = active.mapInArrow(_project(number * PASSES), f"step int, signs long, node long, vector {kind}")
        ordered = passes.repartitionByRange("step", "signs", "node").sortWithinPartitions("step", "signs", "node")
        found = stored(ordered.mapInArrow(_compare, "a long, b long").distinct(), "links")
        edges = found.where("b is not null")
        groups = components(edges if groups is None else groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(edges))
        number, before, joined = number + 1, joined, groups.where("node != component").count()
        if number >= ROUNDS:
            crowded = found.where("b is null").select(F.col("a").alias("node")).distinct()
            if crowded.isEmpty() or (number > ROUNDS and joined == before):
                return groups
            active = nodes.select("node", "vector").join(crowded, "node", "left_semi")


def _count_links(table: pa.Table) -> pa.Table:
    """Links of the vectors of one tile with those of another, or among themselves."""
    table = table.combine_chunks()
    unit = _matrix(table.column("vector").chunk(0))
    node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy().astype(float)
    tile, low, high = (table.column(c).to_numpy() for c in ("tile", "low", "high"))
    alike = unit @ unit.T >= SIMILAR
    alike &= (tile[:, None] != tile) | (low == high)
    np.fill_diagonal(alike, False)
    return pa.table({"node": node, "links": (alike @ copies).astype(np.int64)})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Link vectors whose cosine is at least SIMILAR, whatever their labels.

    Reads vec_id and embedding. Returns vec_id, n_links (other rows linked directly), component_id
    (smallest vec_id reachable) and kept (it is the smallest), one row per input row. Vectors that are
    null, empty or zero, or that hold null or non-finite components, link with nothing, nor do rows
    without vec_id. Equal vectors are all linked.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.col("vec_id").isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(F.col("vec_id").cast("long"), "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("same", F.xxhash64("embedding"))
    # Equal vectors are one node, so a vector that very many rows share is compared once.
    nodes = rows.where("usable").groupBy("same").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector")
    )
    nodes = stored(nodes, "vectors")
    groups = _groups(nodes)
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    members = nodes.join(groups, "node").join(sizes, "component")
    members = members.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    tiles = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    tiles = tiles.select("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "vector")
    counts = tiles.groupBy("component", "low", "high").applyInArrow(_count_links, "node long, links long")
    counts = counts.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(groups, "node", "left").join(counts, "node", "left").select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")
    )
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.where("usable").join(known, "same").select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
