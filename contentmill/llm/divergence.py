"""Audit how far the sources of each language differ in their use of words.

Every source gives each kept term of its language a smoothed share of its text, in billionths. Two sources
differ by the sum over all terms of (p - q)^2 / (p + q), rounded down for each term. The shares of a source
depend only on how often a term occurs there: its level. So terms become rows of one-hot columns, one for each
source and level, and the product of this matrix and its transpose counts the terms at each pair of levels of
each two sources: all their joint tables at once. These are then priced. The product is taken for blocks of terms
and of columns, in whole numbers throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentmill.llm.components import stored
from contentmill.llm.words import pieces

#: Documents of a language that must hold a term for it to be kept.
MIN_DOCS = 10
#: Terms that a source is reported to favour.
TOP = 10
#: Terms of a block on average, and one-hot columns of a block (more only for a source with more levels).
#: Counts up to 2**24 are exact in the product's single precision.
BLOCK, COLUMNS = 2048, 2048
_SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each term occurs in a few texts of each source, and in how many of them."""
    for batch in batches:
        for part in pieces(batch, "text"):
            lists = pc.split_pattern_regex(pc.ascii_lower(part.column("text")), _SEPARATORS)
            words, doc = pc.list_flatten(lists), pc.list_parent_indices(lists)
            real = pc.not_equal(words, "")
            terms = words.filter(real).dictionary_encode()
            width, doc = max(len(terms.dictionary), 1), doc.filter(real).to_numpy().astype(np.int64)
            pairs, n = np.unique(doc * width + terms.indices.to_numpy(), return_counts=True)
            keys = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist(), strict=True))
            names = {k: i for i, k in enumerate(dict.fromkeys(keys))}
            group = np.array([names[k] for k in keys], np.int64)
            found, at, docs = np.unique(group[pairs // width] * width + pairs % width, return_inverse=True, return_counts=True)
            group, names = found // width, list(names)
            yield pa.RecordBatch.from_arrays([
                pa.array([names[g][0] for g in group], pa.string()), pa.array([names[g][1] for g in group], pa.string()),
                terms.dictionary.take(pa.array(found % width)).cast(pa.string()),
                pa.array(np.bincount(at, n, len(found)).astype(np.int64)), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"])


def _share(n: str, total: str) -> str:
    """SQL for 1 + floor(10^9 * (n + 2) / (total + 2 * terms)), where terms is how many the language keeps."""
    return f"1 + (cast(1000000000 AS decimal(20)) * ({n} + 2)) div greatest({total} + 2 * terms, 1)"


def _price(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _differences(key: tuple, terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums over one block of terms for each two sources of a language."""
    codes, names = pd.factorize(terms["term"])
    order = pd.Index(groups["source"])
    source = order.get_indexer(terms["source"])
    # Columns: for each source its level 0, then those that occur in the block.
    levels = pd.DataFrame({"source": [*range(len(order)), *source], "n": [*[0] * len(order), *terms["n"]],
                           "p": [*groups["p_none"], *terms["p"]]}).drop_duplicates(["source", "n"]).sort_values(["source", "n"])
    column = pd.MultiIndex.from_frame(levels[["source", "n"]]).get_indexer(pd.MultiIndex.from_arrays([source, terms["n"]]))
    starts = np.searchsorted(levels["source"], range(len(order)))
    ends, p = np.append(starts[1:], len(levels)), levels["p"].to_numpy(np.int64)

    def one_hot(first: int, last: int) -> np.ndarray:
        a, b = starts[first], ends[last - 1]
        hot, here = np.zeros((len(names), b - a), np.float32), (column >= a) & (column < b)
        hot[codes[here], column[here] - a] = 1
        for s in range(first, last):
            hot[:, starts[s] - a] = 1 - hot[:, starts[s] - a + 1 : ends[s] - a].sum(1)
        return hot

    cuts = [0]
    for s in range(1, len(order)):
        if ends[s] - starts[cuts[-1]] > COLUMNS:
            cuts.append(s)
    tiles, sums = list(zip(cuts, [*cuts[1:], len(order)], strict=True)), np.zeros((len(order), len(order)), np.int64)
    for i, (a, b) in enumerate(tiles):
        left, p_left = one_hot(a, b), p[starts[a] : ends[b - 1], None]
        for c, d in tiles[i:]:
            joint = (left.T @ one_hot(c, d)).astype(np.int64)
            p_right = p[starts[c] : ends[d - 1]]
            joint *= (p_left - p_right) ** 2 // (p_left + p_right)
            part = np.add.reduceat(np.add.reduceat(joint, starts[a:b] - starts[a], 0), starts[c:d] - starts[c], 1)
            sums[a:b, c:d], sums[c:d, a:b] = part, part.T
    one, other = np.nonzero(~np.eye(len(order), dtype=bool))
    return pd.DataFrame({"lang": key[0], "source": order[one], "item": order[other], "value": sums[one, other]})


def audit_sources(docs: DataFrame) -> DataFrame:
    """How far each source of a language differs from each other one, and the terms it favours most.

    Reads text, lang and source; other columns are ignored, nulls count as empty, and repeated rows count each
    time. Terms are runs of letters and characters beyond ASCII, with A-Z in lower case, that at least MIN_DOCS
    documents of the language hold. Returns lang, source, part, item, value and rank (from 1 for each source and
    part, by falling value, then item). Part "pair" has every other source. Part "term" has the TOP terms with a
    greater share than in the whole language. A source without terms gets its pairs too; one alone in its
    language, none. An empty table gives an empty result.
    """
    rows = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    found = rows.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = Window.partitionBy("lang", "term")
    kept = counts.withColumns({
        "docs": F.sum("docs").over(by_term), "n_lang": F.sum("n").over(by_term),
        "first": (F.min("source").over(by_term) == F.col("source")).cast("bigint"),
    }).where(F.col("docs") >= MIN_DOCS).drop("docs")
    kept = stored(kept, "terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.sum("first").alias("firsts"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0)
    whole = totals.groupBy("lang").agg(F.sum("total").alias("total_lang"), F.sum("firsts").alias("terms"))
    groups = stored(groups.drop("firsts").join(whole, "lang", "left").fillna(0), "sources")

    shares = kept.join(groups, ["lang", "source"]).withColumns({
        "p": F.expr(_share("n", "total")), "q": F.expr(_share("n_lang", "total_lang")),
        "block": F.expr(f"pmod(xxhash64(term), 1 + terms div {BLOCK})")})
    blocks = groups.withColumn("p_none", F.expr(_share("0", "total"))) \
        .withColumn("block", F.explode(F.expr(f"sequence(0L, terms div {BLOCK})")))
    sums = shares.select("lang", "block", "term", "source", "n", "p").groupBy("lang", "block").cogroup(
        blocks.select("lang", "block", "source", "p_none").groupBy("lang", "block"),
    ).applyInPandas(_differences, "lang string, source string, item string, value bigint")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def ranked(part: str, frame: DataFrame) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    # Spark keeps only the first TOP terms of each task before it deals them out by source.
    favoured = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _price("p", "q").alias("value"))
    return ranked("pair", pairs).union(ranked("term", favoured).where(F.col("rank") <= TOP))
