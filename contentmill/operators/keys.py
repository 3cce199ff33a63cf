"""Keys: dense surrogate keys, load order, and rewriting legacy keys to new ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contentmill.operators.reshape import collect_sorted
from contentmill.session import checkpoint_dir

_POS = "_row_pos"
_PART = "_row_part"
_TIE = "_row_tie"
_LOW_BITS = (1 << 33) - 1


def _order_cols(order_by) -> list[Column]:
    cols = []
    for c in order_by:
        cols.append(F.col(c).asc_nulls_first() if isinstance(c, str) else c)
    return cols


def range_partition(df: DataFrame, order) -> DataFrame:
    """Range-partition by ``order`` with sampled boundaries.

    A random number is the last partitioning key, so rows that are equal in the whole of
    ``order`` may be spread over adjacent partitions: a run of equal keys that holds a large
    share of the rows is split instead of sent to one task. Equal keys stay contiguous in the
    global order, so numbering after this still gives ties consecutive numbers.
    """
    spread = df.withColumn(_TIE, F.rand())
    return spread.repartitionByRange(*_order_cols(order), F.col(_TIE)).drop(_TIE)


def assign_surrogate_keys(df: DataFrame, order_by, key: str = "id", start: int = 1) -> DataFrame:
    """Number the rows ``start, start+1, ...`` in ``order_by`` order (NULLs first), without
    sending the table through one partition.

    1. Range-partition by the full sort key (see :func:`range_partition`, so neither a hot
       leading value nor a run of equal keys lands in one partition) and sort inside each
       partition.
    2. Tag every row with its partition and position, and save the tagged rows to the
       reliable checkpoint folder: the tags are then fixed even if tasks are retried or
       partitions coalesced later.
    3. Count rows per partition (one row per partition), turn the counts into running
       offsets, and broadcast that table -- its size is the partition count, not the data.
    4. key = offset of the partition + position inside it + start.

    Rows that tie on the whole sort key get consecutive keys in an unspecified order.
    """
    checkpoint_dir(df.sparkSession)
    order = _order_cols(order_by)
    cols = df.columns
    tagged = (range_partition(df, order).sortWithinPartitions(*order)
              .withColumn(_POS, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col(_POS), 33)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    keyed = tagged.join(F.broadcast(offsets), part == F.col(_PART), "inner")
    new_key = (F.col("_offset") + F.col(_POS).bitwiseAND(F.lit(_LOW_BITS)) + F.lit(start)).alias(key)
    return keyed.select(new_key, *[F.col(c) for c in cols if c != key])


def keep_surrogate_keys(df: DataFrame, stored: DataFrame, match: str, order: str, last: int,
                        key: str = "id") -> DataFrame:
    """Number rows as ``stored`` does (columns ``key``, ``match`` and ``order``), and new ones from
    ``last + 1`` on, by ``match``, then ``order``.

    Rows that share ``match`` are paired by their rank in ``order`` (NULLs first), so a row keeps its
    key when other columns change. Keys of rows that are gone are not given out again.
    """
    rank = F.row_number().over(Window.partitionBy(match).orderBy(F.col(order).asc_nulls_first()))
    by_key = F.row_number().over(Window.partitionBy(match).orderBy(F.col(order).asc_nulls_first(), key))
    old = stored.select(match, F.col(key).alias(key), by_key.alias("_rank"))
    paired = df.drop(key).withColumn("_rank", rank).join(old, [match, "_rank"], "left").drop("_rank")
    added = assign_surrogate_keys(paired.filter(F.col(key).isNull()), [match, order], key, last + 1)
    return paired.filter(F.col(key).isNotNull()).unionByName(added)


def running_total(df: DataFrame, order_by, value: str, out: str, chunk: int = 4096) -> DataFrame:
    """Add the sum of ``value`` over all rows up to this one in ``order_by`` order.

    Sums run within chunks of consecutive rows, and only one row per chunk takes part in the sum over
    chunks.
    """
    placed = assign_surrogate_keys(df, order_by, "_place").withColumn("_chunk", F.expr(f"_place div {chunk}"))
    chunks = placed.groupBy(F.col("_chunk").alias("_at")).agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy("_chunk").orderBy("_place"))
    return placed.join(chunks, F.col("_chunk") == F.col("_at")).withColumn(out, F.col("_before") + within) \
        .select(*df.columns, out)


def order_for_load(df: DataFrame, by, tie_break=()) -> DataFrame:
    """Rows in load order (ascending, NULLs first); the same order can be given to
    :func:`assign_surrogate_keys` to expose it as a key column."""
    return df.orderBy(*_order_cols(list(by) + list(tie_break)))


def key_map(df: DataFrame, legacy: str = "wp_id", key: str = "id") -> DataFrame:
    """``(wp_id, id)`` pairs of a keyed table; not assumed unique in ``wp_id``."""
    return df.select(F.col(legacy).alias("wp_id"), F.col(key).alias("id"))


def remap_foreign_key(df: DataFrame, column: str, keys: DataFrame, out: str | None = None,
                      default=None, matched: str | None = None) -> DataFrame:
    """Replace a legacy key with the new one through a key map ``(wp_id, id)``.

    No match gives ``default``. A legacy key mapped to several new keys gives several rows,
    as the relational join does. ``matched`` names an optional flag column.
    """
    out = out or column
    km = keys.select(F.col("wp_id").alias("_km_wp"), F.col("id").alias("_km_id"))
    joined = df.join(km, F.col(column) == F.col("_km_wp"), "left")
    res = joined.withColumn(out, F.coalesce(F.col("_km_id"), F.lit(default).cast("bigint")))
    if matched:
        res = res.withColumn(matched, F.col("_km_id").isNotNull())
    return res.drop("_km_wp", "_km_id")


def remap_links(links: DataFrame, left: str, left_keys: DataFrame, right: str,
                right_keys: DataFrame, left_out: str, right_out: str) -> DataFrame:
    """Rewrite both ends of a link table through key maps. Unmatched links are dropped;
    a legacy key with several new keys repeats the link."""
    lk = left_keys.select(F.col("wp_id").alias("_l_wp"), F.col("id").alias(left_out))
    rk = right_keys.select(F.col("wp_id").alias("_r_wp"), F.col("id").alias(right_out))
    return (links.join(lk, F.col(left) == F.col("_l_wp"), "inner")
            .join(rk, F.col(right) == F.col("_r_wp"), "inner")
            .select(left_out, right_out))


def linked_keys(links: DataFrame, dim_keys: DataFrame, object_col: str = "object_id",
                term_col: str = "term_taxonomy_id") -> DataFrame:
    """``(object_id, id)`` of every link whose term is a row of the keyed dimension."""
    dk = dim_keys.select(F.col("wp_id").alias("_d_wp"), F.col("id").alias("_d_id"))
    return (links.join(dk, F.col(term_col) == F.col("_d_wp"), "inner")
            .select(F.col(object_col).alias("_obj"), F.col("_d_id")))


def links_to_foreign_key(df: DataFrame, on: str, links: DataFrame, dim_keys: DataFrame, out: str,
                         default=1, on_many: str = "expand", matched: str | None = None) -> DataFrame:
    """Turn many-to-many links into a key column.

    ``on_many="expand"`` gives one row per linked dimension row (all combinations when used
    twice, as the relational left join does); ``"first"`` keeps the lowest key, aggregating
    per object before the join. No link gives ``default``.
    """
    lk = linked_keys(links, dim_keys)
    if on_many == "first":
        lk = lk.groupBy("_obj").agg(F.min("_d_id").alias("_d_id"))
    joined = df.join(lk, F.col(on) == F.col("_obj"), "left")
    res = joined.withColumn(out, F.coalesce(F.col("_d_id"), F.lit(default).cast("bigint")))
    if matched:
        res = res.withColumn(matched, F.col("_d_id").isNotNull())
    return res.drop("_obj", "_d_id")


def related_entities(source_ids: DataFrame, links: DataFrame, link_from: str, link_to: str,
                     other: DataFrame, other_key: str, fields, out: str,
                     source_key: str = "id", nest: bool = True, sort_by=None) -> DataFrame:
    """Many-to-many navigation (e.g. post -> tags).

    Flat form: one row per (source, link, other). Nested form: one row per source row with
    ``out`` = array of structs of ``fields`` (one element per link row, sorted by
    ``sort_by``), empty -- never NULL -- when unlinked. Elements are aggregated per source
    key before the join back, so the source rows are never multiplied.
    """
    sort_by = sort_by or fields[0]
    o = other.select(F.col(other_key).alias("_o_key"), *[F.col(f) for f in fields])
    flat = links.select(F.col(link_from).alias("_src"), F.col(link_to).alias("_dst")) \
        .join(o, F.col("_dst") == F.col("_o_key"), "inner")
    if not nest:
        return flat.select(F.col("_src").alias(source_key), *fields)
    elem = F.struct(*[F.col(f) for f in [sort_by] + [f for f in fields if f != sort_by]])
    if isinstance(flat.schema[sort_by].dataType, T.IntegralType):
        grouped = collect_sorted(flat, "_src", elem, sort_by, "_items")
    else:
        grouped = flat.groupBy("_src").agg(F.sort_array(F.collect_list(elem)).alias("_items"))
    reorder = F.transform("_items", lambda e: F.struct(*[e[f].alias(f) for f in fields]))
    joined = source_ids.join(grouped, F.col(source_key) == F.col("_src"), "left")
    empty = F.array().cast(f"array<struct<{','.join(f + ':' + t for f, t in _field_types(other, fields))}>>")
    return joined.withColumn(out, F.coalesce(reorder, empty)).drop("_src", "_items")


def _field_types(df: DataFrame, fields) -> list[tuple[str, str]]:
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    return [(f, types[f]) for f in fields]
