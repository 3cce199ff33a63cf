"""Reshaping: attribute pivots, dimension extraction, attribute joins and keyed updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentmill.functions.columns import coerce_integer


def pivot_attributes(eav: DataFrame, columns: dict[str, str], entity: str = "post_id",
                     key: str = "meta_key", value: str = "meta_value") -> DataFrame:
    """One row per entity holding at least one listed key; ``columns`` maps an output column
    to its key. Each holds the greatest non-NULL value of that key, comparing text bytewise
    ('9' beats '10'), or NULL.

    The key filter is written out so it reaches the scan; the aggregate runs map-side first,
    so an entity with a huge number of rows is combined before the shuffle.
    """
    keys = list(dict.fromkeys(columns.values()))
    rows = eav.filter(F.col(key).isin(keys)).select(entity, key, value)
    aggs = [F.max(F.when(F.col(key) == F.lit(k), F.col(value))).alias(c) for c, k in columns.items()]
    return rows.groupBy(entity).agg(*aggs)


def extract_dimension(taxonomy: DataFrame, terms: DataFrame, kind: str,
                      columns=("name", "slug"), extra=("description",)) -> DataFrame:
    """Rows of one taxonomy kind with their term's columns (NULL when the term is missing).

    The legacy key is ``term_taxonomy_id`` (``wp_id``); the join is on ``term_id``.
    """
    tax = taxonomy.filter(F.col("taxonomy") == F.lit(kind)) \
        .select(F.col("term_taxonomy_id").alias("wp_id"), "term_id", *extra)
    t = terms.select(F.col("term_id").alias("_t_id"), *columns)
    return tax.join(t, F.col("term_id") == F.col("_t_id"), "left").drop("_t_id")


def require_attributes(df: DataFrame, attrs: DataFrame, on: str, attr_key: str = "post_id") -> DataFrame:
    """Inner join to pivoted attributes: entities without any are dropped."""
    return df.join(attrs, F.col(on) == F.col(attr_key), "inner").drop(attr_key)


def attach_attributes(df: DataFrame, attrs: DataFrame, on: str, attr_key: str = "post_id") -> DataFrame:
    """Left join to pivoted attributes: every entity is kept."""
    return df.join(attrs, F.col(on) == F.col(attr_key), "left").drop(attr_key)


def lookup_attribute(df: DataFrame, eav: DataFrame, on: str, key: str, out: str,
                     entity: str = "post_id") -> DataFrame:
    """Left join to the rows of one attribute key (filtered before the join); a key stored
    twice gives two rows."""
    rows = eav.filter(F.col("meta_key") == F.lit(key)) \
        .select(F.col(entity).alias("_la_id"), F.col("meta_value").alias(out))
    return df.join(rows, F.col(on) == F.col("_la_id"), "left").drop("_la_id")


def resolve_reference(df: DataFrame, ref: str, eav: DataFrame, key: str, out: str,
                      mode: str = "all", entity: str = "post_id") -> DataFrame:
    """Second hop into an attribute table: ``ref`` holds another entity's id as loose text
    (read as the legacy database does, so '12abc' is 12 and '12.5' matches nothing); fetch
    that entity's ``key`` value.

    ``mode="all"`` gives one row per stored value (a repeated key repeats the row);
    ``"greatest"`` aggregates per entity first and never changes the row count.
    """
    rows = eav.filter(F.col("meta_key") == F.lit(key)) \
        .select(F.col(entity).alias("_rr_id"), F.col("meta_value").alias(out))
    if mode == "greatest":
        rows = rows.groupBy("_rr_id").agg(F.max(out).alias(out))
    return (df.withColumn("_rr_ref", coerce_integer(F.col(ref)))
            .join(rows, F.col("_rr_ref") == F.col("_rr_id"), "left").drop("_rr_ref", "_rr_id"))


def join_side_table(df: DataFrame, side: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Inner one-to-many join to a side table without a key filter: no side row drops the
    entity, n side rows give n rows."""
    return df.join(side, F.col(left_on) == F.col(right_on), "inner").drop(right_on)


def update_by_key(target: DataFrame, patch: DataFrame, key: str, keep_if_null=(),
                  check_unique: bool = False) -> DataFrame:
    """Overwrite columns of matching target rows from ``patch``; never inserts.

    A matched row takes the patch value even when it is NULL, except in ``keep_if_null``
    columns, where NULL means "not set" and the old value stays. With ``check_unique`` a
    patch key given twice fails the job.
    """
    cols = [c for c in patch.columns if c != key]
    p = patch.select(F.col(key).alias("_p_key"), F.lit(True).alias("_p_hit"),
                     *[F.col(c).alias(f"_p_{c}") for c in cols])
    if check_unique:
        dup = patch.groupBy(key).count().filter("count > 1") \
            .select(F.col(key).alias("_d_key"), F.lit(True).alias("_dup"))
        p = p.join(dup, F.col("_p_key") == F.col("_d_key"), "left") \
            .withColumn("_p_hit", F.when(F.col("_dup"), F.raise_error(F.lit("patch key repeated")))
                        .otherwise(F.col("_p_hit")).cast("boolean")) \
            .drop("_d_key", "_dup")
    joined = target.join(p, F.col(key) == F.col("_p_key"), "left")
    out = []
    for c in target.columns:
        if c in cols:
            new = F.col(f"_p_{c}")
            if c in keep_if_null:
                new = F.coalesce(new, F.col(c))
            out.append(F.when(F.col("_p_hit"), new).otherwise(F.col(c)).cast(target.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(out)


# Width of the value ranges that split one group's sort: 2**16 consecutive ids per chunk.
CHUNK_BITS = 16


def collect_sorted(df: DataFrame, group: str, elem: Column, order: str, out: str,
                   chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Per ``group``, the ascending list of ``elem`` (repeats kept), ordered by the integer
    column ``order`` (which must lead ``elem`` when ``elem`` is a struct).

    A group that holds a large share of the rows is not sorted by one task: rows are first
    collected and sorted per ``(group, order >> chunk_bits)`` range, spread over many tasks,
    and the per-group step only concatenates the presorted ranges in order.
    """
    chunk = F.shiftright(F.col(order), chunk_bits)
    parts = df.groupBy(F.col(group), chunk.alias("_chunk")) \
        .agg(F.sort_array(F.collect_list(elem)).alias("_part"))
    ranges = F.sort_array(F.collect_list(F.struct("_chunk", "_part")))
    return parts.groupBy(group).agg(F.flatten(F.transform(ranges, lambda r: r["_part"])).alias(out))
