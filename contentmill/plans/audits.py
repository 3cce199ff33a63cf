"""Audits of a migration: what was defaulted, dropped, repeated, fanned out or left dangling.

Each audit is a plain distributed job over the source frames and the migrated targets; none
collects anything to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.functions.columns import (coerce_integer, coerce_number, epoch_to_date,
                                           leading_number_text, relativize_url)
from contentmill.operators.keys import key_map, linked_keys
from contentmill.operators.reshape import pivot_attributes
from contentmill.plans.migration import ATTACHED_FILE, Migration

LISTING_METADATA_KEYS = {"thumbnail_id": "_thumbnail_id", "old_thumb": "thumbnail",
                         "from_date": "from_date", "to_date": "to_date",
                         "afisha_option": "afisha-option"}
MIGRATION_ATTRIBUTE_KEYS = ("_thumbnail_id", "thumbnail", ATTACHED_FILE, "from_date", "to_date",
                            "afisha-option")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def defaulted_keys_audit(m: Migration) -> DataFrame:
    """Target rows whose author, event type or venue key is the default because nothing
    matched (a real match that happens to be key 1 is not reported)."""
    posts = m.posts_detail.filter(~F.col("_author_matched")).select(
        F.lit("posts").alias("table"), F.col("id").alias("row_key"), F.lit("user_id").alias("column"),
        F.col("_post_author").alias("legacy_value"))
    ev = m.events_detail
    null = F.lit(None).cast("bigint")
    parts = [posts]
    for flag, column, legacy in [("_author_matched", "user_id", F.col("_post_author")),
                                 ("_type_matched", "event_type_id", null),
                                 ("_place_matched", "event_place_id", null)]:
        parts.append(ev.filter(~F.col(flag)).select(
            F.lit("events").alias("table"), F.col("id").alias("row_key"),
            F.lit(column).alias("column"), legacy.alias("legacy_value")))
    return _union(parts)


def event_fanout(m: Migration) -> DataFrame:
    """Per listing: linked event types, linked venue rows, and the event rows they make."""
    links = m.src["wp_term_relationships"]
    afisha = m.src["wp_posts"].filter(F.col("post_type") == F.lit("afisha")).select(F.col("ID").alias("wp_id"))
    types = linked_keys(links, key_map(m.event_types)).groupBy("_obj").agg(F.count(F.lit(1)).alias("types"))
    places = linked_keys(links, key_map(m.event_places)).groupBy("_obj").agg(F.count(F.lit(1)).alias("places"))
    out = (afisha.join(types, F.col("wp_id") == F.col("_obj"), "left").drop("_obj")
           .join(places, F.col("wp_id") == F.col("_obj"), "left").drop("_obj"))
    t, p = F.coalesce("types", F.lit(0)), F.coalesce("places", F.lit(0))
    return out.select("wp_id", t.alias("types"), p.alias("places"),
                      (F.greatest(t, F.lit(1)) * F.greatest(p, F.lit(1))).alias("rows"))


def repeated_attributes(postmeta: DataFrame) -> DataFrame:
    """Attribute keys stored more than once for one content id, with the value kept."""
    rows = postmeta.filter(F.col("meta_key").isin(list(MIGRATION_ATTRIBUTE_KEYS)))
    agg = rows.groupBy("post_id", "meta_key").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("meta_value").alias("distinct_values"),
        F.max("meta_value").alias("kept"))
    return agg.filter(F.col("rows") >= 2)


def thumbnail_source_audit(m: Migration) -> DataFrame:
    """Where each migrated post's thumbnail came from: attachment, legacy_url or none."""
    return m.posts_detail.select("id", "wp_id", F.col("_thumbnail_source").alias("source"))


def dropped_rows_audit(src: dict[str, DataFrame]) -> DataFrame:
    """Source entities lost by design: posts without thumbnail metadata and venues without a
    venue payload."""
    meta = src["wp_postmeta"].filter(F.col("meta_key").isin("_thumbnail_id", "thumbnail")) \
        .select(F.col("post_id").alias("_pid"))
    posts = src["wp_posts"].filter(F.col("post_type") == F.lit("post"))
    lost_posts = posts.join(meta, F.col("ID") == F.col("_pid"), "left_anti").select(
        F.lit("wp_posts").alias("source_table"), F.col("ID").alias("legacy_id"),
        F.lit("no thumbnail metadata").alias("reason"))
    venues = src["wp_term_taxonomy"].filter(F.col("taxonomy") == F.lit("place_afisha"))
    payload_terms = src["wp_place_afishameta"].select(F.col("place_afisha_id").alias("_tid"))
    lost_venues = venues.join(payload_terms, F.col("term_id") == F.col("_tid"), "left_anti").select(
        F.lit("wp_term_taxonomy").alias("source_table"), F.col("term_taxonomy_id").alias("legacy_id"),
        F.lit("no venue payload").alias("reason"))
    return lost_posts.unionByName(lost_venues)


def source_orphans(src: dict[str, DataFrame]) -> DataFrame:
    """Source references to rows that do not exist (exact integer comparison)."""
    posts = src["wp_posts"].select(F.col("ID").alias("_k"))
    terms = src["wp_terms"].select(F.col("term_id").alias("_k"))
    tax = src["wp_term_taxonomy"]
    tax_keys = tax.select(F.col("term_taxonomy_id").alias("_k"))
    users = src["wp_users"].select(F.col("ID").alias("_k"))
    rel = src["wp_term_relationships"]
    null = F.lit(None).cast("bigint")

    def missing(df, ref, parent, source, row_ref, other_ref=null, when=None):
        base = df if when is None else df.filter(when)
        return base.join(parent, F.col(ref) == F.col("_k"), "left_anti").select(
            F.lit(source).alias("source"), F.col(row_ref).alias("row_ref"),
            other_ref.alias("other_ref"), F.col(ref).alias("missing"))

    return _union([
        missing(rel, "object_id", posts, "wp_term_relationships.object_id", "object_id",
                F.col("term_taxonomy_id")),
        missing(rel, "term_taxonomy_id", tax_keys, "wp_term_relationships.term_taxonomy_id",
                "object_id", F.col("term_taxonomy_id")),
        missing(src["wp_postmeta"], "post_id", posts, "wp_postmeta.post_id", "meta_id"),
        missing(tax, "term_id", terms, "wp_term_taxonomy.term_id", "term_taxonomy_id"),
        missing(tax, "parent", terms, "wp_term_taxonomy.parent", "term_taxonomy_id",
                when=F.col("parent") != 0),
        missing(src["wp_posts"], "post_author", users, "wp_posts.post_author", "ID",
                when=F.col("post_author") != 0),
    ])


def pivot_listing_metadata(postmeta: DataFrame) -> DataFrame:
    """One wide row per content id with the greatest value of each attribute the migration uses."""
    return pivot_attributes(postmeta, LISTING_METADATA_KEYS)


def resolve_thumbnails(src: dict[str, DataFrame]) -> DataFrame:
    """Each content row's thumbnail reference, the attachment it names, that attachment's
    greatest stored file path, and whether the attachment exists."""
    meta = src["wp_postmeta"]
    posts = src["wp_posts"]
    refs = meta.filter(F.col("meta_key") == F.lit("_thumbnail_id")) \
        .groupBy("post_id").agg(F.max("meta_value").alias("thumbnail_id")) \
        .join(posts.select(F.col("ID").alias("post_id")), "post_id", "left_semi") \
        .withColumn("attachment_id", coerce_integer(F.col("thumbnail_id"), none_as_zero=False))
    files = meta.filter(F.col("meta_key") == F.lit(ATTACHED_FILE)) \
        .groupBy(F.col("post_id").alias("_f_id")).agg(F.max("meta_value").alias("path"))
    attachments = posts.filter(F.col("post_type") == F.lit("attachment")) \
        .select(F.col("ID").alias("_a_id"), F.lit(True).alias("_exists"))
    return (refs.join(files, F.col("attachment_id") == F.col("_f_id"), "left")
            .join(attachments, F.col("attachment_id") == F.col("_a_id"), "left")
            .select("post_id", "thumbnail_id", "attachment_id", "path",
                    F.coalesce("_exists", F.lit(False)).alias("attachment_exists")))


def coerce_thumbnail_ids(postmeta: DataFrame) -> DataFrame:
    """Thumbnail references read as loose numbers, and the only id each can match."""
    rows = postmeta.filter(F.col("meta_key") == F.lit("_thumbnail_id"))
    return rows.select("meta_id", "post_id", "meta_value",
                       coerce_number(F.col("meta_value")).alias("number"),
                       coerce_integer(F.col("meta_value")).alias("attachment_id"))


def listing_dates(postmeta: DataFrame, tz: str = "UTC") -> DataFrame:
    """Listing start and end attributes as calendar dates in ``tz``."""
    rows = postmeta.filter(F.col("meta_key").isin("from_date", "to_date"))
    return rows.select("meta_id", "post_id", "meta_key", "meta_value",
                       epoch_to_date(F.col("meta_value"), tz).alias("day"))


def relativize_thumbnail_urls(postmeta: DataFrame, base: str) -> DataFrame:
    """Legacy absolute thumbnail URLs with the uploads base removed."""
    rows = postmeta.filter(F.col("meta_key") == F.lit("thumbnail"))
    return rows.select("meta_id", "post_id", "meta_value",
                       relativize_url(F.col("meta_value"), base).alias("relative"))


__all__ = ["defaulted_keys_audit", "event_fanout", "repeated_attributes", "thumbnail_source_audit",
           "dropped_rows_audit", "source_orphans", "pivot_listing_metadata", "resolve_thumbnails",
           "coerce_thumbnail_ids", "listing_dates", "relativize_thumbnail_urls", "leading_number_text"]
