"""Read-side views of the migrated tables: nested term lists, term-to-post lists, session
and film-metadata rows decoded from JSON, key maps, and a public export of accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.functions.payloads import json_entries
from contentmill.operators.keys import related_entities
from contentmill.operators.reshape import collect_sorted
from contentmill.plans.migration import Migration

SECRET_COLUMNS = ("password", "remember_token")


def post_terms_nested(m: Migration) -> DataFrame:
    """Each migrated post with its tags and categories as sorted lists of (id, name, slug)."""
    posts = m.posts_detail.select(F.col("id").alias("post_id"))
    with_tags = related_entities(posts, m.tag_post, "post_id", "tag_id", m.tags, "id",
                                 ["id", "name", "slug"], "tags", source_key="post_id")
    return related_entities(with_tags, m.category_post, "post_id", "category_id", m.categories, "id",
                            ["id", "name", "slug"], "categories", source_key="post_id")


def _term_posts(terms: DataFrame, links: DataFrame, term_col: str) -> DataFrame:
    grouped = collect_sorted(links.select(F.col(term_col).alias("_t"), "post_id"), "_t",
                             F.col("post_id"), "post_id", "_ids")
    out = terms.select(F.col("id").alias(term_col)).join(
        grouped, F.col(term_col) == F.col("_t"), "left")
    ids = F.coalesce("_ids", F.array().cast("array<bigint>"))
    return out.select(term_col, F.size(ids).cast("bigint").alias("posts"), ids.alias("post_ids"))


def tag_posts(m: Migration) -> DataFrame:
    """Each tag with the sorted ids of the posts that carry it (repeats kept)."""
    return _term_posts(m.tags, m.tag_post, "tag_id")


def category_posts(m: Migration) -> DataFrame:
    """Each category with the sorted ids of the posts filed directly under it."""
    return _term_posts(m.categories, m.category_post, "category_id")


def event_sessions(events: DataFrame) -> DataFrame:
    """One row per top-level entry of each event's schedule JSON."""
    rows = events.filter(F.col("schedule").isNotNull()) \
        .select(F.col("id").alias("event_id"), F.explode(json_entries(F.col("schedule"))).alias("e"))
    return rows.select("event_id", F.col("e.key").alias("entry_key"), F.col("e.value").alias("entry_value"))


def event_film_meta(events: DataFrame) -> DataFrame:
    """One row per top-level key of each event's film metadata JSON, trailer included."""
    rows = events.filter(F.col("meta").isNotNull()) \
        .select(F.col("id").alias("event_id"), F.explode(json_entries(F.col("meta"))).alias("e"))
    return rows.select("event_id", F.col("e.key").alias("meta_key"), F.col("e.value").alias("meta_value"))


def legacy_key_maps(m: Migration) -> DataFrame:
    """``(entity, id, wp_id)`` for every keyed target; not assumed unique in ``wp_id``."""
    frames = [("users", m.user_rows), ("posts", m.posts_detail), ("tags", m.tags),
              ("categories", m.categories), ("event_types", m.event_types),
              ("event_places", m.event_places), ("events", m.events_detail)]
    parts = [df.select(F.lit(name).alias("entity"), "id", "wp_id") for name, df in frames]
    return reduce(lambda a, b: a.unionByName(b), parts)


def export_users_public(m: Migration) -> DataFrame:
    """Accounts without their secret columns (the hashes are never computed for this view)."""
    return m.user_rows.select("id", "wp_id", "name", "email", "created_at", "updated_at")
