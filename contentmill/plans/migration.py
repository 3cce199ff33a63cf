"""The migration: raw legacy tables in, nine clean target tables out.

``Migration`` builds each target once, lazily, and shares it: posts feed the link tables,
event types and venues feed the events, and audits read the same frames. Every target gets
dense keys 1..n in a fixed order, so a rerun gives the same rows (apart from password salts).

Row counts follow the legacy behaviour on purpose:
* a post without thumbnail metadata is dropped, and so are its links;
* an event becomes one row per (event type, venue) pair it is linked to;
* a venue with several payload rows becomes several venues sharing one legacy id;
* a missing author, type or venue becomes the default key.
Options switch each of these to the repaired behaviour.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.columns import (choose_fallback, coerce_number, epoch_to_date,
                                           flag_equals, recode_values, relativize_url)
from contentmill.functions.credentials import HASH_LENGTH, hash_credentials, legacy_secret
from contentmill.functions.payloads import (as_variant, decode_serialized_column, entry,
                                            empty_to_null, json_text, php_text, put_field,
                                            when_present)
from contentmill.operators.keys import (assign_surrogate_keys, keep_surrogate_keys, key_map, links_to_foreign_key,
                                        remap_foreign_key, remap_links)
from contentmill.operators.reshape import (attach_attributes, extract_dimension, lookup_attribute,
                                           pivot_attributes, require_attributes, resolve_reference,
                                           update_by_key)
from contentmill.schemas import TARGETS
from contentmill.session import at_once

POST_THUMBNAIL_KEYS = {"thumb_id": "_thumbnail_id", "old_thumb": "thumbnail"}
LISTING_KEYS = {"thumb_id": "_thumbnail_id", "from_date": "from_date", "to_date": "to_date",
                "option": "afisha-option"}
ATTACHED_FILE = "_wp_attached_file"

BASE_EVENT_COLUMNS = ["id", "wp_id", "user_id", "event_place_id", "event_type_id", "title",
                      "status", "content", "created_at", "updated_at"]


def target_columns(name: str) -> list[str]:
    return TARGETS[name].columns


class Migration:
    """All targets of one migration run over one set of source frames.

    ``src`` maps source table names to DataFrames. ``stored_users`` (``id``, ``wp_id``) lets
    the posts or events group run alone against a users table loaded earlier. With ``stored_posts``
    (``id``, ``wp_id``, ``thumbnail``) posts keep the keys they have there, and new ones follow
    ``last_post``, the highest key given out so far.
    """

    def __init__(self, src: dict[str, DataFrame], cfg: MigrationConfig | None = None,
                 stored_users: DataFrame | None = None, stored_posts: DataFrame | None = None,
                 last_post: int = 0):
        self.src = src
        self.cfg = cfg or MigrationConfig()
        self._stored_users = stored_users
        self._stored_posts = stored_posts
        self._last_post = last_post

    # ------------------------------------------------------------------ users
    @cached_property
    def user_rows(self) -> DataFrame:
        """Users with keys, before hashing (what downstream key lookups need)."""
        u = self.src["wp_users"].select(
            F.col("ID").alias("wp_id"), F.col("user_login").alias("name"),
            F.col("user_email").alias("email"), F.lit(None).cast("string").alias("remember_token"),
            F.col("user_registered").alias("created_at"), F.col("user_registered").alias("updated_at"))
        return assign_surrogate_keys(u, ["wp_id"])

    @property
    def user_keys(self) -> DataFrame:
        if self._stored_users is not None:
            return key_map(self._stored_users)
        return key_map(self.user_rows)

    def secret(self, df: DataFrame):
        return self.cfg.secret(df) if self.cfg.secret else legacy_secret(df)

    @cached_property
    def users(self) -> DataFrame:
        base = self.user_rows
        hashed = hash_credentials(base, self.secret(base), cost=self.cfg.cost)
        return hashed.select(*target_columns("users"))

    @cached_property
    def users_unhashed(self) -> DataFrame:
        """``users`` for checks of nulls and lengths: text of a hash's length stands in for each
        hash, so no hash is computed."""
        base = self.user_rows
        stand_in = F.when(self.secret(base).isNotNull(), F.lit("*" * HASH_LENGTH))
        return base.withColumn("password", stand_in).select(*target_columns("users"))

    # ------------------------------------------------------------------ posts
    def _content(self, kind: str) -> DataFrame:
        """The wide columns of content rows of one kind. They are joined to keyed rows last, so
        keys, links and audits never read or store them."""
        return self.src["wp_posts"].filter(F.col("post_type") == F.lit(kind)).select(
            F.col("ID").alias("wp_id"), F.col("post_title").alias("title"),
            F.col("post_content").alias("content"), F.col("post_excerpt").alias("excerpt"),
            recode_values("post_status", self.cfg.status_map).alias("status"),
            F.col("post_name").alias("slug"),
            flag_equals("comment_status", "open").alias("allow_comments"),
            F.col("post_date").alias("created_at"), F.col("post_modified").alias("updated_at"))

    def _posts_detail(self, keep_all: bool) -> DataFrame:
        cfg = self.cfg
        posts = self.src["wp_posts"].filter(F.col("post_type") == F.lit("post"))
        attrs = pivot_attributes(self.src["wp_postmeta"], POST_THUMBNAIL_KEYS)
        joined = (attach_attributes if keep_all else require_attributes)(posts, attrs, "ID")
        with_path = resolve_reference(joined, "thumb_id", self.src["wp_postmeta"], ATTACHED_FILE,
                                      "_path", mode="all")
        authored = remap_foreign_key(with_path, "post_author", self.user_keys, out="user_id",
                                     default=cfg.default_key, matched="_author_matched")
        relative_old = relativize_url(F.col("old_thumb"), cfg.uploads_base_url)
        rows = authored.select(
            F.col("ID").alias("wp_id"), "user_id",
            choose_fallback(F.col("_path"), relative_old).alias("thumbnail"),
            F.when(coerce_number(F.col("_path")) != 0, F.lit("attachment"))
             .when(F.col("old_thumb").isNotNull(), F.lit("legacy_url"))
             .otherwise(F.lit("none")).alias("_thumbnail_source"),
            "_author_matched", F.col("post_author").alias("_post_author"))
        if self._stored_posts is not None:
            return keep_surrogate_keys(rows, self._stored_posts, "wp_id", "thumbnail", self._last_post)
        return assign_surrogate_keys(rows, ["wp_id", "thumbnail"])

    @cached_property
    def posts_detail(self) -> DataFrame:
        """Keys, author, thumbnail and where they came from, for each row of ``posts``."""
        return self._posts_detail(self.cfg.keep_posts_without_thumbnail)

    @cached_property
    def posts(self) -> DataFrame:
        return self.posts_detail.join(self._content("post"), "wp_id").select(*target_columns("posts"))

    @cached_property
    def posts_all(self) -> DataFrame:
        """Option: every 'post' row, with or without thumbnail metadata."""
        return self._posts_detail(True).join(self._content("post"), "wp_id").select(*target_columns("posts"))

    def posts_chronological(self) -> DataFrame:
        """Stand-alone posts load: all 'post' rows, legacy author key, full legacy thumbnail
        URL (one row per stored URL), numbered by creation time."""
        posts = self.src["wp_posts"].filter(F.col("post_type") == F.lit("post"))
        rows = lookup_attribute(posts, self.src["wp_postmeta"], "ID", "thumbnail", "thumbnail")
        narrow = rows.select(F.col("ID").alias("wp_id"), F.col("post_author").alias("user_id"),
                             F.col("post_date").alias("created_at"), "thumbnail")
        keyed = assign_surrogate_keys(narrow, ["created_at", "wp_id", "thumbnail"], key="load_order")
        return keyed.join(self._content("post").drop("created_at"), "wp_id").select(
            "load_order", "wp_id", "user_id", "created_at", "content", "title", "excerpt", "slug",
            "updated_at", "allow_comments", "status", "thumbnail")

    # ------------------------------------------------------------------ terms
    def _dimension(self, kind: str, extra) -> DataFrame:
        dim = extract_dimension(self.src["wp_term_taxonomy"], self.src["wp_terms"], kind, extra=extra)
        return assign_surrogate_keys(dim, ["wp_id"])

    @cached_property
    def tags_detail(self) -> DataFrame:
        return self._dimension("post_tag", ())

    @cached_property
    def tags(self) -> DataFrame:
        return self.tags_detail.select(*target_columns("tags"))

    @cached_property
    def categories_detail(self) -> DataFrame:
        return self._dimension("category", ("description", "parent"))

    @cached_property
    def categories(self) -> DataFrame:
        cats = self.categories_detail
        if self.cfg.remap_parent:
            return self.categories_remapped_parent
        return cats.select(*target_columns("categories"))

    @cached_property
    def categories_remapped_parent(self) -> DataFrame:
        """Categories whose parent is the new key of the category with that legacy term
        (the smallest key if several); 0 or an unknown term gives NULL."""
        cats = self.categories_detail
        by_term = cats.groupBy(F.col("term_id").alias("_p_term")).agg(F.min("id").alias("_p_id"))
        out = cats.join(by_term, (F.col("parent") == F.col("_p_term")) & (F.col("parent") != 0), "left")
        return out.withColumn("parent", F.col("_p_id")).select(*target_columns("categories"))

    def links(self, dim: DataFrame, right_out: str) -> DataFrame:
        """Links from posts to the rows of a keyed dimension, such as tags."""
        links = remap_links(self.src["wp_term_relationships"], "object_id", key_map(self.posts_detail),
                            "term_taxonomy_id", key_map(dim), "post_id", right_out)
        return assign_surrogate_keys(links, ["post_id", right_out])

    @cached_property
    def tag_post(self) -> DataFrame:
        return self.links(self.tags, "tag_id").select(*target_columns("tag_post"))

    @cached_property
    def category_post(self) -> DataFrame:
        return self.links(self.categories, "category_id").select(*target_columns("category_post"))

    # ------------------------------------------------------------------ events
    @cached_property
    def event_types(self) -> DataFrame:
        return self._dimension("section_afisha", ("description",)).select(*target_columns("event_types"))

    def _venue_rows(self, on_error: str) -> DataFrame:
        dim = extract_dimension(self.src["wp_term_taxonomy"], self.src["wp_terms"], "place_afisha",
                                extra=("description",))
        meta = self.src["wp_place_afishameta"].select(F.col("place_afisha_id"),
                                                      F.col("meta_value").alias("payload"))
        joined = dim.join(meta, F.col("term_id") == F.col("place_afisha_id"), "inner")
        return decode_serialized_column(joined, "payload", out="doc", on_error=on_error)

    @cached_property
    def venue_decoded(self) -> DataFrame:
        return self._venue_rows("reject")

    @cached_property
    def venue_rejects(self) -> DataFrame:
        """Venue payload rows that cannot be decoded: ``(wp_id, payload, reason)``."""
        return self.venue_decoded.filter(~F.col("doc_ok")) \
            .select("wp_id", "payload", F.col("doc_error").alias("reason"))

    def _event_places(self, on_error: str) -> DataFrame:
        rows = self.venue_decoded if on_error == "reject" else self._venue_rows("fail")
        rows = rows.filter(F.col("doc_ok")) if on_error == "reject" else rows
        v = as_variant(F.col("doc"))
        addr, phone = entry(v, "address"), entry(v, "phone")
        out = rows.select("wp_id", "name", "slug", "description",
                          empty_to_null(addr).alias("address"),
                          empty_to_null(phone).alias("phone"))
        return assign_surrogate_keys(out, ["wp_id", "address", "phone"]) \
            .select(*target_columns("event_places"))

    @cached_property
    def event_places(self) -> DataFrame:
        """Venues. A corrupt payload fails the job, or with ``on_error="reject"`` its row is set
        aside (see ``venue_rejects``)."""
        return self._event_places(self.cfg.on_error)

    def _events_detail(self, on_many: str) -> DataFrame:
        cfg = self.cfg
        afisha = self.src["wp_posts"].filter(F.col("post_type") == F.lit("afisha"))
        authored = remap_foreign_key(afisha, "post_author", self.user_keys, out="user_id",
                                     default=cfg.default_key, matched="_author_matched")
        links = self.src["wp_term_relationships"]
        typed = links_to_foreign_key(authored, "ID", links, key_map(self.event_types), "event_type_id",
                                     default=cfg.default_key, on_many=on_many, matched="_type_matched")
        placed = links_to_foreign_key(typed, "ID", links, key_map(self.event_places), "event_place_id",
                                      default=cfg.default_key, on_many=on_many, matched="_place_matched")
        rows = placed.select(
            F.col("ID").alias("wp_id"), "user_id", "event_place_id", "event_type_id",
            "_author_matched", "_type_matched", "_place_matched",
            F.col("post_author").alias("_post_author"))
        return assign_surrogate_keys(rows, ["wp_id", "event_type_id", "event_place_id"])

    @cached_property
    def events_detail(self) -> DataFrame:
        """Keys of each row of ``events``, and which of them matched."""
        return self._events_detail(self.cfg.on_many)

    @cached_property
    def events_base(self) -> DataFrame:
        return self.events_detail.join(self._content("afisha"), "wp_id").select(*BASE_EVENT_COLUMNS)

    @cached_property
    def events_first_match(self) -> DataFrame:
        return self._events_detail("first").join(self._content("afisha"), "wp_id").select(*BASE_EVENT_COLUMNS)

    def _listing_rows(self, on_error: str) -> DataFrame:
        """One row per listing id with metadata: its greatest value of each key, the decoded
        payload and the greatest file path of its thumbnail attachment."""
        meta = self.src["wp_postmeta"]
        afisha_ids = self.src["wp_posts"].filter(F.col("post_type") == F.lit("afisha")) \
            .select(F.col("ID").alias("post_id"))
        attrs = pivot_attributes(meta, LISTING_KEYS).join(afisha_ids, "post_id", "left_semi")
        with_path = resolve_reference(attrs, "thumb_id", meta, ATTACHED_FILE, "_path", mode="greatest")
        return decode_serialized_column(with_path, "option", out="doc", on_error=on_error)

    @cached_property
    def listing_decoded(self) -> DataFrame:
        return self._listing_rows("reject")

    @cached_property
    def listing_rejects(self) -> DataFrame:
        """Listings whose greatest payload cannot be decoded: ``(wp_id, payload, reason)``."""
        return self.listing_decoded.filter(~F.col("doc_ok")) \
            .select(F.col("post_id").alias("wp_id"), F.col("option").alias("payload"),
                    F.col("doc_error").alias("reason"))

    def listing_patch(self, on_error: str = "reject") -> DataFrame:
        rows = self.listing_decoded if on_error == "reject" else self._listing_rows("fail")
        tz = self.cfg.tz
        v = as_variant(F.col("doc"))
        kino, trailer = entry(v, "kino_data"), entry(v, "trailer")
        kino_json = json_text(kino, F.col("doc"), "kino_data")
        return rows.select(
            F.col("post_id").alias("wp_id"),
            epoch_to_date(F.col("from_date"), tz).alias("startDate"),
            epoch_to_date(F.col("to_date"), tz).alias("endDate"),
            F.col("_path").alias("thumbnail"),
            php_text(entry(v, "price")).alias("price"),
            json_text(entry(v, "sessions"), F.col("doc"), "sessions").alias("schedule"),
            when_present(kino, put_field(kino_json, "trailer",
                                         json_text(trailer, F.col("doc"), "trailer"))).alias("meta"))

    def _enrich(self, base: DataFrame, on_error: str) -> DataFrame:
        shaped = base.select(
            *[F.col(c) for c in base.columns],
            *[F.lit(None).cast(t).alias(c) for c, t in
              [("startDate", "date"), ("endDate", "date"), ("price", "string"),
               ("schedule", "string"), ("thumbnail", "string"), ("meta", "string")]])
        patched = update_by_key(shaped, self.listing_patch(on_error), "wp_id",
                                keep_if_null=("price", "schedule"))
        return patched

    @cached_property
    def events(self) -> DataFrame:
        """Events with dates, thumbnail, price, schedule and film data. A corrupt
        payload fails the job, or with ``on_error="reject"`` leaves those NULL and is listed by
        ``listing_rejects``."""
        return self._enrich(self.events_base, self.cfg.on_error).select(*target_columns("events"))

    # ------------------------------------------------------------------ all
    def _assign_keys(self, groups) -> None:
        """Number the rows of the groups' targets, side by side where none needs the other's keys. No two
        steps of a round may build the same table, or it would be numbered twice."""
        posts, events = "posts" in groups, "events" in groups
        users = "users" in groups or self._stored_users is None
        spark = next(iter(self.src.values())).sparkSession
        rounds = [{"user_rows": users, "tags": posts, "categories": posts, "event_types": events, "event_places": events},
                  {"posts_detail": posts, "events_detail": events},
                  {"tag_post": posts, "category_post": posts}]
        for needed in rounds:
            at_once(spark, [partial(getattr, self, name) for name, wanted in needed.items() if wanted])

    def targets(self, groups=("users", "posts", "events"), hashed: bool = True) -> dict[str, DataFrame]:
        """The targets of the groups by name; without ``hashed``, users are ``users_unhashed``."""
        self._assign_keys(groups)
        out: dict[str, DataFrame] = {}
        if "users" in groups:
            out["users"] = self.users if hashed else self.users_unhashed
        if "posts" in groups:
            out.update(posts=self.posts, tags=self.tags, tag_post=self.tag_post,
                       categories=self.categories, category_post=self.category_post)
        if "events" in groups:
            out.update(event_types=self.event_types, event_places=self.event_places,
                       events=self.events)
        return out
