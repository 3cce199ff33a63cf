"""Source read schemas and target table specifications.

Sources are read with explicit schemas (never inferred). Targets carry the rules a
constrained relational database would enforce on insert: required columns, text limits,
integer ranges, timestamp ranges, the status domain and the links' parents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L, S, B = T.LongType(), T.StringType(), T.BooleanType()
TS, D = T.TimestampNTZType(), T.DateType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "wp_users": _struct(("ID", L), ("user_login", S), ("user_pass", S), ("user_nicename", S),
                        ("user_email", S), ("user_registered", TS), ("display_name", S)),
    "wp_posts": _struct(("ID", L), ("post_author", L), ("post_date", TS), ("post_content", S),
                        ("post_title", S), ("post_excerpt", S), ("post_status", S),
                        ("comment_status", S), ("post_name", S), ("post_modified", TS),
                        ("post_parent", L), ("guid", S), ("post_type", S), ("post_mime_type", S)),
    "wp_postmeta": _struct(("meta_id", L), ("post_id", L), ("meta_key", S), ("meta_value", S)),
    "wp_terms": _struct(("term_id", L), ("name", S), ("slug", S), ("term_group", L)),
    "wp_term_taxonomy": _struct(("term_taxonomy_id", L), ("term_id", L), ("taxonomy", S),
                                ("description", S), ("parent", L)),
    "wp_term_relationships": _struct(("object_id", L), ("term_taxonomy_id", L), ("term_order", L)),
    "wp_place_afishameta": _struct(("place_afisha_id", L), ("meta_value", S)),
    "account_requests": _struct(("request_id", L), ("name", S), ("email", S), ("password", S),
                                ("password_confirmation", S), ("submitted_at", TS)),
    "signup_deliveries": _struct(("batch_id", L), ("landed_at", TS), ("request_id", L), ("name", S), ("email", S),
                                 ("password", S), ("password_confirmation", S), ("submitted_at", TS)),
}

MIGRATION_SOURCES = ("wp_users", "wp_posts", "wp_postmeta", "wp_terms", "wp_term_taxonomy",
                     "wp_term_relationships", "wp_place_afishameta")

# Allowed values of the target status enum.
STATUS_DOMAIN = ("public", "private", "draft", "trash")

UNSIGNED_32 = (0, 4294967295)
SIGNED_32 = (-2147483648, 2147483647)
# Range of a MySQL TIMESTAMP column.
TIMESTAMP_RANGE = ("1970-01-01 00:00:01", "2038-01-19 03:14:07")
DEFAULT_CHARS = 255
TEXT_BYTES = 65535


@dataclass(frozen=True)
class TableSpec:
    """A target table: schema, nullable columns and column limits."""

    name: str
    schema: T.StructType
    nullable: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)
    text_columns: tuple[str, ...] = ()
    unbounded: tuple[str, ...] = ()
    signed_ints: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()
    has_status: bool = False
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def char_limits(self) -> dict[str, int]:
        """Character limits of the bounded string columns (TEXT columns excluded)."""
        out = {}
        for f in self.schema.fields:
            if isinstance(f.dataType, T.StringType) and f.name not in self.text_columns \
                    and f.name not in self.unbounded:
                out[f.name] = self.max_chars.get(f.name, DEFAULT_CHARS)
        return out

    def int_ranges(self) -> dict[str, tuple[int, int]]:
        return {f.name: (SIGNED_32 if f.name in self.signed_ints else UNSIGNED_32)
                for f in self.schema.fields if isinstance(f.dataType, T.LongType)}

    def timestamp_columns(self) -> list[str]:
        return [f.name for f in self.schema.fields if isinstance(f.dataType, T.TimestampNTZType)]


TARGETS: dict[str, TableSpec] = {spec.name: spec for spec in [
    TableSpec("users", _struct(("id", L), ("wp_id", L), ("name", S), ("email", S), ("password", S),
                               ("remember_token", S), ("created_at", TS), ("updated_at", TS)),
              nullable=("remember_token", "created_at", "updated_at"),
              max_chars={"remember_token": 100}, signed_ints=("wp_id",)),
    TableSpec("posts", _struct(("id", L), ("wp_id", L), ("user_id", L), ("title", S), ("content", S),
                               ("excerpt", S), ("status", S), ("slug", S), ("allow_comments", B),
                               ("thumbnail", S), ("created_at", TS), ("updated_at", TS)),
              nullable=("excerpt", "thumbnail", "created_at", "updated_at"),
              max_chars={"slug": 200}, text_columns=("excerpt", "thumbnail"),
              unbounded=("content",), has_status=True,
              defaults={"status": "public", "allow_comments": True}),
    TableSpec("tags", _struct(("id", L), ("wp_id", L), ("name", S), ("slug", S))),
    TableSpec("tag_post", _struct(("id", L), ("post_id", L), ("tag_id", L)),
              references=(("post_id", "posts"), ("tag_id", "tags"))),
    TableSpec("categories", _struct(("id", L), ("wp_id", L), ("parent", L), ("name", S), ("slug", S),
                                    ("description", S)),
              nullable=("parent",), text_columns=("description",)),
    TableSpec("category_post", _struct(("id", L), ("post_id", L), ("category_id", L)),
              references=(("post_id", "posts"), ("category_id", "categories"))),
    TableSpec("event_types", _struct(("id", L), ("wp_id", L), ("name", S), ("slug", S),
                                     ("description", S)),
              text_columns=("description",)),
    TableSpec("event_places", _struct(("id", L), ("wp_id", L), ("name", S), ("slug", S),
                                      ("description", S), ("address", S), ("phone", S)),
              nullable=("address", "phone"), text_columns=("description",)),
    TableSpec("events", _struct(("id", L), ("wp_id", L), ("user_id", L), ("event_place_id", L),
                                ("event_type_id", L), ("title", S), ("startDate", D), ("endDate", D),
                                ("status", S), ("price", S), ("schedule", S), ("content", S),
                                ("thumbnail", S), ("meta", S), ("created_at", TS), ("updated_at", TS)),
              nullable=("startDate", "endDate", "price", "schedule", "thumbnail", "meta",
                        "created_at", "updated_at"),
              text_columns=("schedule", "content", "thumbnail", "meta"),
              signed_ints=("wp_id", "user_id", "event_place_id", "event_type_id"), has_status=True,
              defaults={"status": "public", "event_place_id": 1, "event_type_id": 1}),
]}

# Load order: parents before the links that point at them.
TARGET_ORDER = ("users", "posts", "tags", "tag_post", "categories", "category_post",
                "event_types", "event_places", "events")
