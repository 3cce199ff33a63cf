"""Named jobs over a folder of source snapshots: each takes ``(spark, source_dir)`` and returns
a DataFrame. These are the entry points a scheduler or the command line calls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.credentials import hash_credentials
from contentmill.operators.quality import cascade_delete, check_domain, check_required, check_unique
from contentmill.operators.quality import check_bounds as check_bounds_of
from contentmill.operators.quality import validate_accounts as check_accounts
from contentmill.plans import audits, convert, discovery, navigation, payload_views, site_views, upkeep
from contentmill.plans.migration import Migration
from contentmill.schemas import TARGETS
from contentmill.session import scratch_path
from contentmill.sources.sinks import publish_catalog
from contentmill.sources.tables import load_sources, scan_table
from contentmill.streaming.accounts import read_findings, start_account_validation

# Runs that return rows rather than failing set corrupt payloads aside.
REJECTING = MigrationConfig(on_error="reject")


def migration(spark: SparkSession, source_dir: str, cfg: MigrationConfig = REJECTING) -> Migration:
    return Migration(load_sources(spark, source_dir), cfg)


def migrate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with new keys, login as name, registration time as both timestamps and a
    fresh bcrypt hash of the legacy secret recipe."""
    return migration(spark, source_dir).users


def migrate_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posts that have thumbnail metadata, with new author key, recoded status, comment flag
    and relative thumbnail path."""
    return migration(spark, source_dir).posts


def migrate_posts_keep_unthumbnailed(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``migrate_posts``, keeping posts without thumbnail metadata."""
    return migration(spark, source_dir).posts_all


def migrate_posts_chronological(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every post with its legacy author and full legacy thumbnail URL, in creation order."""
    return migration(spark, source_dir).posts_chronological()


def migrate_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tag dimension with new keys."""
    return migration(spark, source_dir).tags


def migrate_post_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-to-tag links in new keys."""
    return migration(spark, source_dir).tag_post


def migrate_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension; the legacy parent term is copied as is."""
    return migration(spark, source_dir).categories


def migrate_categories_remapped_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category dimension with the parent rewritten to the new category key."""
    return migration(spark, source_dir).categories_remapped_parent


def migrate_post_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Post-to-category links in new keys."""
    return migration(spark, source_dir).category_post


def migrate_event_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event-type dimension."""
    return migration(spark, source_dir).event_types


def migrate_event_places(spark: SparkSession, source_dir: str) -> DataFrame:
    """The venue dimension with address and phone lifted from the venue payloads."""
    return migration(spark, source_dir).event_places


def migrate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base event rows: one per (event type, venue) pair of each listing."""
    return migration(spark, source_dir).events_base


def migrate_events_first_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """One event row per listing with its lowest event-type and venue keys."""
    return migration(spark, source_dir).events_first_match


def enrich_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events completed with dates, thumbnail, price, schedule and film metadata."""
    return migration(spark, source_dir).events


def event_payload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings whose payload cannot be decoded."""
    return migration(spark, source_dir).listing_rejects


def venue_payload_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Venue payload rows that cannot be decoded."""
    return migration(spark, source_dir).venue_rejects


# ---------------------------------------------------------------- building blocks over sources

def pivot_listing_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per content id with the greatest value of each migration attribute."""
    return audits.pivot_listing_metadata(scan_table(spark, source_dir, "wp_postmeta"))


def resolve_thumbnails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each content row's thumbnail reference followed to the attachment's file path."""
    return audits.resolve_thumbnails(load_sources(spark, source_dir, ("wp_posts", "wp_postmeta")))


def coerce_thumbnail_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thumbnail references read as loose numbers."""
    return audits.coerce_thumbnail_ids(scan_table(spark, source_dir, "wp_postmeta"))


def listing_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing start and end attributes as UTC calendar dates."""
    return audits.listing_dates(scan_table(spark, source_dir, "wp_postmeta"), REJECTING.tz)


def relativize_thumbnail_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy thumbnail URLs relative to the uploads folder."""
    return audits.relativize_thumbnail_urls(scan_table(spark, source_dir, "wp_postmeta"),
                                            REJECTING.uploads_base_url)


def decode_listing_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing payload row decoded to JSON, with price, trailer, film data and sessions."""
    return payload_views.listing_options(scan_table(spark, source_dir, "wp_postmeta"))


def decode_venue_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every venue payload row decoded to JSON, with address and phone."""
    return payload_views.venue_payloads(scan_table(spark, source_dir, "wp_place_afishameta"))


# ---------------------------------------------------------------- audits

def repeated_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attributes stored more than once for one content id, with the value kept."""
    return audits.repeated_attributes(scan_table(spark, source_dir, "wp_postmeta"))


def dropped_rows_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source entities the migration loses by design."""
    return audits.dropped_rows_audit(load_sources(spark, source_dir))


def source_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source references to rows that do not exist."""
    return audits.source_orphans(load_sources(spark, source_dir))


def defaulted_keys_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target rows whose author, type or venue key fell back to the default."""
    return audits.defaulted_keys_audit(migration(spark, source_dir))


def event_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many event rows each listing becomes."""
    return audits.event_fanout(migration(spark, source_dir))


def thumbnail_source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each migrated post's thumbnail came from."""
    return audits.thumbnail_source_audit(migration(spark, source_dir))


# ---------------------------------------------------------------- navigation

def post_terms_nested(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each migrated post with its tags and categories as nested lists."""
    return navigation.post_terms_nested(migration(spark, source_dir))


def tag_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tag with the ids of its posts."""
    return navigation.tag_posts(migration(spark, source_dir))


def category_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category with the ids of its posts."""
    return navigation.category_posts(migration(spark, source_dir))


def event_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The events' schedules read back as one row per session entry."""
    return navigation.event_sessions(migration(spark, source_dir).events)


def event_film_meta(spark: SparkSession, source_dir: str) -> DataFrame:
    """The events' film metadata read back as key-value rows."""
    return navigation.event_film_meta(migration(spark, source_dir).events)


def legacy_key_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legacy-to-new key maps of every keyed target."""
    return navigation.legacy_key_maps(migration(spark, source_dir))


def export_users_public(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated accounts without secret columns."""
    return navigation.export_users_public(migration(spark, source_dir))


def event_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many public listings of each event type run on any day."""
    return site_views.event_calendar(migration(spark, source_dir).events)


def media_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image files that posts and events show and those that the old uploads hold."""
    return site_views.media_manifest(migration(spark, source_dir))


def legacy_redirects(spark: SparkSession, source_dir: str) -> DataFrame:
    """The migrated post or event that answers each address of the old site."""
    return site_views.legacy_redirects(migration(spark, source_dir))


def related_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five posts that share most tags with each public post."""
    return discovery.related_posts(migration(spark, source_dir))


def site_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words of all public posts and events, published to a new folder in the order of words."""
    m = migration(spark, source_dir)
    return discovery.publish_search_index(spark, scratch_path(spark, "search"), discovery.search_index(m.posts, m.events_base))


def rehash_passwords(spark: SparkSession, source_dir: str) -> DataFrame:
    """A new salted hash for every account from the legacy secret recipe, with a check that
    each hash verifies."""
    m = migration(spark, source_dir)
    base = m.user_rows
    hashed = hash_credentials(base, m.secret(base), cost=m.cfg.cost, with_verification=True)
    return hashed.select("id", "password", "verifies")


# ---------------------------------------------------------------- quality

def _targets(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return migration(spark, source_dir).targets(hashed=False)


def check_required_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in required columns of the nine targets."""
    parts = [check_required(df, TARGETS[n]) for n, df in _targets(spark, source_dir).items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_status_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated posts and events whose status is outside the allowed set."""
    m = migration(spark, source_dir)
    return check_domain(m.posts, "posts").unionByName(check_domain(m.events, "events"))


def check_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Over-long text, out-of-range integers and timestamps in the nine targets."""
    parts = [check_bounds_of(df, TARGETS[n]) for n, df in _targets(spark, source_dir).items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_unique_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose e-mail collides with another's, ignoring case, accents and trailing spaces."""
    m = migration(spark, source_dir)
    return check_unique(m.user_rows, "email", m.cfg.email_collation)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All rule violations of a migration counted by table, column and rule."""
    m = migration(spark, source_dir)
    return convert.quality_report(convert.target_violations(m.targets(hashed=False), m.cfg.email_collation))


def validate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up requests checked against the form rules and the migrated accounts."""
    m = migration(spark, source_dir)
    return check_accounts(scan_table(spark, source_dir, "account_requests"), m.user_rows,
                          m.cfg.email_collation)


def validate_account_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sign-up requests of the snapshot run through the streaming validator: the request
    files are read as a stream, each request is checked once against the migrated accounts,
    and the findings of all micro-batches are returned as ``(request_id, field, rule)``."""
    m = migration(spark, source_dir)
    users = m.user_rows
    out = scratch_path(spark, "account-findings")
    query = start_account_validation(spark, f"{source_dir}/account_requests.parque[t]", lambda: users, out,
                                     checkpoint=scratch_path(spark, "account-stream"),
                                     collation=m.cfg.email_collation)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"account validation stream failed: {query.exception()}")
    return read_findings(spark, out).select("request_id", "field", "rule")


def cascade_delete_trashed_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove trashed posts and their tag and category links; the remaining three tables are
    written to a new folder and the removed rows are returned."""
    m = migration(spark, source_dir)
    tables = {"posts": m.posts, "tag_post": m.tag_post, "category_post": m.category_post}
    trashed = m.posts.filter(F.col("status") == F.lit("trash")).select("id")
    remaining, removed = cascade_delete(tables, "posts", trashed,
                                        {"tag_post": "post_id", "category_post": "post_id"})
    out = scratch_path(spark, "cascade-delete")
    for name, df in remaining.items():
        df.write.parquet(f"{out}/{name}")
    return removed


# ---------------------------------------------------------------- whole runs

def _run(spark: SparkSession, source_dir: str, groups) -> DataFrame:
    src = load_sources(spark, source_dir)
    root = scratch_path(spark, "migration")
    # Content needs the accounts' keys only, so their passwords aren't hashed for it.
    users = None if "users" in groups else Migration(src, REJECTING).user_rows
    return convert.run_groups(spark, src, root, REJECTING, groups, stored_users=users, raise_on_block=False).summary


def convert_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole migration into a new target folder; one summary row per target."""
    return _run(spark, source_dir, ("users", "posts", "events"))


def convert_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users group alone."""
    return _run(spark, source_dir, ("users",))


def convert_posts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posts group against the accounts' keys."""
    return _run(spark, source_dir, ("posts",))


def convert_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The events group against the accounts' keys."""
    return _run(spark, source_dir, ("events",))


# ---------------------------------------------------------------- upkeep of published tables

def category_tree_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category with its path of names and the posts filed under it or below it."""
    return upkeep.category_tree_totals(migration(spark, source_dir))


def remove_category_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close the category with the most categories below it: publish the migrated categories and their links
    to a new folder, remove that branch there, and return the removed rows."""
    m, root = migration(spark, source_dir), scratch_path(spark, "sections")
    tables = {"categories": m.categories_remapped_parent, "category_post": m.category_post}
    categories = upkeep.publish_tables(spark, root, tables)["categories"]
    sizes = upkeep.category_branches(categories)[0].groupBy("id").count()
    return upkeep.remove_category_branch(spark, root, sizes.orderBy(F.desc("count"), "id").limit(1))


def register_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts created from the valid sign-up requests, added to a published copy of the migrated users."""
    root = scratch_path(spark, "accounts")
    upkeep.publish_tables(spark, root, {"users": migration(spark, source_dir).users})
    return upkeep.register_accounts(spark, scan_table(spark, source_dir, "account_requests"), root, REJECTING)


def merge_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with the same e-mail merged in a published copy of the migrated users, posts and events."""
    m, root = migration(spark, source_dir), scratch_path(spark, "merged-accounts")
    upkeep.publish_tables(spark, root, {"users": m.users, "posts": m.posts, "events": m.events_base})
    return upkeep.merge_duplicate_accounts(spark, root, REJECTING)


def load_signup_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """All deliveries of sign-up requests loaded into a new store, each batch once."""
    return upkeep.load_signup_batches(spark, scan_table(spark, source_dir, "signup_deliveries"),
                                      scratch_path(spark, "signups"), REJECTING)


def publish_target_catalog(spark: SparkSession, source_dir: str, database: str = "site") -> DataFrame:
    """The nine targets as catalog tables, replacing earlier ones, and a description of every column."""
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE `{database}` LOCATION '{scratch_path(spark, database)}'")
    publish_catalog(spark, migration(spark, source_dir).targets(), database)
    return upkeep.describe_tables({name: spark.table(f"`{database}`.`{name}`") for name in TARGETS})
