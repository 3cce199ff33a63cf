"""Keeping the new site's published tables up to date: refreshing posts while the old site stays live, adding
accounts and sign-up batches, closing sections, and comparing exports.

Every job reads the published tables under a root folder, writes new ones beside them and publishes these
together at the end. A job that fails leaves the former tables readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentmill.config import MigrationConfig
from contentmill.functions.credentials import hash_credentials
from contentmill.operators.changes import compare_rows, compare_unkeyed, union_all
from contentmill.operators.chains import ancestors
from contentmill.operators.keys import assign_surrogate_keys, key_map, linked_keys, running_total
from contentmill.operators.quality import cascade_delete, validate_accounts
from contentmill.plans.migration import Migration
from contentmill.schemas import TARGETS
from contentmill.sources.sinks import new_run_id, publish, published_parts, read_published, stage_tables

# Published beside the targets: the highest key that a table has ever given out.
LAST_KEYS = "last_keys"


def publish_tables(spark: SparkSession, root: str, tables: dict[str, DataFrame], append: bool = False) -> dict[str, DataFrame]:
    """Write tables into a new run, publish them together, and return them as written."""
    run = new_run_id()
    paths = stage_tables(tables, root, run)
    publish(spark, root, run, paths, append)
    return {name: spark.read.parquet(path) for name, path in paths.items()}


# ---------------------------------------------------------------- posts

def refresh_posts(spark: SparkSession, src: dict[str, DataFrame], root: str, cfg: MigrationConfig | None = None,
                  stored_users: DataFrame | None = None) -> DataFrame:
    """Bring the published posts and their tag and category links in line with the sources.

    Posts known by their legacy id keep their keys; new ones get keys that were never used. Returns ``(id, wp_id,
    change, title, thumbnail)`` for each post before or after, change being 'added', 'deleted', 'updated' or
    'unchanged'.
    """
    before = read_published(spark, root, "posts")
    last = before.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    if LAST_KEYS in published_parts(spark, root):
        marks = read_published(spark, root, LAST_KEYS).filter("table = 'posts'").select("last").collect()
        last = max(last, *(r["last"] for r in marks))
    users = stored_users if stored_users is not None else read_published(spark, root, "users")
    m = Migration(src, cfg, users, stored_posts=before.select("id", "wp_id", "thumbnail"), last_post=last)
    tables = {"posts": m.posts}
    for links, dimension, column in (("tag_post", "tags", "tag_id"), ("category_post", "categories", "category_id")):
        tables[links] = m.links(read_published(spark, root, dimension), column)
    marks = m.posts_detail.agg(F.lit("posts").alias("table"), F.greatest(F.max("id"), F.lit(last)).alias("last"))
    after = publish_tables(spark, root, tables | {LAST_KEYS: marks})["posts"]
    names = {"removed": "deleted", "changed": "updated"}
    found = compare_rows(before, after, ["id"], carry=("wp_id", "title", "thumbnail"))
    return found.replace(names, subset=["change"]).select("id", "wp_id", "change", "title", "thumbnail")


# ---------------------------------------------------------------- accounts

def register_accounts(spark: SparkSession, requests: DataFrame, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Create an account for each valid sign-up request and add them to the published users.

    The first valid request for an e-mail address wins, by ``submitted_at``, then ``request_id``. Returns ``(id,
    request_id, name, email, password, verifies)`` of the new accounts. Passwords are hashed in the task that reads
    them last; set ``spark.io.encryption.enabled`` if shuffle files must not hold them either.
    """
    cfg = cfg or MigrationConfig()
    users = read_published(spark, root, "users")
    refused = validate_accounts(requests, users, cfg.email_collation).select("request_id")
    row = ["submitted_at", "request_id", "name", "email"]
    valid = requests.join(refused, "request_id", "left_anti").groupBy(*row).agg(F.min("password").alias("_secret"))
    # The least row of each address is kept, so a popular one is combined before the shuffle.
    first = valid.groupBy(F.collate("email", cfg.email_collation)).agg(F.min(F.struct(*row)).alias("r")).select("r.*")
    last = users.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    keyed = assign_surrogate_keys(first, ["submitted_at", "request_id"], start=last + 1)
    hashed = hash_credentials(keyed.join(valid, row), F.col("_secret"), cfg.cost, with_verification=True)
    columns = ["id", "request_id", "submitted_at", "name", "email", "password", "verifies"]
    run = new_run_id()
    # Written first: each reading of a hash column would salt it anew.
    paths = stage_tables({"registrations": hashed.select(*columns)}, root, run)
    created = spark.read.parquet(paths["registrations"])
    # New accounts have no legacy id, so no legacy content can be taken for theirs.
    rows = created.select("id", "name", "email", "password", F.col("submitted_at").alias("created_at"),
                          F.col("submitted_at").alias("updated_at"))
    paths |= stage_tables({"users": users.unionByName(rows, allowMissingColumns=True)}, root, run)
    publish(spark, root, run, paths)
    return created.drop("submitted_at")


def load_signup_batches(spark: SparkSession, deliveries: DataFrame, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Add sign-up requests to the published ``signups``, each batch once, however often it was delivered.

    A delivery is all rows with the same ``batch_id`` and ``landed_at``; a batch is taken from its earliest one unless
    an earlier load has it. Requests and the record of their batches are published together, so a load that
    stops midway has added nothing. Passwords are stored as hashes. Returns ``(batch_id, landed_at, received,
    added, stored)`` for each delivery.
    """
    cfg = cfg or MigrationConfig()
    delivery = ["batch_id", "landed_at"]
    counts = deliveries.groupBy(*delivery).agg(F.count(F.lit(1)).alias("received"))
    first, stored = counts.groupBy("batch_id").agg(F.min("landed_at").alias("landed_at")), 0
    if "signup_batches" in published_parts(spark, root):
        loaded = read_published(spark, root, "signup_batches")
        first = first.join(loaded.select("batch_id"), "batch_id", "left_anti")
        stored = loaded.agg(F.coalesce(F.sum("added"), F.lit(0))).first()[0]
    rows = deliveries.join(first, delivery, "left_semi").withColumnRenamed("password", "_secret")
    hashed = hash_credentials(rows, F.col("_secret"), cfg.cost, key="request_id")
    confirmed = F.col("_secret").eqNullSafe(F.col("password_confirmation"))
    requests = hashed.withColumn("confirmed", confirmed).drop("_secret", "password_confirmation")
    batches = first.join(counts, delivery).select(*delivery, F.col("received").alias("added"))
    new = publish_tables(spark, root, {"signups": requests, "signup_batches": batches}, append=True)["signup_batches"]
    found = counts.join(new, delivery, "left").fillna(0, ["added"])
    total = running_total(found, ["landed_at", "batch_id"], "added", "stored")
    return total.withColumn("stored", F.col("stored") + F.lit(stored))


def merge_duplicate_accounts(spark: SparkSession, root: str, cfg: MigrationConfig | None = None) -> DataFrame:
    """Merge published accounts that share an e-mail address into the one with the smallest key, which takes over
    their posts and events.

    Accounts without an address have nothing in common and stay. Returns ``(id, outcome, kept_id, posts, events)``
    for each account that shares its address: outcome is 'kept', 'merged' or, without an address, 'unresolved';
    posts and events are those it had before.
    """
    cfg = cfg or MigrationConfig()
    users, posts, events = (read_published(spark, root, name) for name in ("users", "posts", "events"))
    address = F.collate("email", cfg.email_collation)
    keyed = users.where("email is not null").select("id", address.alias("_address"))
    # Combined before the shuffle, so an address that very many accounts share is no burden.
    groups = keyed.groupBy("_address").agg(F.min("id").alias("_least"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    nobody = F.col("_address") == F.collate(F.lit(""), cfg.email_collation)
    outcome = F.when(nobody, "unresolved").when(F.col("id") == F.col("_least"), "kept").otherwise("merged")
    shared = keyed.join(groups, "_address").select("id", outcome.alias("outcome"), F.when(~nobody, F.col("_least")).alias("kept_id"))
    merged = shared.where("outcome = 'merged'").select(F.col("id").alias("_old"), F.col("kept_id").alias("_new"))

    def handed_over(rows: DataFrame) -> DataFrame:
        owned = rows.join(merged, F.col("user_id") == F.col("_old"), "left")
        return owned.withColumn("user_id", F.coalesce("_new", "user_id")).select(*rows.columns)

    left = users.join(merged, F.col("id") == F.col("_old"), "left_anti")
    publish_tables(spark, root, {"users": left, "posts": handed_over(posts), "events": handed_over(events)})
    for name, rows in (("posts", posts), ("events", events)):
        shared = shared.join(rows.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias(name)), "id", "left")
    return shared.fillna(0, ["posts", "events"])


# ---------------------------------------------------------------- categories

def category_branches(categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(id, member)`` for each category and every category of its branch, itself included, and the ``(node,
    ancestor, hops)`` that they come from. Parents may run in circles."""
    up = ancestors(categories.filter("parent is not null").select(F.col("id").alias("node"), F.col("parent").alias("next")))
    branches = up.select(F.col("ancestor").alias("id"), F.col("node").alias("member")) \
        .unionByName(categories.select("id", F.col("id").alias("member"))).distinct()
    return branches, up


def category_tree_totals(m: Migration) -> DataFrame:
    """Size, posts and path of names of each category's branch: ``(category_id, subcategories, own_posts,
    branch_posts, path)``. ``path`` is NULL where following parents reaches no top category."""
    categories = m.categories_remapped_parent
    branches, up = category_branches(categories)
    links = linked_keys(m.src["wp_term_relationships"], key_map(categories)).distinct()
    links = links.join(m.posts_detail.select(F.col("wp_id").alias("_obj")), "_obj", "left_semi")
    own = links.groupBy(F.col("_d_id").alias("id")).agg(F.count(F.lit(1)).alias("own_posts"))
    # Posts are made distinct per branch before they are counted, so a large branch is spread over tasks.
    branch = links.join(branches, F.col("_d_id") == F.col("member")).select("id", "_obj").distinct() \
        .groupBy("id").agg(F.count(F.lit(1)).alias("branch_posts"))
    sizes = branches.groupBy("id").agg((F.count(F.lit(1)) - 1).alias("subcategories"))
    above = up.join(categories.select(F.col("id").alias("ancestor"), F.col("name").alias("_name"), "parent"), "ancestor")
    above = above.groupBy(F.col("node").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("hops")).alias("at"), "_name")))["_name"].alias("_above"),
        F.max(F.col("parent").isNull()).alias("_rooted"))
    path = (F.when(F.col("parent").isNull(), F.array("name"))
            .when(F.col("_rooted"), F.concat("_above", F.array("name"))))
    joined = categories.join(sizes, "id").join(own, "id", "left").join(branch, "id", "left").join(above, "id", "left")
    return joined.select(F.col("id").alias("category_id"), "subcategories", F.coalesce("own_posts", F.lit(0)).alias("own_posts"),
                         F.coalesce("branch_posts", F.lit(0)).alias("branch_posts"), path.alias("path"))


def remove_category_branch(spark: SparkSession, root: str, closed: DataFrame) -> DataFrame:
    """Remove the published categories with an ``id`` in ``closed``, all below them, and every row that refers to
    one of them. Returns ``(table, id)`` of the removed rows."""
    links = {name: column for name, spec in TARGETS.items() for column, parent in spec.references if parent == "categories"}
    tables = {name: read_published(spark, root, name) for name in ("categories", *links)}
    doomed = category_branches(tables["categories"])[0].join(closed.select("id"), "id", "left_semi").select(F.col("member").alias("id"))
    remaining, removed = cascade_delete(tables, "categories", doomed, links)
    publish_tables(spark, root, remaining)
    return removed


# ---------------------------------------------------------------- catalog and exports

def describe_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared type, default, rows and NULLs of every column of the named targets."""
    parts = []
    for name, df in tables.items():
        spec = TARGETS[name]
        text = {c: str(v).lower() if isinstance(v, bool) else str(v) for c, v in spec.defaults.items()}
        counts = df.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)])
        columns = F.array(*[F.struct(
            F.lit(i + 1).cast("bigint").alias("position"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
            F.lit(f.name in spec.required).alias("required"), F.lit(text.get(f.name)).cast("string").alias("default_value"),
            F.col("rows"), F.col(f"_{i}").alias("nulls")) for i, f in enumerate(df.schema.fields)])
        parts.append(counts.select(F.lit(name).alias("table"), F.inline(columns)))
    return union_all(parts)


def compare_exports(older: dict[str, DataFrame], newer: dict[str, DataFrame]) -> DataFrame:
    """Rows that differ between two exports of the old site's tables: ``(table, row_key, other_key, change,
    columns, rows)``. Tables are matched by their first column, links by both ends, and venue payloads, which
    have no key, by whole rows."""
    parts = []
    for name, after in newer.items():
        before, first = older[name], after.columns[0]
        keys = after.columns[:2] if name == "wp_term_relationships" else [first]
        if name == "wp_place_afishameta":
            found = compare_unkeyed(before, after, first).withColumn("columns", F.lit(None).cast("array<string>"))
        else:
            found = compare_rows(before, after, keys).filter("change != 'unchanged'").withColumn("rows", F.lit(1).cast("bigint"))
        other = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("bigint")
        parts.append(found.select(F.lit(name).alias("table"), F.col(first).alias("row_key"), other.alias("other_key"),
                                  "change", "columns", "rows"))
    return union_all(parts)
