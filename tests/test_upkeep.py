"""Jobs on published tables, on small sites built here. All accounts and passwords are made up for the tests."""

import datetime as dt
from collections import defaultdict

import pytest

from contentmill.config import MigrationConfig
from contentmill.operators.changes import compare_rows
from contentmill.operators.keys import running_total
from contentmill.plans import upkeep
from contentmill.plans.migration import Migration
from contentmill.schemas import SOURCE_SCHEMAS
from contentmill.sources.sinks import append_to_catalog, publish_catalog, read_published
from contentmill.sources.tables import scan_query

from golden import BASE, T0, frames, rows

CFG = MigrationConfig(uploads_base_url=BASE, on_error="reject", cost=4)


# ---------------------------------------------------------------- categories

def site_with_sections():
    """A chain of 130 categories, a circle with a tail, one that is its own parent, and plain ones."""
    data = rows()
    parents = {1000 + i: 999 + i for i in range(1, 131)} | {1000: 0}
    parents |= {2000: 2001, 2001: 2002, 2002: 2000, 2003: 2001, 2004: 2003, 3000: 3000, 3001: 3000, 4000: 99999}
    data["wp_term_taxonomy"] = [(t + 10_000, t, "category", "", p) for t, p in parents.items()]
    data["wp_terms"] = [(t, f"n{t}", f"s{t}", 0) for t in parents if t != 1005]
    posts = [10, 11, 12, 14, 30, 77]  # two of these are no migrated posts
    data["wp_term_relationships"] = [(p, t + 10_000, 0) for i, t in enumerate(parents) for p in (posts[i % 6], posts[(i * 5 + 1) % 6]) if i % 3]
    return data, parents


def test_category_totals_equal_a_walk_up_from_every_category(spark):
    data, parents = site_with_sections()
    m = Migration(frames(spark, data), CFG)
    ids = {r["wp_id"] - 10_000: r["id"] for r in m.categories.collect()}
    branch, paths = defaultdict(set), {}
    for term in parents:
        way = [term]
        while (up := parents[way[-1]]) in parents and up not in way:
            way.append(up)
        for t in way:
            branch[t].add(term)
        if parents[way[-1]] in parents:  # a circle: all that it leads through are above this one
            paths[term] = None
        else:
            paths[term] = [None if t == 1005 else f"n{t}" for t in reversed(way)]
    own = defaultdict(set)
    for post, term, _ in data["wp_term_relationships"]:
        if post in (10, 11, 12, 14):
            own[term - 10_000].add(post)
    want = {ids[t]: (len(branch[t]) - 1, len(own[t]), len(set().union(*(own[x] for x in branch[t]))), paths[t]) for t in parents}
    got = {r["category_id"]: (r["subcategories"], r["own_posts"], r["branch_posts"], r["path"]) for r in upkeep.category_tree_totals(m).collect()}
    assert got == want


def test_closing_a_section_leaves_no_dangling_reference(spark, scratch):
    data, _ = site_with_sections()
    m = Migration(frames(spark, data), CFG)
    upkeep.publish_tables(spark, scratch, {"categories": m.categories_remapped_parent, "category_post": m.category_post})
    before = {t: read_published(spark, scratch, t).collect() for t in ("categories", "category_post")}
    closed = read_published(spark, scratch, "categories").filter("name in ('n1100', 'n2002')").select("id")
    removed = {tuple(r) for r in upkeep.remove_category_branch(spark, scratch, closed).collect()}
    names = {f"n{t}" for t in [*range(1100, 1131), 2000, 2001, 2002, 2003, 2004]}
    gone = {r["id"] for r in before["categories"] if r["name"] in names}
    assert removed == {("categories", i) for i in gone} | {("category_post", r["id"]) for r in before["category_post"] if r["category_id"] in gone}
    after = {t: read_published(spark, scratch, t).collect() for t in before}
    for table in before:
        assert sorted(after[table]) == sorted(r for r in before[table] if (table, r["id"]) not in removed)
    left = {r["id"] for r in after["categories"]}
    assert {r["category_id"] for r in after["category_post"]} | {r["parent"] for r in after["categories"]} <= left | {None}
    assert upkeep.remove_category_branch(spark, scratch, closed).count() == 0


# ---------------------------------------------------------------- posts

def test_refresh_keeps_keys_and_never_reuses_them(spark, scratch):
    def site(change):
        data = rows()
        change(data)
        return frames(spark, data)

    def posts():
        return {(r["wp_id"], r["thumbnail"]): r["id"] for r in read_published(spark, scratch, "posts").collect()}

    def refresh(change):
        found = upkeep.refresh_posts(spark, site(change), scratch, CFG).collect()
        fresh = Migration(site(change), CFG)
        expected = sorted(map(str, fresh.posts.drop("id").collect()))
        assert sorted(map(str, read_published(spark, scratch, "posts").drop("id").collect())) == expected
        keys = {r["id"]: r["wp_id"] for r in read_published(spark, scratch, "posts").collect()}
        links = {(keys[r["post_id"]], r["tag_id"]) for r in read_published(spark, scratch, "tag_post").collect()}
        wanted = {r["id"]: r["wp_id"] for r in fresh.posts.collect()}
        assert links == {(wanted[r["post_id"]], r["tag_id"]) for r in fresh.tag_post.collect()}
        return sorted((r["id"], r["wp_id"], r["change"]) for r in found)

    def two_files(data):  # attachment 91 has two files, so posts 12 and 14 become two rows each
        data["wp_postmeta"].append((99, 91, "_wp_attached_file", "2016/second.png"))

    first = Migration(site(two_files), CFG)
    upkeep.publish_tables(spark, scratch, first.targets())
    before = posts()
    assert refresh(two_files) == sorted((i, w, "unchanged") for (w, _), i in before.items())

    def later(data):  # one file only, post 10 is gone, post 13 gets an image and post 11 another title
        data["wp_posts"] = [p[:4] + ("New title",) + p[5:] if p[0] == 11 else p for p in data["wp_posts"] if p[0] != 10]
        data["wp_postmeta"].append((98, 13, "_thumbnail_id", "90"))

    found = refresh(later)
    last = max(before.values())
    assert (last + 1, 13, "added") in found and (before[10, "2017/01/a.jpg"], 10, "deleted") in found
    assert [c for _, w, c in found if w == 11] == ["updated"]
    assert [c for _, w, c in found if w == 12] in (["unchanged", "deleted"], ["updated", "deleted"])

    assert (last + 1, 13, "deleted") in refresh(lambda data: None)
    # Post 10 came back under a new key and is gone again.
    assert {(last + 2, 10, "deleted"), (last + 3, 13, "added")} <= set(refresh(later))


def test_failed_refresh_leaves_posts_readable(spark, scratch):
    src = frames(spark)
    upkeep.publish_tables(spark, scratch, Migration(src, CFG).targets())
    before = read_published(spark, scratch, "posts").count()
    broken = src | {"wp_posts": src["wp_posts"].selectExpr("* except (post_title)", "raise_error('unreadable') as post_title")}
    with pytest.raises(Exception, match="unreadable"):
        upkeep.refresh_posts(spark, broken, scratch, CFG)
    assert read_published(spark, scratch, "posts").count() == before


# ---------------------------------------------------------------- accounts

def made_up_requests():
    day = lambda n: T0 + dt.timedelta(days=n)
    good = lambda i, email, n, word="secret-1": (i, f"Name {i}", email, word, word, day(n))
    return [good(1, "new@example.com", 5), good(2, "NEW@example.com", 3), good(3, "néw@example.com", 3), good(4, "b@example.com", 1, "п" * 80),
            good(4, "b@example.com", 1, "п" * 80), good(5, "ADMIN@example.com", 0), good(6, "c@example.com", 9, "short"),
            (7, "Name", "d@example.com", "secret-1", "secret-2", day(0)), good(8, None, 0), good(9, "c@example.com", 10)]


def test_first_valid_request_for_an_address_gets_the_account(spark, scratch):
    upkeep.publish_tables(spark, scratch, {"users": Migration(frames(spark), CFG).users})
    old = read_published(spark, scratch, "users").collect()
    requests = spark.createDataFrame(made_up_requests(), SOURCE_SCHEMAS["account_requests"])
    for order in ("request_id", "email"):
        created = upkeep.register_accounts(spark, requests.orderBy(order), scratch, CFG).orderBy("id").collect()
        assert [(r["request_id"], r["verifies"]) for r in created] == [(4, True), (2, True), (9, True)]
        assert [r["id"] for r in created] == [len(old) + i for i in (1, 2, 3)]
        users = read_published(spark, scratch, "users").collect()
        assert len(users) == len(old) + 3 and set(old) <= set(users)
        assert {r["password"] for r in created} <= {r["password"] for r in users}
        assert not any("secret" in str(r) or "ппп" in str(r) for r in users)
        upkeep.publish_tables(spark, scratch, {"users": spark.createDataFrame(old, read_published(spark, scratch, "users").schema)})


def test_each_batch_is_loaded_once(spark, scratch):
    at = lambda n: T0 + dt.timedelta(days=n)
    row = lambda batch, landed, i: (batch, at(landed), i, "N", "e@example.com", "secret-1", "secret-1", T0)
    data = [row(1, 4, 1), row(1, 4, 1), row(1, 4, 2), row(2, 2, 3), row(1, 9, 1), row(1, 9, 5), row(1, 9, 6), row(3, 9, 7)]
    load = lambda rows: [tuple(r) for r in upkeep.load_signup_batches(
        spark, spark.createDataFrame(rows, SOURCE_SCHEMAS["signup_deliveries"]), scratch, CFG).orderBy("landed_at", "batch_id").collect()]
    assert load(data[:4]) == [(2, at(2), 1, 1, 1), (1, at(4), 3, 3, 4)]
    assert load(data) == [(2, at(2), 1, 0, 4), (1, at(4), 3, 0, 4), (1, at(9), 3, 0, 4), (3, at(9), 1, 1, 5)]
    assert load(data) == [(2, at(2), 1, 0, 5), (1, at(4), 3, 0, 5), (1, at(9), 3, 0, 5), (3, at(9), 1, 0, 5)]
    stored = read_published(spark, scratch, "signups").collect()
    assert sorted(r["request_id"] for r in stored) == [1, 1, 2, 3, 7]
    assert all(r["confirmed"] for r in stored) and not any("secret" in str(r) for r in stored)


# ---------------------------------------------------------------- catalog, exports, building blocks

def test_catalog_tables(spark, scratch):
    spark.sql(f"CREATE DATABASE upkeep_test LOCATION '{scratch}/db'")
    try:
        targets = Migration(frames(spark), CFG).targets()
        for _ in range(2):  # a second run replaces the tables
            publish_catalog(spark, targets, "upkeep_test", buckets=4)
        tables = {n: spark.table(f"upkeep_test.{n}") for n in targets}
        for name, df in targets.items():
            assert tables[name].columns == df.columns and tables[name].count() == df.count()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        join = tables["tag_post"].join(tables["posts"], tables["tag_post"]["post_id"] == tables["posts"]["id"])
        assert "Exchange" not in join._jdf.queryExecution().executedPlan().toString()
        append_to_catalog(spark.createDataFrame([("Late", 900)], "title string, id int"), "upkeep_test", "posts")
        late = spark.table("upkeep_test.posts").filter("id = 900").first()
        assert (late["title"], late["status"], late["allow_comments"], late["slug"]) == ("Late", "public", True, None)
        about = {(r["table"], r["column"]): r for r in upkeep.describe_tables({"posts": spark.table("upkeep_test.posts")}).collect()}
        assert tuple(about["posts", "status"])[1:] == (7, "status", "string", True, "public", targets["posts"].count() + 1, 0)
        assert about["posts", "slug"]["nulls"] == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP DATABASE upkeep_test CASCADE")


def test_changes_between_states(spark):
    long = "x" * 200
    old = spark.createDataFrame([(1, "a", None), (2, "b", long), (3, "c", "z"), (4, "d", "")], "k long, v string, w string")
    new = spark.createDataFrame([(1, "a", None), (2, "b", long + "y"), (4, "D", None), (5, "e", "")], "k long, v string, w string")
    got = sorted(tuple(r) for r in compare_rows(old, new, ["k"], carry=["v"]).collect())
    assert got == [(1, "a", "unchanged", None), (2, "b", "changed", ["w"]), (3, "c", "removed", None), (4, "D", "changed", ["v", "w"]), (5, "e", "added", None)]


def test_exports_are_queried_side_by_side(spark, scratch):
    data = frames(spark)
    for name, edit in (("one", "name"), ("two", "upper(name)")):
        for table, df in data.items():
            (df.selectExpr("term_id", f"{edit} as name", "slug", "term_group") if table == "wp_terms" else df).write.parquet(f"{scratch}/{name}/{table}.parquet")
    one, two = (scan_query(spark, f"{scratch}/{n}", "SELECT term_id, name FROM wp_terms WHERE term_id = 51") for n in ("one", "two"))
    assert (one.first()["name"], two.first()["name"]) == ("News", "NEWS")
    older, newer = ({t: scan_query(spark, f"{scratch}/{n}", f"SELECT * FROM {t}") for t in data} for n in ("one", "two"))
    found = upkeep.compare_exports(older, newer).collect()
    assert {r["row_key"] for r in found} == {r["term_id"] for r in data["wp_terms"].collect()}
    assert {(r["table"], r["change"], tuple(r["columns"])) for r in found} == {("wp_terms", "changed", ("name",))}
    venue = data["wp_place_afishameta"]
    twice = older | {"wp_place_afishameta": venue.union(venue).union(venue.limit(1))}
    rows_found = [tuple(r) for r in upkeep.compare_exports(twice, older).collect()]
    assert sum(r[5] for r in rows_found) == venue.count() + 1 and {r[3] for r in rows_found} == {"removed"}


def test_running_total_over_chunks(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "k long, v long").repartition(5)
    got = {r["k"]: r["total"] for r in running_total(df, ["k"], "v", "total", chunk=9).collect()}
    assert got == {i: sum(j % 7 for j in range(i + 1)) for i in range(100)}
